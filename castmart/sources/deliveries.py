"""Parse delivered CSV text into typed person records and rejected lines."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from castmart.functions.categories import case_when
from castmart.functions.csv import (
    fully_matches,
    has_fields,
    is_well_quoted,
    split_fields,
    unquote,
)
from castmart.functions.reuse import built_once
from castmart.operators.frames import create_empty_df
from castmart.operators.skew import LookupTable
from castmart.sources.csv_lines import join_quoted_lines, read_lines
from castmart.sources.tables import PERSON_FIELDS

# Validation patterns and target types for the two numeric fields.
_NUMBER_PATTERNS = {"gender": r"-?\d{1,9}", "popularity": r"-?\d{1,6}(?:\.\d+)?"}
_NUMBER_TYPES = {"gender": "int", "popularity": "double"}

# Candidate types for schema inference, narrowest first, and the patterns their values match.
_INFERRED_TYPES = ("bigint", "double", "string")
_INFERRED_PATTERNS = (r"-?\d{1,18}", r"-?\d+(?:\.\d+)?")
# The widest type allowed for each numeric column. Anything wider is schema drift.
_WIDEST_EXPECTED = {"gender": "bigint", "popularity": "double"}


@dataclass(frozen=True)
class Delivery:
    """The input to a load: valid ``records``, and ``rejects`` with their rejection reasons.

    ``arrivals`` holds each file's ``loaded_at`` timestamp, when available.
    """

    records: DataFrame
    rejects: DataFrame
    arrivals: DataFrame | None = None

    @classmethod
    def from_lines(
        cls, lines: DataFrame, source_files: DataFrame | None = None
    ) -> Delivery:
        """Build a delivery from one row per CSV line and an optional source file log."""
        arrivals = None
        if source_files is not None:
            delivered_files = source_files.join(
                lines.select("file_id").distinct(), "file_id"
            )
            arrivals = delivered_files.select("file_name", "loaded_at")
        return cls(accepted_records(lines), rejected_lines(lines), arrivals)

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> Delivery:
        """Read a CSV file or folder and validate it with :func:`validate_records`.

        Each file's modification time is used as its arrival time.
        """
        lines, arrivals = read_lines(spark, path)
        return cls.from_judged(validate_records(lines), arrivals)

    @classmethod
    def from_judged(
        cls, validated: DataFrame, arrivals: DataFrame | None = None
    ) -> Delivery:
        """Build a delivery from the output of :func:`validate_records`."""
        records = validated.filter("reason IS NULL").select(*PERSON_FIELDS)
        return cls(
            records,
            validated.filter("reason IS NOT NULL").drop(*PERSON_FIELDS),
            arrivals,
        )

    @classmethod
    def from_records(cls, records: DataFrame) -> Delivery:
        """Build a delivery with no rejects from records that are already typed."""
        return cls(
            records,
            create_empty_df(records.sparkSession, "reason string, line_text string"),
        )


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return col("line_no") == 1


def accepted_records(
    lines: DataFrame, keep_cols: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """Return ``keep_cols`` followed by the five typed, untrimmed fields of each valid line."""
    valid_lines = lines.filter(~is_header() & _is_parseable())
    typed_cols = {
        name: col(name).cast(type_name) for name, type_name in _NUMBER_TYPES.items()
    }
    return _split_fields(valid_lines, keep_cols).withColumns(typed_cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed non-header lines, each with the first rejection reason that applies."""
    keys = ("line_id", "file_id", "line_no")
    malformed = lines.filter(~is_header() & ~_is_parseable())
    parsed = _split_fields(
        malformed, (*keys, "line_text"), "fields", lit(5).alias("width")
    )
    return parsed.select(*keys, _reject_reason().alias("reason"), "line_text")


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse and validate whole CSV files, given as rows of ``file``, ``line_no`` and ``line``.

    A file's first record is its header. It must name each of the five fields exactly once, in
    any order and ignoring ASCII case. Extra columns are ignored. Each later record yields one
    row: typed values if valid, otherwise a ``reason`` and its ``line_text``. The reasons match
    :func:`rejected_lines`, plus ``bad_header`` for every record in a file with an invalid header.
    """
    records = join_quoted_lines(lines)
    text = col("line_text")
    names = transform(
        split_fields(translate(text, ascii_uppercase, ascii_lowercase)), unquote
    )
    matched_names = sort_array(F.filter(names, lambda name: name.isin(*PERSON_FIELDS)))
    is_valid_header = (
        is_header()
        & is_well_quoted(text)
        & (matched_names == lit(sorted(PERSON_FIELDS)))
    )
    positions = [
        array_position(names, name).cast("int").alias(name) for name in PERSON_FIELDS
    ]
    layouts = records.filter(is_valid_header).select(
        "file", size(names).alias("width"), *positions
    )

    values = {
        name: unquote(try_element_at("fields", col(name))) for name in PERSON_FIELDS
    }
    with_layout = LookupTable(layouts, ["file"]).attach(records.filter(~is_header()))
    with_layout = with_layout.withColumn("fields", split_fields(text)).withColumns(
        values
    )
    reason = when(col("width").isNull(), "bad_header").otherwise(_reject_reason())
    is_accepted = col("reason").isNull()
    typed_cols = [
        when(is_accepted, col(name)).cast(_NUMBER_TYPES.get(name, "string")).alias(name)
        for name in PERSON_FIELDS
    ]
    return with_layout.withColumn("reason", reason).select(
        "file",
        "line_no",
        "reason",
        when(~is_accepted, text).alias("line_text"),
        *typed_cols,
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    ``is_drifted`` flags a numeric column whose type is wider than the schema allows. Only
    lines with five fields are used, since values in other lines can't be mapped to columns.
    """
    parsed = _split_fields(
        lines.filter(~is_header() & _has_five_fields()), ("file_id",)
    )
    summaries = [_column_summary(name) for name in PERSON_FIELDS]
    return (
        parsed.groupBy("file_id")
        .agg(array(*summaries).alias("columns"))
        .select("file_id", inline("columns"))
    )


def _column_summary(name: str) -> Column:
    value = col(name)
    branches = [
        (fully_matches(value, pattern), i)
        for i, pattern in enumerate(_INFERRED_PATTERNS)
    ]
    type_index = F.max(case_when([(value.isNull(), None), *branches], len(branches)))
    max_allowed_index = _INFERRED_TYPES.index(_WIDEST_EXPECTED.get(name, "string"))
    return struct(
        lit(name).alias("column_name"),
        count(value).alias("n_values"),
        # Spark treats a subscript on a literal array as non-nullable, even if the index is null.
        get(lit(list(_INFERRED_TYPES)), type_index).alias("inferred_type"),
        coalesce(type_index > max_allowed_index, lit(False)).alias("is_drifted"),
    )


def _has_five_fields(*numeric_cols: str) -> Column:
    patterns = [
        _NUMBER_PATTERNS[name] if name in numeric_cols else None
        for name in PERSON_FIELDS
    ]
    return has_fields(col("line_text"), patterns)


@built_once
def _is_parseable() -> Column:
    return coalesce(_has_five_fields(*_NUMBER_PATTERNS), lit(False))


@built_once
def _reject_reason() -> Column:
    """Derive a rejection reason from a record's text, ``fields``, values and expected ``width``."""
    text = col("line_text")
    numeric_checks = [
        (~fully_matches(col(name), pattern), f"bad_{name}")
        for name, pattern in _NUMBER_PATTERNS.items()
    ]
    return case_when(
        [
            (text.isNull() | (text == ""), "blank"),
            (~is_well_quoted(text), "bad_quoting"),
            (size("fields") != col("width"), "field_count"),
            *numeric_checks,
        ]
    )


@built_once
def _unquoted_fields() -> tuple[Column, ...]:
    return tuple(
        unquote(get("fields", i)).alias(name) for i, name in enumerate(PERSON_FIELDS)
    )


def _split_fields(
    lines: DataFrame, keep_cols: tuple[str, ...], *extra_cols: Column | str
) -> DataFrame:
    with_fields = lines.select(
        *keep_cols, split_fields(col("line_text")).alias("fields")
    )
    return with_fields.select(*keep_cols, *_unquoted_fields(), *extra_cols)
