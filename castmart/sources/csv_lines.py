"""Read CSV files as numbered lines and assemble the lines into records.

Spark's CSV reader needs one task per file when fields may contain line breaks. This module splits
files as plain text instead, then reassembles the few records that span multiple lines.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from castmart.functions.csv import ends_inside_quotes, is_well_quoted
from castmart.operators.skew import LookupTable
from castmart.operators.slices import SLICE, RunningAggregate, with_running_aggregates
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin

# Maximum number of consecutive lines of a file that a task processes at once.
SLICE_LINES = 1_000_000


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return text files as ``file``, ``line_no``, ``line`` rows, plus their modification times."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"CSV source is missing: {path}")
    modified_at_utc = "convert_timezone('UTC', _metadata.file_modification_time)"
    raw_lines = pin(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "_metadata.file_size AS size",
            f"{modified_at_utc} AS loaded_at",
            "monotonically_increasing_id() AS id",
            "value",
        )
    )
    n_lines = count("*")
    file_window = Window.partitionBy("file")
    # The reader strips line feeds and any BOM, so use the file size to detect a trailing newline.
    excess_bytes = F.sum(F.sum(octet_length("value") + 1)).over(file_window) - col(
        "size"
    )
    blocks = raw_lines.groupBy("file", "block", "size", "loaded_at").agg(
        (
            F.sum(n_lines).over(file_window.orderBy("block"))
            - n_lines
            + 1
            - F.min("id")
        ).alias("shift"),
        when(
            excess_bytes.isin(1, 1 - len(BOM_UTF8)), F.sum(n_lines).over(file_window)
        ).alias("open_line"),
    )
    line_offsets = LookupTable(blocks, ["file", "block"])
    line_expr = "if(id + shift = open_line, value, value || '\n') AS line"
    return (
        line_offsets.attach(raw_lines).selectExpr(
            "file", "id + shift AS line_no", line_expr
        ),
        line_offsets.table.selectExpr("file AS file_name", "loaded_at").distinct(),
    )


def split_lines(files: DataFrame, key: str, content_col: str) -> DataFrame:
    """Explode one row per file into lines as :func:`read_lines` returns them, dropping any BOM."""
    text = regexp_replace(content_col, "\\A\N{BYTE ORDER MARK}", "")
    lines = regexp_extract_all(text, lit(r"[^\n]++\n?|\n"), 0)
    numbered_lines = files.select(col(key).alias("file"), posexplode(lines))
    return numbered_lines.selectExpr(
        "file", "bigint(pos) + 1 AS line_no", "col AS line"
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Return each record's ``file``, first ``line_no`` and ``line_text``, without its line ending.

    Scanning from the start of a file, a record is the shortest sequence of lines with valid
    quoting. If there is none, it is a single malformed line. An unclosed quote therefore corrupts
    only its own line, and a line inside a quoted field never becomes a separate record.
    """
    line_mapping = _multiline_record_ranges(lines).withColumn(
        "line_no", explode(sequence("first", "last"))
    )
    tagged_lines = LookupTable(line_mapping.drop("last"), ["file", "line_no"]).attach(
        lines
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    multiline_groups = tagged_lines.filter("first IS NOT NULL").groupBy("file", "first")
    records = tagged_lines.filter("first IS NULL").select("file", "line_no", "line")
    records = records.union(multiline_groups.agg(array_join(sorted_lines["line"], "")))
    return records.select("file", "line_no", _strip_line_ending().alias("line_text"))


def _strip_line_ending() -> Column:
    line = col("line")
    ending_length = when(line.endswith("\r\n"), 2).otherwise(
        line.endswith("\n").cast("int")
    )
    return left(line, length(line) - ending_length)


def _multiline_record_ranges(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    An open quote continues until the next *boundary*: a line that ends the record or makes it
    malformed. Only a boundary can open a quote, so a record spans two consecutive boundaries.
    A line that could both end one record and start another belongs to the earlier record, so in
    a chain of overlapping candidate ranges, every other range is a record.
    """
    text = _strip_line_ending()
    continuation = concat(lit('"'), text)
    boundaries = lines.filter(
        col("line").contains('"') & ~ends_inside_quotes(continuation)
    ).select(
        "file",
        "line_no",
        expr(f"line_no div {SLICE_LINES}").alias(SLICE),
        ends_inside_quotes(text).alias("opens"),
        is_well_quoted(continuation).alias("closes"),
    )
    previous_boundary = RunningAggregate(F.max, struct("line_no", "opens"))
    running_aggs = {"previous": previous_boundary, "n": RunningAggregate(F.sum, lit(1))}
    indexed_boundaries = with_running_aggregates(
        pin(boundaries), ["file"], ["line_no"], running_aggs
    ).filter("opens OR closes")
    is_candidate = col("previous.opens") & col("closes")
    boundary_index = zeroifnull("n")
    chain_start = {
        "start": RunningAggregate(
            F.max, when(~is_candidate.eqNullSafe(True), boundary_index)
        )
    }
    return (
        with_running_aggregates(
            pin(indexed_boundaries), ["file"], ["line_no"], chain_start
        )
        .filter(is_candidate & ((boundary_index - col("start")) % 2 == 1))
        .selectExpr("file", "previous.line_no AS first", "line_no AS last")
    )
