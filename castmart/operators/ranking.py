"""Exact row numbering, top-k and pagination without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
)

from castmart.functions.numbers import Number, decimal_literal, top_row_count
from castmart.operators.distribution import with_cumulative
from castmart.operators.frames import overall
from castmart.operators.skew import LookupTable
from castmart.operators.slices import (
    SLICE,
    Order,
    partition_by_range,
    choose_slice_count,
)
from castmart.runtime.scratch import pin

# Up to this k, each task computes a local top-k, which avoids a full sort.
# It is also the largest limit that Spark pushes below a window by default.
SMALL_LIST_THRESHOLD = 1_000
# Up to this row count, a full sort is faster than pruning rows before sorting.
FULL_SORT_ROWS = 4_000_000

Grouping = Sequence[Column | str]

_POSITION_COL = "_place"


class RowNumberSpec(NamedTuple):
    """A row number column's name, its grouping keys and an optional group size column."""

    name: str
    by: Grouping = ()
    size: str | None = None


def with_row_numbers(
    df: DataFrame, order: Order, specs: Sequence[RowNumberSpec]
) -> DataFrame:
    """Add 1-based row numbers for several groupings that share one sort order.

    The rows are shuffled once, regardless of skew or the number of groupings. Each slice (range
    partition) is numbered locally, then offset by the row counts of the preceding slices.
    ``df`` is read more than once, so pin it if it is expensive to compute.
    """
    n_slices = choose_slice_count(df)
    if n_slices == 1:
        return _number_in_windows(df, order, specs)
    key_columns, keyed_specs = {}, []
    for spec in specs:
        spec_keys = {
            f"_{spec.name}_key{i}": _to_column(key) for i, key in enumerate(spec.by)
        }
        key_columns |= spec_keys
        keyed_specs.append(spec._replace(by=list(spec_keys)))
    sliced = with_slice_ids(
        partition_by_range(df, order, n_slices).withColumns(key_columns), keyed_specs
    )
    return _apply_slice_offsets(pin(sliced), keyed_specs, df.columns)


def with_slice_ids(sliced: DataFrame, specs: Sequence[RowNumberSpec]) -> DataFrame:
    """Add ids that are consecutive within each group of each sorted slice.

    Grouping keys must be column names. Add :func:`slice_offsets` to the ids to get row numbers.
    """
    sliced = sliced.withColumn(_POSITION_COL, monotonically_increasing_id())
    for name, by, _ in specs:
        if by:
            # Sorting makes each group contiguous, and ids are consecutive within a partition.
            sorted_by_group = sliced.sortWithinPartitions(*by, _POSITION_COL)
            sliced = sorted_by_group.withColumn(name, monotonically_increasing_id())
        else:
            sliced = sliced.withColumn(name, col(_POSITION_COL))
    return sliced.drop(_POSITION_COL)


def slice_offsets(sliced: DataFrame, specs: Sequence[RowNumberSpec]) -> DataFrame:
    """Return the id-to-row-number offset ``_<name>_shift`` and group sizes per slice and key."""
    first_ids = [F.min(name).alias(f"_{name}_shift") for name, _, _ in specs]
    slice_stats = sliced.groupBy(*_slice_group_keys(specs)).agg(
        count("*").alias("_rows"), *first_ids
    )
    return slice_stats.withColumns(_offset_windows(specs))


def with_row_number(
    df: DataFrame, order: Order, name: str, by: Grouping = ()
) -> DataFrame:
    """Add a 1-based row number within each group. Tied rows get different numbers.

    With a single grouping, the keys prefix the sort order, which avoids re-sorting each slice.
    """
    n_slices = choose_slice_count(df)
    if n_slices == 1:
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(name, row_number().over(window).cast("long"))
    keys = {f"_key{i}": _to_column(key) for i, key in enumerate(by)}
    ids = {name: monotonically_increasing_id()}
    sliced = pin(
        partition_by_range(df, [*by, *order], n_slices).withColumns(keys | ids)
    )
    return _apply_slice_offsets(sliced, [RowNumberSpec(name, list(keys))], df.columns)


def with_row_number_where(
    df: DataFrame, order: Order, name: str, condition: Column
) -> DataFrame:
    """Return the rows matching ``condition``, with their row numbers in the unfiltered data.

    All rows are sorted once, but only matches are materialized. The rest are counted per slice.
    """
    sliced = partition_by_range(df, order, choose_slice_count(df)).withColumn(
        name, monotonically_increasing_id()
    )
    offset_col = f"_{name}_shift"
    matched_row = when(condition, struct(*df.columns, name)).alias("row")
    grouped = pin(
        sliced.groupBy(SLICE, matched_row).agg(
            count("*").alias("n"), F.min(name).alias("first")
        )
    )
    slice_stats = grouped.groupBy(SLICE).agg(
        F.sum("n").alias("_rows"), F.min("first").alias(offset_col)
    )
    offsets = broadcast(slice_stats.withColumns(_offset_windows([RowNumberSpec(name)])))
    matched = (
        grouped.filter("row IS NOT NULL")
        .join(offsets, SLICE)
        .select("row.*", offset_col)
    )
    return matched.withColumn(name, col(name) + col(offset_col)).drop(offset_col)


def with_row_number_at(
    df: DataFrame, order: Order, name: str, lead: Column, values: DataFrame
) -> DataFrame:
    """Return rows selected by their ``lead`` value, with their global row numbers.

    ``lead`` must be fixed-point and non-decreasing along ``order``, nulls last. The result has
    at least the rows whose ``lead`` is in the single-column DataFrame ``values``. Rows with equal
    ``lead`` are contiguous, so rows with other values are only counted, not sorted. This suits
    a bounded number of values. For a fraction of all rows, use :func:`with_row_number_where`.
    """
    if df.count() <= FULL_SORT_ROWS:
        return with_row_number(df, order, name)
    rows = df.withColumn("_lead", lead)
    skipped_counts = (
        rows.select("_lead", lit(False).alias("is_wanted"))
        .union(values.select("*", lit(True)))
        .groupBy("_lead")
        .agg(when(~bool_or("is_wanted"), count("*")).alias("n_skipped"))
    )
    cumulative = with_cumulative(
        skipped_counts, [], "_lead", {"_skipped": col("n_skipped")}
    )
    offsets = LookupTable(
        cumulative.filter("n_skipped IS NULL").select("_lead", "_skipped_below"),
        ["_lead"],
    )
    numbered = with_row_number(
        pin(offsets.attach(rows, "inner").drop("_lead")), order, name
    )
    return numbered.withColumn(name, col(name) + col("_skipped_below")).drop(
        "_skipped_below"
    )


def with_position(
    summary: DataFrame, order: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a small summary table.

    This sorts in a single partition, so it is for tables with one row per category. For tables
    that grow with the data, use :func:`with_row_number`.
    """
    return summary.withColumn(
        name, row_number().over(Window.orderBy(*order)).cast("long")
    )


def with_top_fraction(
    df: DataFrame,
    rank_col: str,
    name: str,
    fraction: Number = "0.01",
    size: Column | None = None,
) -> DataFrame:
    """Flag the top ``fraction`` of rows. The row count is rounded up and the cutoff may split ties.

    Pass the total row count as ``size``, if known, to avoid recounting.
    """
    size = overall(df, count("*")) if size is None else size
    return df.withColumn(
        name, col(rank_col) <= top_row_count(size, decimal_literal(fraction))
    )


def top_k(df: DataFrame, order: Order, k: int, name: str = "position") -> DataFrame:
    """Return the first ``k`` rows, numbered from 1."""
    if k > SMALL_LIST_THRESHOLD:
        return with_row_number(df, order, name).filter(col(name) <= k)
    return with_position(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For small ``k``, each input task keeps only its local top ``k`` per group before the shuffle.
    """
    if k > SMALL_LIST_THRESHOLD:
        return with_row_number(df, order, name, by).filter(col(name) <= k)
    return (
        df.withColumn(name, row_number().over(Window.partitionBy(*by).orderBy(*order)))
        .filter(col(name) <= k)
        .withColumn(name, col(name).cast("long"))
    )


def page(
    df: DataFrame, order: Order, offset: int, size: int, name: str = "position"
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with their global row numbers."""
    if offset < 0 or size < 1:
        raise ValueError(
            "A page needs an offset of at least 0 and a size of at least 1"
        )
    return top_k(df, order, offset + size, name).filter(col(name) > offset)


def _number_in_windows(
    df: DataFrame, order: Order, specs: Sequence[RowNumberSpec]
) -> DataFrame:
    """Add row numbers with plain window functions, for data known to fit in one slice."""
    numbered = with_position(df, order, _POSITION_COL)
    columns = []
    for name, by, size in specs:
        window = Window.partitionBy(*by)
        columns.append(
            row_number().over(window.orderBy(_POSITION_COL)).cast("long").alias(name)
        )
        if size:
            columns.append(count("*").over(window).alias(size))
    return numbered.select(*df.columns, *columns)


def _apply_slice_offsets(
    sliced: DataFrame, specs: Sequence[RowNumberSpec], keep_cols: list[str]
) -> DataFrame:
    """Convert partition-local ids to row numbers using one offset row per slice and key."""
    result_cols = []
    for name, _, size in specs:
        result_cols.append((col(name) + col(f"_{name}_shift")).alias(name))
        result_cols += [size] if size else []
    offsets = slice_offsets(sliced, specs)
    join_keys = _slice_group_keys(specs)
    if join_keys == [SLICE]:
        # Without grouping keys there is exactly one offset row per slice, so broadcast is safe.
        return sliced.join(broadcast(offsets), SLICE).select(*keep_cols, *result_cols)
    return (
        LookupTable(offsets, join_keys).attach(sliced).select(*keep_cols, *result_cols)
    )


def _slice_group_keys(specs: Sequence[RowNumberSpec]) -> list[str]:
    return [SLICE, *dict.fromkeys(key for spec in specs for key in spec.by)]


def _offset_windows(specs: Sequence[RowNumberSpec]) -> dict[str, Column]:
    """Build offset and group size expressions from ``_rows`` and the first id in ``_<name>_shift``."""
    expressions = {}
    for name, by, size in specs:
        offset_col = f"_{name}_shift"
        window = Window.partitionBy(*by).orderBy(SLICE)
        rows_before = F.sum("_rows").over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        first_id = F.min(offset_col).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        expressions[offset_col] = zeroifnull(rows_before) + 1 - first_id
        if size:
            full_window = window.rangeBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            expressions[size] = F.sum("_rows").over(full_window)
    return expressions


def _to_column(key: Column | str) -> Column:
    return col(key) if isinstance(key, str) else key
