"""Window operations on groups that are too large for one task.

A window shuffles each group to one task. Here a group is split into range partitions, called
*slices*. Each slice is processed independently, seeded with the aggregates of preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto
from functools import cache
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from castmart.operators.skew import (
    find_hot_keys,
    null_safe_join,
    row_origin_id,
    get_shuffle_partitions,
)
from castmart.runtime.scratch import pin

SLICE = "_slice"
# Lower and upper bounds on the target number of rows per slice.
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 20_000_000

Order = Sequence[Column | str]

_ORIGIN = "_origin"
_IS_ROW = "_is_row"


class WindowFrame(Enum):
    """The frame of a running aggregate, relative to the current row within its group."""

    BEFORE = auto()
    AFTER = auto()
    GROUP = auto()


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding rows, the following rows or the whole group.

    ``combine`` must give the same result when applied to partial aggregates, like sum, min and max.
    """

    combine: Callable[[Column], Column]
    value: Column
    span: WindowFrame = WindowFrame.BEFORE


def choose_slice_count(df: DataFrame) -> int:
    """Return the slice count for ``df``: one per shuffle partition, subject to the size bounds."""
    n_rows = df.count()
    target_slices = min(get_shuffle_partitions(df), ceil(n_rows / MIN_SLICE_ROWS))
    return max(target_slices, ceil(n_rows / MAX_SLICE_ROWS), 1)


def partition_by_range(df: DataFrame, order: Order, n_slices: int) -> DataFrame:
    """Range-partition ``df`` into sorted slices of similar row count, with their id in ``SLICE``.

    Ties are broken by source location, so even heavily duplicated rows are distributed.
    Duplicates compress very well, so the partition count is fixed: otherwise adaptive query
    execution would coalesce the partitions based on their size in bytes.

    Spark resamples the range bounds whenever it plans the sort, so pin the result before reusing it.
    """
    return (
        df.withColumn(_ORIGIN, row_origin_id(df))
        .repartitionByRange(n_slices, *order, _ORIGIN)
        .drop(_ORIGIN)
        .sortWithinPartitions(*order)
        .withColumn(SLICE, spark_partition_id())
    )


def split_hot_groups(
    df: DataFrame, by: Sequence[str], order: Order, copies_matter: bool = True
) -> list[DataFrame]:
    """Return the non-hot groups unchanged, followed by any hot groups partitioned into slices.

    If ``copies_matter`` is false, hot groups are deduplicated before range partitioning.
    """
    hot_keys = find_hot_keys(df, by)
    if hot_keys is None:
        return [df]
    hot_rows = null_safe_join(df, hot_keys, by, "left_semi")
    if not copies_matter:
        hot_rows = pin(hot_rows.distinct())
    sliced = partition_by_range(hot_rows, [*by, *order], choose_slice_count(hot_rows))
    return [null_safe_join(df, hot_keys, by, "left_anti"), pin(sliced)]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates in ascending ``order``. An empty frame yields null.

    If ``df`` has a ``SLICE`` column, which must be non-decreasing along that order, each window
    partition holds at most one slice of a group, or one summary row per slice. Otherwise this
    uses a plain window.
    """
    rows = df.withColumns({name: agg.value for name, agg in columns.items()})
    if SLICE not in df.columns:
        return rows.withColumns(_window_expressions(columns, by, order))
    seed_rows = _slice_offsets(rows, by, columns).withColumn(_IS_ROW, lit(False))
    # Seed rows already hold the group totals, so drop them from data rows to avoid double counting.
    total_cols = [
        name for name, agg in columns.items() if agg.span is WindowFrame.GROUP
    ]
    rows = rows.drop(*total_cols).withColumn(_IS_ROW, lit(True))
    return (
        rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(_window_expressions(columns, [*by, SLICE], order, lead=[_IS_ROW]))
        .filter(_IS_ROW)
        .drop(_IS_ROW)
    )


def _slice_offsets(
    rows: DataFrame, by: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one seed row per group and slice, holding the initial value of each aggregate."""
    return (
        rows.groupBy(*by, SLICE)
        .agg(*(agg.combine(col(name)).alias(name) for name, agg in columns.items()))
        .withColumns(_window_expressions(columns, by, [SLICE]))
    )


def _window_expressions(
    columns: Mapping[str, RunningAggregate],
    by: Sequence[str],
    order: Sequence[str],
    lead: Sequence[str] = (),
) -> dict[str, Column]:
    """Build a window expression per aggregate column. ``lead`` always sorts first, ascending."""
    window = Window.partitionBy(*by)

    @cache
    def build_window(frame: WindowFrame) -> WindowSpec:
        sort_keys = map(desc, order) if frame is WindowFrame.AFTER else order
        end = Window.unboundedFollowing if frame is WindowFrame.GROUP else -1
        return window.orderBy(*lead, *sort_keys).rowsBetween(
            Window.unboundedPreceding, end
        )

    return {
        name: agg.combine(col(name)).over(build_window(agg.span))
        for name, agg in columns.items()
    }
