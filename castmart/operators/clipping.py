"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from castmart.functions.numbers import from_unscaled, ratio, to_unscaled
from castmart.operators.distribution import (
    COUNT_COL,
    moment_sums,
    unit_deviation,
    value_counts,
)
from castmart.operators.frames import get_column_scale, union_by_name
from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

# Maximum number of distinct values for a group to be clipped in a single task.
TASK_VALUES = 1_000_000

_UNSCALED_COL = "units"


def sigma_clip(
    df: DataFrame, by: Sequence[str], column: str, n_sigma: int = 3
) -> DataFrame:
    """Iteratively remove values more than ``n_sigma`` sample standard deviations from the mean.

    For each group with a non-null value, returns ``n_values``, ``n_kept``, ``n_passes`` (passes
    that removed values), and the ``mean``, ``deviation`` and ``highest`` of the retained values.

    Clipping runs on value counts. The retained values form a contiguous range, so only its
    bounds need to be found.
    """
    scale = get_column_scale(df, column)
    counts = value_counts(df, by, column).filter(col(column).isNotNull())
    counts = pin(
        counts.select(
            *by, to_unscaled(col(column), scale).alias(_UNSCALED_COL), COUNT_COL
        )
    )
    bounds_lookup = LookupTable(_compute_clip_bounds(counts, by, n_sigma), by)
    is_in_bounds = col(_UNSCALED_COL).between(col("low"), col("high"))
    masked_counts = bounds_lookup.attach(counts).withColumn(
        _UNSCALED_COL, when(is_in_bounds, col(_UNSCALED_COL))
    )
    return (
        masked_counts.groupBy(*by, "n_passes")
        .agg(
            F.sum(COUNT_COL).alias(COUNT_COL),
            F.max(_UNSCALED_COL).alias("top"),
            *moment_sums(_UNSCALED_COL, 0),
        )
        .select(
            *by,
            col(COUNT_COL).alias("n_values"),
            col("n_values").alias("n_kept"),
            "n_passes",
            (ratio(col("unit_sum"), col("n_values")) / 10**scale).alias("mean"),
            (unit_deviation() / 10**scale).alias("deviation"),
            from_unscaled(col("top"), scale).alias("highest"),
        )
    )


def _compute_clip_bounds(
    counts: DataFrame, by: Sequence[str], n_sigma: int
) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of each group's retained values, and ``n_passes``.

    While a group has too many distinct values for one task, each pass runs as a Spark job.
    """
    bounds_dfs = []
    for n_passes in count():
        oversized_groups = _find_oversized_groups(counts, by, n_sigma)
        if oversized_groups.isEmpty():
            return union_by_name(
                [*bounds_dfs, _clip_in_tasks(counts, by, n_sigma, n_passes)]
            )
        bounds_lookup = LookupTable(oversized_groups, by)
        counts_with_bounds = bounds_lookup.attach(counts)
        converged_groups = bounds_lookup.table.filter("is_settled").select(
            *by, "low", "high"
        )
        bounds_dfs.append(converged_groups.withColumn("n_passes", lit(n_passes)))
        small_group_counts = counts_with_bounds.filter("is_settled IS NULL").select(
            *counts.columns
        )
        bounds_dfs.append(_clip_in_tasks(small_group_counts, by, n_sigma, n_passes))
        remaining = counts_with_bounds.filter(
            f"NOT is_settled AND {_UNSCALED_COL} BETWEEN floor AND ceiling"
        )
        counts = pin(remaining.select(*counts.columns))


def _make_bounds_fn(n_sigma: int) -> Callable[[int, int, int], tuple[int, int]]:
    """Build a function that maps a count, sum and sum of squares to inclusive clip bounds.

    It uses integer arithmetic, so a value exactly on a bound is retained by both the
    distributed and the single-task code path.
    """

    def compute_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
        # A value x is retained if abs(n * x - total) <= max_distance.
        max_distance = isqrt(
            n_sigma**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
        )
        return -((max_distance - total) // n), (total + max_distance) // n

    return compute_bounds


def _find_oversized_groups(
    counts: DataFrame, by: Sequence[str], n_sigma: int
) -> DataFrame:
    """Return groups too large for one task, with their next pass's ``floor`` and ``ceiling``."""
    compute_bounds = _make_bounds_fn(n_sigma)

    @arrow_udf("array<long>")
    def bounds_udf(n: pa.Array, total: pa.Array, sum_squares: pa.Array) -> pa.Array:
        group_sums = zip(n.to_pylist(), total.to_pylist(), sum_squares.to_pylist())
        return pa.array(
            [compute_bounds(*map(int, sums)) for sums in group_sums],
            pa.list_(pa.int64()),
        )

    return (
        counts.groupBy(*by)
        .agg(
            F.count("*").alias("n_distinct"),
            F.min(_UNSCALED_COL).alias("low"),
            F.max(_UNSCALED_COL).alias("high"),
            *moment_sums(_UNSCALED_COL, 0),
        )
        .filter(col("n_distinct") > TASK_VALUES)
        .withColumn("limits", bounds_udf("n_values", "unit_sum", "unit_square_sum"))
        .select(
            *by, "low", "high", expr("limits[0] AS floor"), expr("limits[1] AS ceiling")
        )
        .withColumn("is_settled", expr("low >= floor AND high <= ceiling"))
    )


def _clip_in_tasks(
    counts: DataFrame, by: Sequence[str], n_sigma: int, completed_passes: int
) -> DataFrame:
    """Run each group's remaining clipping passes in a single task, using exact prefix sums."""
    compute_bounds = _make_bounds_fn(n_sigma)

    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(_UNSCALED_COL)
        unscaled = group[_UNSCALED_COL].to_numpy()
        weights = group[COUNT_COL].to_numpy().astype(object)
        values = unscaled.astype(object)
        prefix_sums = [
            np.concatenate([[0], np.cumsum(weights * values**power)])
            for power in range(3)
        ]
        start, end, n_passes = 0, len(unscaled), completed_passes
        while end - start > 1:
            lower, upper = compute_bounds(
                *(int(sums[end] - sums[start]) for sums in prefix_sums)
            )
            new_start = max(start, np.searchsorted(unscaled, lower, "left"))
            new_end = min(end, np.searchsorted(unscaled, upper, "right"))
            if (new_start, new_end) == (start, end):
                break
            start, end, n_passes = new_start, new_end, n_passes + 1
        bounds = {"low": unscaled[start : start + 1], "high": unscaled[end - 1 : end]}
        keys = {key: group[key][:1] for key in by}
        return pa.table(
            {**keys, **bounds, "n_passes": pa.array([n_passes], pa.int32())}
        )

    schema = counts.select(*by).schema.add("low", "long").add("high", "long")
    return counts.groupBy(*by).applyInArrow(
        clip_group, schema.add("n_passes", "integer")
    )
