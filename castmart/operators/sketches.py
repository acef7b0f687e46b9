"""Approximate aggregates from mergeable sketches, for data too large to sort or count on each run.

Every row is scanned, but only fixed-size sketches are shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from math import inf, nextafter

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

# A quantile's relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 10_000
# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_count_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def approx_distinct(value: Column) -> Column:
    """Return an aggregate expression for the approximate count of distinct non-null values."""
    return hll_sketch_estimate(distinct_count_sketch(value))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_values`` and an ``estimate`` (an observed value) per group and ``pct``."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_values"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx(column, fractions, _ACCURACY).alias("estimate"),
        )
        .select(*by, "n_values", inline(arrays_zip("pct", "estimate")))
    )


def with_approx_percentile(
    df: DataFrame, column: str, name: str, n_quantiles: int = 1_000
) -> DataFrame:
    """Add an approximate percentile rank (fraction of strictly lower values) without a shuffle.

    The estimate is the fraction of evenly spaced quantiles below the row's value, accurate to
    about ``1 / n_quantiles``. A frequent value spans many quantiles, so it is ranked as accurately
    as a rare one. Rows with a null value are dropped.
    """
    rows = df.filter(col(column).isNotNull()).withColumn(
        "_value", col(column).cast("double")
    )
    midpoints = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    quantiles = rows.approxQuantile("_value", midpoints, 1 / _ACCURACY)
    if not quantiles:
        return rows.drop("_value").withColumn(name, lit(0.0))
    distinct_quantiles = sorted(set(quantiles))
    splits = [-inf, *(nextafter(value, inf) for value in distinct_quantiles), inf]
    bucket_ranks = (
        np.array([0, *(bisect_right(quantiles, value) for value in distinct_quantiles)])
        / n_quantiles
    )
    return (
        Bucketizer(splits=splits, inputCol="_value", outputCol="_step")
        .transform(rows)
        .withColumn(name, lit(bucket_ranks)[col("_step").cast("int")])
        .drop("_value", "_step")
    )


def rolling_approx_distinct(
    df: DataFrame, by: Sequence[str], date_col: str, column: str, window_days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and rolling (``in_period``) distinct counts per group and day.

    The window covers the current day and the ``window_days - 1`` before it. Each row is added to
    one daily sketch, and the daily sketches are merged over the window.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        df.groupBy(*by, date_col)
        .agg(distinct_count_sketch(col(column)).alias("sketch"))
        .select(
            *by,
            date_col,
            hll_sketch_estimate("sketch").alias("on_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "in_period"
            ),
        )
    )


def frequent_values(
    df: DataFrame, column: str, inverse_support: int = 1_000
) -> DataFrame:
    """Return values found in over ``1 / inverse_support`` of non-null rows, with their ``n_records``.

    The first pass finds candidates with ``inverse_support + 1`` counters and no false negatives.
    The second pass counts the candidates exactly and puts all other rows in a single group.
    """
    values = df.select(column).filter(col(column).isNotNull())
    sketch = values.freqItems([column], 1 / (inverse_support + 2))
    candidates = sketch.select(explode(sketch.columns[0]).alias("candidate"))
    counts = (
        values.join(broadcast(candidates), col(column) == col("candidate"), "left")
        .groupBy(col("candidate").alias(column))
        .agg(count("*").alias("n_records"))
    )
    is_frequent = col("n_records") * inverse_support > F.sum("n_records").over(
        Window.partitionBy()
    )
    return (
        counts.withColumn("is_frequent", is_frequent)
        .filter(col("is_frequent") & col(column).isNotNull())
        .drop("is_frequent")
    )
