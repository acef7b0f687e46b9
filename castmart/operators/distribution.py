"""Exact medians, percentiles, standard deviations and histograms for fixed-point columns.

The statistics build on :func:`value_counts`. Counts are partially aggregated before the shuffle,
so hot groups and hot values add no cost, and later steps process distinct values instead of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    shiftright,
    sqrt,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from castmart.functions.numbers import (
    WIDE_INTEGER,
    Number,
    decimal_literal,
    from_unscaled,
    top_row_count,
    ratio,
    rounded_ratio,
    to_score,
    to_unscaled,
    integer_divide,
)
from castmart.functions.reuse import built_once
from castmart.operators.frames import create_empty_df, get_column_scale
from castmart.operators.skew import LookupTable, null_safe_join
from castmart.operators.slices import (
    SLICE,
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)

COUNT_COL = "n"

# A slice spans 2**12 possible values, so a decimal(10,4) column has under five million slices.
_SLICE_BITS = 12
_NULL_SLICE = 2**62

_HISTOGRAM_SCHEMA = "bin int, bin_lo double, bin_hi double, n bigint, mean_score double"


def value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences of each value, including null, in each group."""
    return df.groupBy(*by, column).agg(F.count("*").alias(COUNT_COL))


def roll_up_counts(counts: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Re-aggregate value counts to a subset of their grouping keys."""
    return counts.groupBy(*by, column).agg(F.sum(COUNT_COL).alias(COUNT_COL))


def with_cumulative(
    counts: DataFrame, by: Sequence[str], column: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Add cumulative sums of weights over each group's distinct values, with nulls sorted last.

    For each weight this adds ``<name>_below``, its sum over strictly lower values, and
    ``<name>_total``, its sum over the group.
    """
    below_aggs = {
        f"{name}_below": RunningAggregate(F.sum, weight)
        for name, weight in weights.items()
    }
    total_aggs = {
        f"{name}_total": RunningAggregate(F.sum, weight, WindowFrame.GROUP)
        for name, weight in weights.items()
    }
    sliced_counts = counts.withColumn(
        SLICE, _value_slice_id(column, get_column_scale(counts, column))
    )
    return (
        with_running_aggregates(sliced_counts, by, [column], below_aggs | total_aggs)
        .withColumns({name: zeroifnull(name) for name in below_aggs})
        .drop(SLICE)
    )


@built_once
def moment_sums(column: str, scale: int) -> tuple[Column, ...]:
    """Build the ``n_values``, ``unit_sum`` and ``unit_square_sum`` aggregates over value counts.

    The sums use unscaled integer values, so they are exact.
    """
    unscaled = to_unscaled(col(column), scale).cast(WIDE_INTEGER)
    return (
        zeroifnull(F.sum(_non_null_count(column))).alias("n_values"),
        F.sum(unscaled * col(COUNT_COL)).alias("unit_sum"),
        F.sum(unscaled * unscaled * col(COUNT_COL)).alias("unit_square_sum"),
    )


@built_once
def unit_deviation() -> Column:
    """Compute the unscaled sample standard deviation from :func:`moment_sums`.

    The result is null for fewer than two values. The sum of squares is first centred in exact
    integer arithmetic, so identical values give exactly 0 and a small spread around a large
    mean does not lose precision.
    """
    n, total = col("n_values"), col("unit_sum")
    integer_mean = integer_divide(total, n).cast(WIDE_INTEGER)
    remainder = total - integer_mean * n
    centred_sum_squares = col("unit_square_sum") - integer_mean * (total + remainder)
    return sqrt(
        ratio(
            centred_sum_squares.cast("double") - ratio(remainder * remainder, n), n - 1
        )
    )


def describe(
    counts: DataFrame, by: Sequence[str], column: str, *extra_sums: Column
) -> DataFrame:
    """Compute unrounded statistics of each group's non-null values from its value counts.

    Returns ``n_rows``, ``n_values``, ``total``, ``lowest``, ``highest``, ``median`` (the mean
    of the two middle values) and ``deviation`` (sample standard deviation). All-null groups are
    retained, and a value's count may be split over several rows. ``extra_sums`` are additional
    aliased sum aggregates.

    Everything except the median comes from subtotals per slice of adjacent values. These also
    identify the one or two slices containing the median, so only those slices are sorted.
    """
    scale = get_column_scale(counts, column)
    sliced_counts = counts.withColumn(SLICE, _value_slice_id(column, scale))
    slice_stats = sliced_counts.groupBy(*by, SLICE).agg(
        F.sum(COUNT_COL).alias("n_rows"),
        *extra_sums,
        *_sums_and_extremes(column, scale),
    )
    stat_cols = slice_stats.columns[len(by) + 1 :]
    median_slices = _find_median_slices(slice_stats, by, stat_cols)
    running_window = Window.partitionBy(*by).orderBy(column)
    cumulative_count = F.min("n_before").over(running_window) + F.sum(COUNT_COL).over(
        running_window
    )
    lower_median = F.min(when(F.expr("2 * reached >= n_values"), col(column)))
    upper_median = F.min(when(F.expr("2 * reached > n_values"), col(column)))
    return (
        roll_up_counts(
            null_safe_join(sliced_counts, median_slices, [*by, SLICE], "inner"),
            median_slices.columns,
            column,
        )
        .withColumn("reached", cumulative_count)
        .groupBy(*by, *stat_cols)
        .agg(((lower_median + upper_median) * decimal_literal("0.5")).alias("median"))
        .transform(_with_sum_and_stddev, scale)
    )


def score_stats(
    counts: DataFrame,
    by: Sequence[str],
    column: str,
    suffix: str,
    *extra_sums: Column,
    digits: int = 3,
) -> DataFrame:
    """Compute each group's ``avg``, ``median``, ``max``, ``min``, ``stddev`` and ``sum``.

    The statistics are rounded half up and named ``<statistic>_<suffix>``. See :func:`describe`
    for the other columns.
    """
    stats = describe(counts, by, column, *extra_sums)
    return _round_stats(stats, suffix, digits, median=F.round("median", digits))


def moment_stats(
    df: DataFrame, by: Sequence[str], column: str, suffix: str, digits: int = 3
) -> DataFrame:
    """Compute the :func:`score_stats` statistics except the median, in a single aggregation."""
    scale = get_column_scale(df, column)
    sums = (
        df.withColumn(COUNT_COL, lit(1))
        .groupBy(*by)
        .agg(*_sums_and_extremes(column, scale))
    )
    return _round_stats(_with_sum_and_stddev(sums, scale), suffix, digits)


def percentiles(counts: DataFrame, column: str, name: str) -> DataFrame:
    """Compute each value's percentile rank: the fraction of other rows that are strictly lower.

    Ranks are rounded to 4 decimal places. Ties share a rank, nulls rank highest and a
    single-row input gets 0.
    """
    cumulative = with_cumulative(counts, [], column, {"rows": col(COUNT_COL)})
    fraction_below = rounded_ratio(col("rows_below"), col("rows_total") - 1, 4)
    percentile_rank = zeroifnull(fraction_below).cast(DecimalType(5, 4))
    return cumulative.select(column, percentile_rank.alias(name))


def with_percentile(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add each row's exact percentile rank; see :func:`percentiles`."""
    return LookupTable(
        percentiles(value_counts(df, [], column), column, name), [column]
    ).attach(df)


def group_mean_stddev(counts: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute each group's unscaled ``_mean`` and ``_deviation`` from value counts."""
    mean = ratio(col("unit_sum"), col("n_values")).alias("_mean")
    sums = counts.groupBy(*by).agg(
        *moment_sums(column, get_column_scale(counts, column))
    )
    return sums.select(*by, mean, unit_deviation().alias("_deviation"))


def zscore_sql(column: str, scale: int) -> str:
    """Return a SQL expression for the unrounded z-score, suitable for a view definition.

    Requires the columns from :func:`group_mean_stddev`. The z-score is 0 for every row of a
    group whose standard deviation is 0 or undefined. In other groups a null value gives null.
    """
    return f"if(_deviation > 0, (bigint(`{column}` * {10**scale}) - _mean) / _deviation, 0)"


def with_zscore(
    df: DataFrame, by: Sequence[str], column: str, name: str, precision: int = 14
) -> DataFrame:
    """Add each row's z-score within its group, rounded to 4 decimal places.

    Uses the sample standard deviation. A z-score is bounded by the square root of the group
    size, so the default ``precision`` is sufficient for any table.
    """
    stats_lookup = LookupTable(
        group_mean_stddev(value_counts(df, by, column), by, column), by
    )
    zscore = to_score(
        F.expr(zscore_sql(column, get_column_scale(df, column))), precision
    )
    return stats_lookup.attach(df).withColumn(name, zscore).drop("_mean", "_deviation")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count non-null values in equal-width bins from min to max, and include the overall mean.

    Empty bins are kept and the last bin includes its upper edge. If all values are equal, the
    range is that value plus and minus 0.5. The result is empty if there are no non-null values.
    """
    spark, value = df.sparkSession, col(column)
    low, high, mean = df.agg(
        F.min(value), F.max(value), ratio(F.sum(value), F.count(value))
    ).first()
    if low is None:
        return create_empty_df(spark, _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - Decimal("0.5"), high + Decimal("0.5")

    def get_bin_edge(index: Column) -> Column:
        return ratio(
            decimal_literal(low * bins) + index * decimal_literal(high - low), lit(bins)
        )

    bin_index = integer_divide(
        (value - decimal_literal(low)) * bins, decimal_literal(high - low)
    )
    return (
        value_counts(df.filter(value.isNotNull()), [], column)
        .select(least(bin_index, lit(bins - 1)).alias("id"), COUNT_COL)
        .unionByName(spark.range(bins, numPartitions=1).withColumn(COUNT_COL, lit(0)))
        .groupBy(col("id").cast("int").alias("bin"))
        .agg(F.sum(COUNT_COL).alias(COUNT_COL))
        .select(
            "bin",
            get_bin_edge(col("bin")).alias("bin_lo"),
            get_bin_edge(col("bin") + 1).alias("bin_hi"),
            COUNT_COL,
            lit(mean).alias("mean_score"),
        )
    )


def top_fraction_values(df: DataFrame, column: str, fraction: Number) -> DataFrame:
    """Return the distinct values in the top ``fraction`` of rows, with nulls ranked lowest."""
    negated_counts = value_counts(df, [], column).withColumn(column, -col(column))
    return (
        with_cumulative(negated_counts, [], column, {"rows": col(COUNT_COL)})
        .filter(
            col("rows_below")
            < top_row_count(col("rows_total"), decimal_literal(fraction))
        )
        .select((-col(column)).alias(column))
    )


def top_shares(
    df: DataFrame, by: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the share of each group's sum contributed by its top ``top_pct`` percent of values.

    Returns the row count ``n_top`` (rounded up, not extended to include ties), the ``cutoff``
    value and the ``share``.
    """
    value, count = col(column), col(COUNT_COL)
    counts = value_counts(df, by, column).filter(value.isNotNull())
    cumulative = with_cumulative(
        counts, by, column, {"rows": count, "sum": value * count}
    )
    rows_at_or_above = col("rows_total") - col("rows_below")
    excess_rows = rows_at_or_above - col("n_top")
    top_sum = col("sum_total") - col("sum_below") - excess_rows * value
    return (
        cumulative.withColumn("top_pct", explode(lit(list(percents))))
        .withColumn(
            "n_top", top_row_count(col("rows_total"), from_unscaled(col("top_pct"), 2))
        )
        .filter((excess_rows >= 0) & (excess_rows < count))
        .select(
            *by,
            "top_pct",
            "n_top",
            value.alias("cutoff"),
            ratio(top_sum, col("sum_total")).alias("share"),
        )
    )


def ks_distance(
    counts: DataFrame, by: Sequence[str], column: str, first: str, second: str
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov distance for each group that has both samples.

    ``counts`` has one row per group and value, with per-sample counts in the columns ``first``
    and ``second``. The result has the sample sizes under the same two names, and ``ks_distance``.
    """

    def compute_ecdf(sample: str) -> Column:
        return ratio(col(f"{sample}_below") + col(sample), col(f"{sample}_total"))

    ecdf_diff = F.abs(compute_ecdf(first) - compute_ecdf(second))
    sample_sizes = [F.sum(sample).alias(sample) for sample in (first, second)]
    return (
        with_cumulative(counts, by, column, {first: col(first), second: col(second)})
        .groupBy(*by)
        .agg(*sample_sizes, F.max(ecdf_diff).alias("ks_distance"))
        .filter((col(first) > 0) & (col(second) > 0))
    )


def _sums_and_extremes(column: str, scale: int) -> list[Column]:
    extremes = F.min(column).alias("lowest"), F.max(column).alias("highest")
    return [*moment_sums(column, scale), *extremes]


def _with_sum_and_stddev(sums: DataFrame, scale: int) -> DataFrame:
    total = from_unscaled(col("unit_sum"), scale)
    stddev = unit_deviation() / 10**scale
    stats = sums.withColumns({"total": total, "deviation": stddev})
    return stats.drop("unit_sum", "unit_square_sum")


def _round_stats(
    stats: DataFrame, suffix: str, digits: int, **extra_stats: Column
) -> DataFrame:
    stat_exprs = {
        "avg": rounded_ratio(col("total"), col("n_values"), digits),
        **extra_stats,
        "max": F.round("highest", digits),
        "min": F.round("lowest", digits),
        "stddev": col("deviation").cast(DecimalType(18, digits)),
        "sum": F.round("total", digits),
    }
    rounded_stats = stats.withColumns(
        {f"{name}_{suffix}": expr for name, expr in stat_exprs.items()}
    )
    return rounded_stats.drop(
        "n_values", "total", "lowest", "highest", "deviation", *extra_stats
    )


def _find_median_slices(
    slice_stats: DataFrame, by: Sequence[str], stat_cols: Sequence[str]
) -> DataFrame:
    """Return the slices holding each group's middle values, with group totals and ``n_before``."""
    running_window = Window.partitionBy(*by).orderBy(SLICE)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("n_values").over(running_window)
    agg_fns = dict.fromkeys(stat_cols, F.sum) | {"lowest": F.min, "highest": F.max}
    return (
        slice_stats.select(
            *by,
            SLICE,
            (cumulative_count - col("n_values")).alias("n_before"),
            cumulative_count.alias("reached"),
            *(agg_fns[name](name).over(group_window).alias(name) for name in stat_cols),
        )
        .filter("n_values BETWEEN 2 * n_before AND 2 * reached")
        .drop("reached")
    )


@built_once
def _value_slice_id(column: str, scale: int) -> Column:
    """Return the ID of the fixed-width value range containing a value; nulls sort last."""
    unscaled = to_unscaled(col(column), scale)
    return coalesce(shiftright(unscaled, _SLICE_BITS), lit(_NULL_SLICE))


@built_once
def _non_null_count(column: str) -> Column:
    return when(col(column).isNotNull(), col(COUNT_COL)).otherwise(0)
