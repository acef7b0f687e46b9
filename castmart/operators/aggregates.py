"""Per-group counts, percentages and top-ranked values, and comparisons with group statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from castmart.functions.numbers import percent, rounded_ratio
from castmart.operators.distribution import COUNT_COL, score_stats, value_counts
from castmart.operators.skew import LookupTable

# Preserves full double precision for values from 0.001 up, and leaves 18 integer digits for sums.
_HIGH_PRECISION_DECIMAL = DecimalType(38, 20)


def counted(condition: Column) -> Column:
    """Return an aggregate that sums the value counts where ``condition`` is true."""
    return zeroifnull(F.sum(when(condition, col(COUNT_COL))))


def category_counts(
    category: Column, values: Iterable[str], alias_format: str = "n_{}"
) -> tuple[Column, ...]:
    """Return aggregates that sum the value counts for each value, named using ``alias_format``."""
    return tuple(
        counted(category == value).alias(alias_format.format(value)) for value in values
    )


def conditional_pct(condition: Column, digits: int = 2) -> Column:
    """Return an aggregate for the percentage of all rows where ``condition`` is true."""
    return percent(count_if(condition), count("*"), digits)


def first_by_keys(value: Column, ascending_keys: Sequence[Column]) -> Column:
    """Return an aggregate that takes ``value`` from the first row in key order, with nulls last.

    Each task keeps one candidate per group, which avoids collecting a group's values into a list.
    """
    nulls_last_keys = [expr for key in ascending_keys for expr in (key.isNull(), key)]
    return min_by(value, struct(*nulls_last_keys))


def share(count_col: str, within: Sequence[str] = (), digits: int = 2) -> Column:
    """Return ``count_col`` as a percentage of the grand total, or of the total ``within`` its group.

    This uses a window, so it is intended for tables already aggregated to one row per category.
    """
    return percent(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*within)), digits
    )


def group_sizes(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> LookupTable:
    """Return a lookup table of row counts per group. Null keys form their own group."""
    return LookupTable(
        df.groupBy(*group_cols).agg(count("*").alias(output_col)), group_cols
    )


def audit(
    df: DataFrame, group_cols: Sequence[str], distinct_col: str, value_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_distinct`` and ``mean`` for each group.

    ``n_distinct`` is the exact distinct count of ``distinct_col``. ``mean`` is the average of
    ``value_col``, computed in decimal arithmetic and rounded to 2 decimal places.
    """
    decimal_value = col(value_col).cast(_HIGH_PRECISION_DECIMAL)
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_distinct(distinct_col).alias("n_distinct"),
        rounded_ratio(F.sum(decimal_value), count(value_col), 2).alias("mean"),
    )


def compare_to_group(
    selected: DataFrame, population: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Add ``avg_in_group``, ``median_in_group`` and ``diff_from_avg`` to the selected rows.

    Group statistics are computed over the whole population, not just the selected rows.
    """
    group_stats = score_stats(
        value_counts(population, group_cols, column), group_cols, column, "in_group"
    )
    return (
        LookupTable(
            group_stats.select(*group_cols, "avg_in_group", "median_in_group"),
            group_cols,
        )
        .attach(selected)
        .withColumn("diff_from_avg", col(column) - col("avg_in_group"))
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_type`` and the table's ``n_rows``."""
    columns = [
        struct(lit(name).alias("column_name"), lit(type_name).alias("column_type"))
        for name, type_name in df.dtypes
    ]
    return df.agg(count("*").alias("n_rows")).select(inline(array(*columns)), "n_rows")
