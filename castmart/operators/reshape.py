"""Pivot and unpivot helpers for converting between long and wide formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def crosstab(
    df: DataFrame, index: str, column: str, value: str, categories: Sequence[str]
) -> DataFrame:
    """Pivot to one sum of ``value`` per category, plus their ``total``. Empty cells are 0."""

    def sum_categories(*selected: str):
        return coalesce(F.sum(when(col(column).isin(*selected), col(value))), lit(0))

    category_sums = [
        sum_categories(category).alias(category) for category in categories
    ]
    return df.groupBy(index).agg(
        *category_sums, sum_categories(*categories).alias("total")
    )


def unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot all columns to ``metric, value`` rows, casting to string and keeping nulls."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    return string_df.unpivot([], df.columns, "metric", "value")
