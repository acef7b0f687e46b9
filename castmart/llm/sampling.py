"""Deterministic, size-bounded sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from castmart.operators.skew import LookupTable

_HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """Sample at most ``size`` distinct rows, overall or per value of the column ``by``.

    Rows are selected by a hash of all their columns, so neither order nor partitioning matters.
    They are filtered map-side, so only about twice the sample size is shuffled.
    """
    hash_fraction = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    n_distinct = approx_count_distinct(hash_fraction).alias("_rows")
    if by is None:
        candidates = df.filter(hash_fraction * df.agg(n_distinct).first()[0] < 2 * size)
        return candidates.distinct().orderBy(hash_fraction).limit(size)

    group_sizes = LookupTable(df.groupBy(by).agg(n_distinct), [by])
    candidates = (
        group_sizes.attach(df)
        .filter(hash_fraction * col("_rows") < 2 * size)
        .drop("_rows")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy(by).orderBy(hash_fraction))
    return (
        candidates.withColumn("_place", rank)
        .filter(col("_place") <= size)
        .drop("_place")
    )
