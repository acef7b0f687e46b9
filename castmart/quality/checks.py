"""Reusable data quality checks. Each check returns the violations it finds."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    shiftright,
    when,
)

from castmart.functions.categories import band
from castmart.functions.dates import timestamp_ntz_literal


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    is_null = {name: col(name).isNull() for name in columns}
    null_columns = array_compact(
        array(*(when(is_null[name], name) for name in columns))
    )
    invalid_df = df.filter(reduce(or_, is_null.values()))
    return invalid_df.select(explode(null_columns).alias("column_name"), "*")


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their counts in ``n_records``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def has_duplicate_integers(df: DataFrame, column: str) -> bool:
    """Return whether an integer column contains duplicates.

    Each bucket of 64 consecutive values is aggregated into a bitmask before the shuffle. For a
    dense key, such as a row number, this is far cheaper than finding duplicates with :func:`unique`.
    """
    key = col(column).cast("long")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    buckets_df = df.groupBy(shiftright(key, 6)).agg(
        (count(key) > bit_count(bit_or(bit))).alias("has_repeats")
    )
    return not buckets_df.filter("has_repeats").isEmpty()


def unaccepted_value(column: str, allowed: Collection[object]) -> Column:
    """Return the column's value as a string if it is not in ``allowed``, otherwise null."""
    return when(~col(column).isin(list(allowed)), col(column).cast("string"))


def accepted_values(
    df: DataFrame, allowed: Mapping[str, Collection[object]]
) -> DataFrame:
    """Return each column's disallowed non-null values as ``bad_value``, with ``n_records``."""
    invalid_df = df.select(
        *(unaccepted_value(name, allowed[name]).alias(name) for name in allowed)
    )
    return (
        invalid_df.unpivot([], list(allowed), "column_name", "bad_value")
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("n_records"))
    )


def row_count_equals(df: DataFrame, expected: int) -> DataFrame:
    """Return one row with the ``difference`` if the row count does not equal ``expected``."""
    return (
        df.agg(
            count("*").alias("n_rows"),
            lit(expected).cast("long").alias("expected_rows"),
        )
        .withColumn("difference", col("n_rows") - col("expected_rows"))
        .filter(col("difference") != 0)
    )


def rank_within_size(df: DataFrame, rank_column: str, size_column: str) -> DataFrame:
    """Return rows whose rank within their group exceeds the group size."""
    return df.filter(col(rank_column) > col(size_column))


def ranks_contiguous(df: DataFrame, rank_column: str) -> DataFrame:
    """Return one row if the maximum rank differs from the row count. An empty table passes.

    Ranks such as 1, 1, 3 pass too, so pair this check with :func:`unique`.
    """
    return df.agg(
        lit("gap in global ranks").alias("failure"),
        F.max(rank_column).alias("max_rank"),
        count("*").alias("n_rows"),
    ).filter(col("max_rank") != col("n_rows"))


def freshness(
    df: DataFrame,
    column: str,
    as_of: datetime,
    by: Sequence[str] = (),
    warn_after: timedelta = timedelta(days=7),
    error_after: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return each group's latest timestamp as ``max_<column>`` and its ``status`` at ``as_of``.

    Unlike the other checks, this also reports passes. A group with no timestamp is an ``error``.
    Uses ``as_of`` instead of the system clock so that reruns are deterministic.
    """
    max_timestamp = F.max(column)
    cutoffs = {
        "pass": timestamp_ntz_literal(as_of - warn_after),
        "warn": timestamp_ntz_literal(as_of - error_after),
    }
    return df.groupBy(*by).agg(
        max_timestamp.alias(f"max_{column}"),
        band(max_timestamp, cutoffs, "error").alias("status"),
    )
