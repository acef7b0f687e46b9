"""Column-level reports for profiling a table and diffing two versions of it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from castmart.operators.ranking import with_row_number
from castmart.operators.skew import find_hot_keys, null_safe_join
from castmart.operators.slices import choose_slice_count
from castmart.runtime.scratch import pin

# Approximate row limit per pairing task, so that its sort fits in memory.
ROWS_PER_TASK = 500_000

# Maximum decimal precision that Spark stores in a single long.
_LONG_DIGITS = 18
_IS_NEW_COL = "_is_new"
_OCCURRENCE_COL = "_occurrence"


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type, exact counts, range (if numeric) and maximum length (if string).

    A single scan unpivots every cell into a narrow row, with one value column per data type
    rather than per source column. Duplicate values are partially aggregated before the shuffle,
    so metrics are computed once per distinct value.
    """
    widened_types = [_widen_type(field.dataType) for field in df.schema]
    slot_types = {
        f"slot{index}": dtype
        for index, dtype in enumerate(dict.fromkeys(widened_types))
    }

    def build_cell_struct(index: int) -> Column:
        values = (
            (df[index] if dtype == widened_types[index] else lit(None))
            .cast(dtype)
            .alias(slot)
            for slot, dtype in slot_types.items()
        )
        return struct(lit(index).alias("at"), *values)

    def build_metric(
        base_type: type[DataType], metric_fn: Callable[[Column], Column]
    ) -> Column:
        values = (
            col(slot)
            for slot, dtype in slot_types.items()
            if isinstance(dtype, base_type)
        )
        return coalesce(*map(metric_fn, [*values, lit(None)]))

    cells = df.select(inline(array(*map(build_cell_struct, range(len(widened_types))))))
    value_stats = cells.groupBy("at", *slot_types).agg(
        count("*").alias("n"),
        greatest(lit(False), *map(isnotnull, slot_types)).alias("is_value"),
        build_metric(NumericType, lambda value: value.cast("double")).alias("number"),
        build_metric(StringType, length).alias("length"),
    )
    # Placeholder rows ensure that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(
        len(widened_types), numPartitions=1
    ).selectExpr("int(id) AS at", "0 AS n", "false AS is_value")
    stats_by_column = value_stats.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("at")
    return stats_by_column.agg(
        get(lit(df.columns), "at").alias("column_name"),
        get(lit([data_type for _, data_type in df.dtypes]), "at").alias("data_type"),
        F.sum("n").alias("n_rows"),
        F.sum(when(~col("is_value"), col("n"))).alias("n_nulls"),
        count_if("is_value").alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max("length").alias("max_length"),
    ).drop("at")


def diff_columns(
    old: DataFrame, new: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Match old and new rows on ``keys`` and report the differences per column.

    Keys must be unique unless ``order_by`` is given, in which case rows sharing a key are paired
    in that order. Without keys, each side is expected to have a single row.

    Each column gets the row counts ``n_paired``, ``n_removed`` and ``n_added``, plus
    ``n_changed`` and, if it is numeric, ``max_abs_change``. Comparisons are null-safe.
    """
    new = new.select(*old.columns)
    pairs = (
        _pair_by_occurrence(old, new, keys, order_by)
        if order_by
        else _pair_by_key(old, new, keys)
    )
    has_old = col("_old").isNotNull()
    has_new = col("_new").isNotNull()

    def build_diff_stats(field: StructField) -> Column:
        old_value = col("_old")[field.name]
        new_value = col("_new")[field.name]
        abs_change = (
            F.abs(new_value - old_value)
            if isinstance(field.dataType, NumericType)
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count_if(has_old & has_new).alias("n_paired"),
            count_if(has_old & ~has_new).alias("n_removed"),
            count_if(has_new & ~has_old).alias("n_added"),
            count_if(has_old & has_new & ~old_value.eqNullSafe(new_value)).alias(
                "n_changed"
            ),
            F.max(abs_change.cast("double")).alias("max_abs_change"),
        )

    summary = pairs.agg(array(*map(build_diff_stats, old.schema)).alias("columns"))
    return summary.select(inline("columns"))


def _pair_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_old`` and ``_new`` row structs for each unique key. Either may be null."""

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*old.drop(_OCCURRENCE_COL).columns).alias(name))

    if keys:
        return null_safe_join(
            pack_rows(old, "_old"), pack_rows(new, "_new"), keys, "full"
        ).drop(*keys)
    combined = pack_rows(old, "_old").unionByName(
        pack_rows(new, "_new"), allowMissingColumns=True
    )
    return combined.agg(
        *(first(name, ignorenulls=True).alias(name) for name in combined.columns)
    )


def _pair_by_occurrence(
    old: DataFrame, new: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pair rows with non-unique keys, matching each key's n-th old row to its n-th new row.

    A single shuffle co-locates each key's old and new rows, which are then numbered and paired
    within the partition. Only rows with hot keys are numbered in slices and then joined.
    """
    combined = old.withColumn(_IS_NEW_COL, lit(False)).union(
        new.withColumn(_IS_NEW_COL, lit(True))
    )
    n_partitions = max(
        choose_slice_count(combined), ceil(combined.count() / ROWS_PER_TASK)
    )
    hot_keys = find_hot_keys(combined, keys)
    if hot_keys is None:
        return _pair_within_partitions(combined, keys, order_by, n_partitions)

    def number_hot_rows(df: DataFrame) -> DataFrame:
        return with_row_number(
            pin(null_safe_join(df, hot_keys, keys, "left_semi")),
            order_by,
            _OCCURRENCE_COL,
            keys,
        )

    regular_pairs = _pair_within_partitions(
        null_safe_join(combined, hot_keys, keys, "left_anti"),
        keys,
        order_by,
        n_partitions,
    )
    return regular_pairs.union(
        _pair_by_key(
            number_hot_rows(old), number_hot_rows(new), [*keys, _OCCURRENCE_COL]
        )
    )


def _pair_within_partitions(
    combined: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_partitions: int
) -> DataFrame:
    row_struct = struct(*combined.drop(_IS_NEW_COL).columns)
    is_new = col(_IS_NEW_COL)
    # Sorting by the hash first avoids most comparisons of the keys themselves.
    df = combined.repartition(n_partitions, *keys).withColumn("_hash", xxhash64(*keys))
    version_window = Window.partitionBy("_hash", *keys, _IS_NEW_COL).orderBy(*order_by)
    pair_window = Window.partitionBy("_hash", *keys, _OCCURRENCE_COL).orderBy(
        _IS_NEW_COL
    )
    df = df.withColumn(_OCCURRENCE_COL, row_number().over(version_window))
    df = df.withColumns(
        {
            "_next": lead(row_struct).over(pair_window),
            "_place": row_number().over(pair_window),
        }
    )
    return df.filter("_place = 1").select(
        when(~is_new, row_struct).alias("_old"),
        when(is_new, row_struct).otherwise(col("_next")).alias("_new"),
    )


def _widen_type(data_type: DataType) -> DataType:
    """Widen a type losslessly so that similar columns can share it."""
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, DecimalType):
        return DecimalType(max(data_type.precision, _LONG_DIGITS), data_type.scale)
    return data_type
