"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from castmart.runtime.scratch import create_scratch_folder, pin

# Broadcast limits on a table's Parquet size and decoded size, respectively. Both must be met.
BROADCAST_BYTES = 16 * 2**20
BROADCAST_DECODED_BYTES = 48 * 2**20
# Keys with fewer rows than this are not worth splitting.
HOT_KEY_ROWS = 20_000
# Sampling fraction used to estimate the row count per key.
PROBE_FRACTION = 0.01

# Maximum number of hot keys. Any key beyond this limit has under 1/_HOT_KEY_COUNT of the rows.
_HOT_KEY_COUNT = 2_000
# Files this small are not worth a Spark job to estimate their decoded size.
_TRIVIAL_BYTES = 64 * 2**10
_BITMAP_BITS = 2**26
_SALT = "_salt"
_IS_HOT = "_is_hot"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def row_origin_id(df: DataFrame) -> Column:
    """Return an id that distinguishes duplicate rows by their source location.

    It combines the input partition id with, for rows read directly from Parquet, their 1,024-row
    block in the file. Unlike a random salt it is stable across task retries, so it is a safe
    shuffle key.
    """
    partition_id = spark_partition_id().cast("long")
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return partition_id
    return shiftleft(partition_id, 32) + shiftright(row_index, 10)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with a broadcast hint, or None if there are none.

    A key is hot if it has more rows than both an average shuffle partition and ``HOT_KEY_ROWS``.
    Counts are estimated from a sample. The result only affects partitioning: every row is
    processed whether or not its key is detected.
    """
    top_keys = (
        df.select(*keys)
        .sample(PROBE_FRACTION, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(grouping_id().alias("_is_total"), count("*").alias("_probed"))
        .orderBy(desc("_is_total"), desc("_probed"))
        .limit(1 + _HOT_KEY_COUNT)
    )
    sample_counts = [row["_probed"] for row in top_keys.collect()]
    if not sample_counts:
        return None
    threshold = max(
        sample_counts[0] / get_shuffle_partitions(df), HOT_KEY_ROWS * PROBE_FRACTION
    )
    if sample_counts[1] <= threshold:
        return None
    hot_keys = top_keys.filter((col("_is_total") == 0) & (col("_probed") > threshold))
    return broadcast(pin(hot_keys.select(*keys)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def can_broadcast(table: DataFrame, stored_bytes: int) -> bool:
    """Return whether a stored table is small enough to broadcast.

    Repetitive rows compress well, so the decoded size is checked as well as the file size.
    """
    if stored_bytes > BROADCAST_BYTES:
        return False
    if stored_bytes <= _TRIVIAL_BYTES:
        return True
    lengths = (
        zeroifnull(octet_length(table[name].cast("string"))) for name in table.columns
    )
    decoded_bytes = table.agg(F.sum(sum(8 + length for length in lengths))).first()[0]
    return (decoded_bytes or 0) <= BROADCAST_DECODED_BYTES


class LookupTable:
    """A lookup table with one or a few rows per key, for joining to large DataFrames.

    It is materialized once and its size determines the join strategy. Small tables are broadcast.
    Large ones use a shuffle join with hot keys salted. For inner, semi and anti joins, a
    fixed-size Bloom filter keeps most unmatched rows out of the shuffle.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        folder = create_scratch_folder(table.sparkSession, "lookup")
        self.table = pin(table, folder)
        self.keys = list(keys)
        self.is_small = can_broadcast(self.table, folder.size_in_bytes())

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``rows``. A ``left`` or ``inner`` join adds its non-key columns."""
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), self.keys, how)
        # Equal keys of different types hash differently, so the Bloom filter needs matching types.
        if (
            how == "left"
            or rows.select(self.keys).dtypes != self.table.select(self.keys).dtypes
        ):
            return self._attach_by_shuffle(rows, how)
        candidates, unmatched = self._sifted(rows)
        joined = self._attach_by_shuffle(candidates, how)
        return joined.union(unmatched) if how == "left_anti" else joined

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self.attach(rows, "left_semi")

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self.attach(rows, "left_anti")

    def view(self, names: Mapping[str, str]) -> LookupTable:
        """Select and rename columns of the stored table. ``names`` must include every join key."""
        view = copy(self)
        view.table = self.table.select(
            *(col(old).alias(new) for old, new in names.items())
        )
        view.keys = [names[key] for key in self.keys]
        return view

    def _sifted(self, rows: DataFrame) -> list[DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches with a one-hash Bloom filter."""
        bit_index = pmod(xxhash64(*self.keys), lit(_BITMAP_BITS))
        word_index = shiftright(bit_index, 6).alias("_word")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        bitmap = broadcast(
            self.table.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
        )
        joined = rows.select("*", word_index).join(bitmap, "_word", "left")
        is_set = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        return [
            joined.filter(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        ]

    def _attach_by_shuffle(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = find_hot_keys(rows, self.keys)
        if hot_keys is None:
            return null_safe_join(rows, self.table, self.keys, how)
        return self._attach_salted(rows, hot_keys.withColumn(_IS_HOT, lit(True)), how)

    def _attach_salted(self, rows: DataFrame, hot: DataFrame, how: str) -> DataFrame:
        n_salts = when(col(_IS_HOT), get_shuffle_partitions(rows)).otherwise(1)
        flagged = null_safe_join(
            rows.withColumn(_SALT, F.hash(row_origin_id(rows))), hot, self.keys, "left"
        )
        salted = flagged.withColumn(_SALT, pmod(_SALT, n_salts))
        replicated = null_safe_join(self.table, hot, self.keys, "left").withColumn(
            _SALT, explode(sequence(lit(0), n_salts - 1))
        )
        joined = null_safe_join(
            salted.drop(_IS_HOT), replicated.drop(_IS_HOT), [*self.keys, _SALT], how
        )
        return joined.drop(_SALT)
