"""Candidate generation for fuzzy matching of names that differ by one typo.

A name has one blocking key per character, and nearly all keys are unique to one name. Shuffling
one row per key costs many times the size of the names, so keys are packed into six bytes each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of keys per bucket. Larger buckets would make 32-bit hash collisions common.
BUCKET_KEYS = 250_000
# Number of names per batch when packing keys.
PACKED_NAMES = 50_000

# Bands are clamped to this magnitude, which can only add false positives.
_BAND_LIMIT = 10_000
# A packet stores the high bits of its row ids once, and the low bits with each key.
_ENTRY = np.dtype([("key", "<u4"), ("row", "<u2")])
_ROW_BITS = 16
_PACKET_SCHEMA = "bucket long, rows long, entries binary"


def find_typo_candidates(
    df: DataFrame, name: str, band: str, by: Sequence[str]
) -> DataFrame:
    """Return distinct normalized names that may share one of their ``typo_blocking_keys`` with another.

    Rows match only if they are equal on ``by`` and their integer ``band`` differs by at most one.
    There are no false negatives but a few false positives, so verify the candidates exactly.
    """
    clamped = greatest(least(band, lit(_BAND_LIMIT)), lit(-_BAND_LIMIT))
    rows = (
        df.filter(col(name).isNotNull())
        .select(name, *by, clamped.alias(band))
        .distinct()
    )
    rows = pin(rows.withColumn("_row", monotonically_increasing_id()))
    n_keys = rows.agg(F.sum(length(name) + 1)).first()[0]
    n_buckets = ceil((n_keys or 1) / BUCKET_KEYS)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_keys_by_bucket(names, n_buckets)
            for names in _coalesce_batches(batches)
        )

    names = rows.select("_row", name, xxhash64(lit(0), *by), band)
    packets = names.toDF("row", "name", "group", "band").mapInArrow(
        pack_batches, _PACKET_SCHEMA
    )
    candidates = (
        packets.groupBy("bucket")
        .applyInArrow(_rows_with_near_keys, "_row long")
        .distinct()
    )
    return LookupTable(candidates, ["_row"]).matching(rows).select(name).distinct()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= PACKED_NAMES:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _pack_keys_by_bucket(names: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Pack blocking keys by hash bucket, adding the band so keys in adjacent bands differ by one."""
    hashes, name_indices = _deletion_hashes(names["name"].to_pylist())
    hashes = _mix64(hashes + names["group"].to_numpy().view(np.uint64)[name_indices])
    bucket = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    hashes = hashes[order]
    name_indices = name_indices[order]
    bucket = bucket[order]

    entries = np.empty(len(hashes), _ENTRY)
    row_ids = names["row"].to_numpy()[name_indices]
    base_keys = np.clip(hashes.astype(np.uint32), _BAND_LIMIT, 2**32 - 1 - _BAND_LIMIT)
    entries["key"], entries["row"] = (
        base_keys + names["band"].to_numpy()[name_indices],
        row_ids,
    )
    high_bits = row_ids >> _ROW_BITS
    starts = np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (high_bits[1:] != high_bits[:-1])]
    )
    packed = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "rows": high_bits[starts],
            "entries": packed,
        }
    )


def _rows_with_near_keys(packets: pa.Table) -> pa.Table:
    packed = packets["entries"].to_pylist()
    entries = np.frombuffer(b"".join(packed), _ENTRY)
    entry_counts = [len(chunk) // _ENTRY.itemsize for chunk in packed]
    row_ids = (
        np.repeat(packets["rows"].to_numpy() << _ROW_BITS, entry_counts)
        + entries["row"]
    )
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    row_ids = row_ids[order]
    is_near = (np.diff(keys) <= 1) & (row_ids[1:] != row_ids[:-1])
    return pa.table({"_row": np.union1d(row_ids[1:][is_near], row_ids[:-1][is_near])})


def _deletion_hashes(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each name and its single-character deletions, and each hash's name index.

    A hash is a sum over the character bigrams of the space-padded name. It is therefore
    independent of word order, and deleting a character only replaces two terms with one.
    """

    def hash_bigrams(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _mix64((left << 32) | right)

    code_points = np.frombuffer(
        f" {' '.join(names)} ".encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    sizes = np.array([len(name) + 1 for name in names])
    ends = np.cumsum(sizes)
    bigram_hashes = hash_bigrams(code_points[:-1], code_points[1:])
    deltas = np.zeros_like(bigram_hashes)
    deltas[:-1] = (
        hash_bigrams(code_points[:-2], code_points[2:])
        - bigram_hashes[:-1]
        - bigram_hashes[1:]
    )
    # The position of each trailing space represents the unmodified name.
    deltas[ends - 1] = 0
    name_indices = np.repeat(np.arange(len(names)), sizes)
    return (
        np.add.reduceat(bigram_hashes, ends - sizes)[name_indices] + deltas,
        name_indices,
    )


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
