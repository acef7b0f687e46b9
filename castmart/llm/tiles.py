"""Pairwise comparison of shingle sets within candidate groups, in tiles of a bounded size.

The input is a membership table with one row per set and group: ``leader`` (the group key),
``doc_id``, ``size``, ``copies``, ``is_tight`` (true for at least one endpoint of every link) and
the set's ``earlier`` groups. The output has one row per linked set and tile: ``doc_id``, the
``root`` of its local component, and its number of ``links`` in that tile. Pairs are aggregated
within each task and are never shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from castmart.llm.arrays import lengths_to_offsets, expand_ranges
from castmart.llm.batches import map_groups, to_arrow_safe, slice_batches
from castmart.llm.words import build_shingle_sets
from castmart.operators.components import connected_components
from castmart.operators.skew import LookupTable, get_shuffle_partitions
from castmart.runtime.scratch import pin

# Approximate limits on the number of sets and shingles on each side of a tile.
TILE_SETS = 700
TILE_SHINGLES = 200_000

# Blocks smaller than this are not worth distributing across tasks.
_MIN_SETS = 32
# Posting lists that generate more pairs than this are batched into a dense matrix product.
_DENSE_PAIRS = 256
_DENSE_LISTS = 2_048


class CandidateGroupScanner:
    """Finds links within candidate groups, recomputing shingles from ``texts`` (doc_id, text)."""

    def __init__(
        self, members: DataFrame, texts: DataFrame, shingle_words: int, ratio: Fraction
    ):
        self.seats, self.texts = members, texts
        self.scan_tile = partial(_scan_tile, shingle_words, ratio)
        self.tasks = get_shuffle_partitions(members)
        self.fair_share = max(members.count() / self.tasks, _MIN_SETS)

    def all_links(self) -> DataFrame:
        """Find every link, counting it once at each endpoint."""
        return self._compare(self.seats.withColumn("faces_all", col("is_tight")))

    def connecting_links(self) -> DataFrame:
        """Find enough links for exact connected components, skipping already connected sets.

        The first pass compares all members of a large group with one of its blocks, which merges
        near-duplicates into one component. Only the members left outside that component still
        need to be compared with the whole group.
        """
        block_counts = self.seats.groupBy("leader").agg(
            self._blocks(lit(True), self.tasks).alias("n")
        )
        large_groups = LookupTable(block_counts.where("n > 1"), ["leader"])
        is_sampled = coalesce(pmod(F.hash("doc_id"), "n") == 0, lit(True))
        initial_links = self._compare(
            large_groups.attach(self.seats).withColumn("faces_all", is_sampled)
        )
        if large_groups.table.isEmpty():
            return initial_links

        components = connected_components(initial_links.drop("links")).toDF(
            "doc_id", "class", "weight"
        )
        members = pin(
            large_groups.matching(self.seats).join(components, "doc_id", "left")
        )
        members = _with_group_aggregate(
            members, F.max(struct("weight", "class"))["class"].alias("main")
        )
        members = members.withColumn("is_outside", expr("(class = main) IS NOT TRUE"))
        # Every missing link has an is_outside and an is_tight endpoint, so use the smaller subset.
        members = _with_group_aggregate(
            members, expr("count_if(is_outside) <= count_if(is_tight) AS few")
        )
        is_probe = expr("if(few, is_outside, is_tight)")
        return initial_links.union(
            self._compare(members.withColumn("faces_all", is_probe))
        )

    def _blocks(self, predicate: Column, max_parallelism: Column | int) -> Column:
        """Build an aggregate for the number of blocks to split sets matching ``predicate`` into.

        The count is high enough to meet the tile size limits. Groups that exceed the target rows
        per task are split further, into up to ``max_parallelism`` blocks.
        """
        n_sets = count_if(predicate)
        n_shingles = F.sum(when(predicate, col("size")))
        parallelism = least(n_sets / self.fair_share, lit(max_parallelism))
        target_blocks = greatest(
            n_sets / TILE_SETS, n_shingles / TILE_SHINGLES, parallelism
        )
        return least(n_sets, ceil(target_blocks))

    def _compare(self, members: DataFrame) -> DataFrame:
        """Compare each probe (a member with ``faces_all`` set) with its whole group.

        Probes are hashed into a group's ``front`` blocks and other members into its ``back``
        blocks. A tile pairs the blocks ``low`` and ``high``, and a group's tiles are assigned to
        tasks round-robin.
        """
        is_probe = col("faces_all")
        front = col("front")
        back = col("back")
        front_blocks = self._blocks(is_probe, isqrt(2 * self.tasks))
        block_counts = members.groupBy("leader").agg(
            front_blocks.alias("front"),
            self._blocks(~is_probe, self.tasks / (front_blocks + 1)).alias("back"),
            self._blocks(lit(True), self.tasks).alias("whole"),
        )
        # Most groups fit in a single tile and need no lookup entry.
        block_overrides = block_counts.where("whole > 1 OR front = 0")
        active_members = (
            LookupTable(block_overrides, ["leader"])
            .attach(members)
            .where(front.isNull() | (front > 0))
        )

        doc_hash = xxhash64("doc_id")
        block = when(is_probe, pmod(doc_hash, front)).otherwise(
            front + pmod(doc_hash, back)
        )
        n_paired_blocks = when(is_probe, front + back).otherwise(front)
        assignment = struct(
            *("leader", "earlier", "copies"),
            coalesce(block, lit(0)).alias("block"),
            coalesce(n_paired_blocks, lit(1)).alias("faced"),
            coalesce(front, lit(1)).alias("front"),
        )
        assignments_by_doc = active_members.groupBy("doc_id").agg(
            collect_list(assignment).alias("seats")
        )
        tile_index = F.hash("leader") + col("high") * front + col("low")
        tiles = (
            LookupTable(assignments_by_doc, ["doc_id"])
            .attach(self.texts, "inner")
            .select(
                "doc_id",
                to_arrow_safe(self.texts, "text").alias("text"),
                inline("seats"),
            )
            .withColumn("facing", expr("explode(sequence(0, faced - 1))"))
            .withColumns(
                {"low": least("block", "facing"), "high": greatest("block", "facing")}
            )
            .withColumn("task", pmod(tile_index, lit(self.tasks)).cast("int"))
            .repartitionById(self.tasks, "task")
        )
        schema = "doc_id long, root long, links long"
        return pin(
            map_groups(tiles, ["task", "leader", "low", "high"], self.scan_tile, schema)
        )


def _with_group_aggregate(members: DataFrame, aggregate: Column) -> DataFrame:
    return LookupTable(members.groupBy("leader").agg(aggregate), ["leader"]).attach(
        members
    )


def _scan_tile(shingle_words: int, ratio: Fraction, tile: pa.RecordBatch) -> list:
    """Return the id, local component root and link count of each linked set in a tile.

    Two sets may share several groups. Their link is counted only in the first one.
    """
    block, ids, copies = (
        tile[name].to_numpy() for name in ("block", "doc_id", "copies")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingle_batches = [
        build_shingle_sets(batch["text"], shingle_words)
        for batch in slice_batches([tile], "text")
    ]
    sizes = np.concatenate([np.diff(offsets) for offsets, _ in shingle_batches])
    offsets = lengths_to_offsets(sizes)
    hashes = np.concatenate([hashes for _, hashes in shingle_batches])

    intersection = _count_intersections(offsets, hashes, left, right)
    union = np.add.outer(sizes[left], sizes[right]) - intersection
    is_link = (intersection * ratio.denominator >= union * ratio.numerator) & (
        left[:, None] != right
    )
    earlier_groups = (
        lengths_to_offsets(tile["earlier"].value_lengths()),
        tile["earlier"].flatten().to_numpy(),
    )
    is_link &= _count_intersections(*earlier_groups, left, right) == 0

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        is_link @ copies[right],
        copies[left] @ is_link,
    )
    left_idx, right_idx = np.nonzero(is_link)
    roots = _find_component_roots(len(tile), left[left_idx], right[right_idx])
    linked_idx = np.flatnonzero(link_counts)
    return [ids[linked_idx], ids[roots[linked_idx]], link_counts[linked_idx]]


def _count_intersections(
    offsets: np.ndarray, elements: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets using inverted indexes."""
    counts = np.zeros((len(left), len(right)), np.int64)
    codes, uniques = pd.factorize(elements)

    def build_inverted_index(
        side: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        set_idx, positions = expand_ranges(offsets[side], np.diff(offsets)[side])
        lengths = np.bincount(codes[positions], minlength=len(uniques))
        return (
            lengths_to_offsets(lengths),
            lengths,
            set_idx[np.argsort(codes[positions])],
        )

    def get_postings(
        index: tuple, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths, set_idx = index
        list_idx, positions = expand_ranges(starts[list_ids], lengths[list_ids])
        return list_idx, set_idx[positions]

    def build_incidence_matrix(
        index: tuple, list_ids: np.ndarray, n_sets: int
    ) -> np.ndarray:
        matrix = np.zeros((len(list_ids), n_sets), np.float32)
        matrix[get_postings(index, list_ids)] = 1
        return matrix

    left_index = build_inverted_index(left)
    right_index = build_inverted_index(right)
    n_pairs = left_index[1] * right_index[1]
    shared_ids = np.flatnonzero(n_pairs)
    for start in range(0, len(shared_ids), _DENSE_LISTS):
        list_ids = shared_ids[start : start + _DENSE_LISTS]
        sparse_ids = list_ids[n_pairs[list_ids] <= _DENSE_PAIRS]
        dense_ids = list_ids[n_pairs[list_ids] > _DENSE_PAIRS]
        list_idx, rows = get_postings(left_index, sparse_ids)
        posting_idx, columns = get_postings(right_index, sparse_ids[list_idx])
        np.add.at(counts.ravel(), rows[posting_idx] * len(right) + columns, 1)
        if len(dense_ids):
            product = build_incidence_matrix(
                left_index, dense_ids, len(left)
            ).T @ build_incidence_matrix(right_index, dense_ids, len(right))
            counts += product.astype(np.int64)
    return counts


def _find_component_roots(
    n_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component. The graph must fit in one task."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[one] != root[other]).any():
        one = root[one[is_unmerged]]
        other = root[other[is_unmerged]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]
    return root
