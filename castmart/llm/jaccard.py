"""Near-duplicate clustering with an exact Jaccard self-join on word shingles.

The join is size-aware (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018) and operates on the rarest shingles of each set:

1. Deduplicate identical sets and count each shingle across the corpus.
2. Apply prefix filtering: two similar sets must overlap in their rarest shingles, their *prefix*.
   Small sets are joined on every two-shingle subset of their prefix. Large sets would have too many
   subsets, so they use inverted lists of single shingles. A cost model picks the size boundary.
3. Group all subsets and lists by their smallest member id, the *leader*. A thousand near-duplicates
   thus produce a few groups without materialising pairs. Large groups are split into tiles.
4. Scan each tile's inverted lists for exact intersection sizes. A task emits each set's link count
   and a single edge, which is enough to compute connected components.

Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    max_by,
    shiftright,
    size,
    struct,
    when,
)

from castmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    mix64,
)
from castmart.llm.batches import annotate, map_slices
from castmart.llm.packets import Items, shuffle_by_group, unpack
from castmart.llm.tiles import CandidateGroupScanner
from castmart.llm.words import build_shingle_sets
from castmart.operators.components import connected_components
from castmart.operators.skew import LookupTable, get_shuffle_partitions
from castmart.runtime.scratch import pin

# Target number of shingle occurrences per bin when counting frequencies.
BIN_SHINGLES = 1_000_000
# Fraction of texts sampled to detect hot shingles, which are too frequent to count in one bin.
PROBE_FRACTION = 0.01

_MEMBER_COLUMNS = ("doc_id", "size", "copies", "is_tight")
_MAX_COMMON_SHINGLES = 250_000
_COMMON_SAMPLE_THRESHOLD = 4
# Shuffling one row costs about as much as scanning this many entries of an inverted list.
_ENTRIES_PER_ROW = 1_000
# A rank packs a shingle's log2 count, scaled by _COUNT_STEPS, above its id in the low _ID_BITS.
_COUNT_STEPS = 32
_ID_BITS = 52


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    size_boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text), returning ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, with A to Z lower-cased. Two documents are linked if the
    exact Jaccard similarity of their shingle sets is at least ``threshold``. For each document,
    ``component_id`` is the smallest id in its connected component, and ``n_links`` is the number
    of directly linked documents, including exact duplicates. ``size_boundary`` overrides the
    maximum size of a small set and never affects the result.

    Counting links is linear in the number of links, which is quadratic in the number of distinct
    near-duplicates. Disabling ``count_links`` omits that column and finds the same clusters faster.

    A text with too few words forms one shingle. A null or blank text has no shingles or links.
    Duplicate ids are deduplicated by keeping the greatest text. Rows with a null id are ignored.
    """
    ratio = Fraction(threshold).limit_denominator()
    if not 0 < ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = _deduplicate_by_id(docs)
    fingerprint_fn = partial(_fingerprint_shingle_sets, shingle_words)
    sets = pin(
        annotate(texts, "text", fingerprint_fn, "size long, fingerprint binary").drop(
            "text"
        )
    )
    distinct_sets = pin(
        sets.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    bins = max(get_shuffle_partitions(docs), total_shingles // BIN_SHINGLES)
    prefixes = pin(
        _build_prefixes(
            _find_rarest_shingles(texts, shingle_words, ratio, bins),
            distinct_sets,
            ratio,
        )
    )
    if size_boundary is None:
        size_boundary = choose_size_boundary(prefixes, ratio)
    scanner = CandidateGroupScanner(
        _assign_candidate_groups(prefixes, ratio, size_boundary),
        texts,
        shingle_words,
        ratio,
    )
    links = scanner.all_links() if count_links else scanner.connecting_links()

    components = connected_components(links.select("doc_id", "root"))
    clusters = (
        distinct_sets.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .where("copies > 1 OR links > 0")
        .join(
            components.select(col("node").alias("doc_id"), "component"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(component, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
    ]
    columns += ["coalesce(links, 0) AS n_links"] if count_links else []
    return LookupTable(clusters, ["fingerprint"]).attach(sets).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Blank texts and rows with a null id belong to no cluster and are kept. For duplicate ids, the
    row with the greatest text is kept.
    """
    clusters = cluster_near_duplicates(
        docs, threshold, shingle_words, count_links=False
    )
    duplicates = LookupTable(
        clusters.where("doc_id != component_id").select("doc_id"), ["doc_id"]
    )
    retained_docs = duplicates.missing(docs)
    if not _has_duplicate_ids(docs):
        return retained_docs
    docs_by_id = retained_docs.where("doc_id IS NOT NULL").groupBy("doc_id")
    deduplicated = docs_by_id.agg(
        max_by(struct("*"), struct("text")).alias("row")
    ).select("row.*")
    return deduplicated.union(retained_docs.where("doc_id IS NULL"))


def choose_size_boundary(prefixes: DataFrame, ratio: Fraction) -> int:
    """Return the cheapest size boundary: enumerate subsets up to it, scan inverted lists above."""
    length = size("prefix").cast("double")
    n_entries = aggregate(
        "prefix",
        lit(0.0),
        lambda acc, rank: acc + F.pow(2.0, shiftright(rank, _ID_BITS) / _COUNT_STEPS),
    )
    costs = prefixes.groupBy(F.round(log2("size") * 8).alias("step")).agg(
        F.max("size"),
        F.sum(length * (length - 1) / 2),
        F.sum(length + n_entries / _ENTRIES_PER_ROW),
    )
    sizes, subset_costs, scan_costs = (
        column.to_numpy() for column in costs.drop("step").toArrow()
    )

    def estimate_cost(size_boundary: int) -> float:
        is_indexed = sizes * ratio.denominator >= (size_boundary + 1) * ratio.numerator
        return subset_costs[sizes <= size_boundary].sum() + scan_costs[is_indexed].sum()

    return min([0, *sorted(sizes.tolist())], key=estimate_cost)


def _has_duplicate_ids(docs: DataFrame) -> bool:
    return (
        not docs.groupBy("doc_id")
        .count()
        .where("doc_id IS NOT NULL AND count > 1")
        .isEmpty()
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    if _has_duplicate_ids(texts):
        return texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts


def _fingerprint_shingle_sets(shingle_words: int, texts: pa.Array) -> list:
    bounds, hashes = build_shingle_sets(texts, shingle_words)
    return [
        np.diff(bounds),
        [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(bounds)],
    ]


def _estimate_common_shingles(texts: DataFrame, shingle_words: int) -> pd.Series:
    """Estimate counts of the most frequent shingles. These affect performance, never the result."""

    def extract_shingles(batch: pa.RecordBatch) -> list:
        return [build_shingle_sets(batch["text"], shingle_words)[1].view(np.int64)]

    sample = map_slices(
        texts.sample(PROBE_FRACTION, seed=0), "text", extract_shingles, "shingle long"
    )
    common = (
        sample.groupBy("shingle")
        .count()
        .where(col("count") >= _COMMON_SAMPLE_THRESHOLD)
    )
    top = common.orderBy(desc("count")).limit(_MAX_COMMON_SHINGLES).toArrow()
    return pd.Series(
        top["count"].to_numpy() / PROBE_FRACTION, top["shingle"].to_numpy()
    )


def _find_rarest_shingles(
    texts: DataFrame, shingle_words: int, ratio: Fraction, bins: int
) -> DataFrame:
    """Count each document's shingles that also occur elsewhere, and return the rarest ``ranks``.

    Shingles are shuffled into bins as 31-bit keys, and repeated ones are then shuffled back by
    document. A key collision only overestimates frequency. Hot shingles get negative keys and are
    partitioned by document instead, to avoid skewed bins.
    """
    common_counts = _estimate_common_shingles(texts, shingle_words)

    def partition_shingles(batch: pa.RecordBatch) -> Items:
        bounds, hashes = build_shingle_sets(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
        common_idx = common_counts.index.get_indexer(hashes.view(np.int64))
        keys = np.where(
            common_idx < 0, (hashes >> 33).view(np.int64), ~common_idx
        ).astype(np.int32)
        return (
            (np.where(common_idx < 0, hashes, mix64(doc_ids)) % bins).astype(np.int32),
            doc_ids,
            keys,
        )

    def rank_shingles(packets: pa.RecordBatch) -> Items:
        bin_ids, doc_ids, keys = unpack(packets)
        codes, _ = pd.factorize(keys)
        counts = np.bincount(codes)[codes].astype(np.float64)
        counts[keys < 0] = common_counts.to_numpy()[~keys[keys < 0]]
        doc_ids, keys, counts = (array[counts > 1] for array in (doc_ids, keys, counts))
        shingle_ids = (keys + (keys >= 0) * (int(bin_ids[0]) << 31)) % 2**_ID_BITS
        ranks = (np.log2(counts) * _COUNT_STEPS).astype(
            np.int64
        ) << _ID_BITS | shingle_ids
        return mix64(doc_ids) % bins, doc_ids, ranks

    def select_rarest(packets: pa.RecordBatch) -> list:
        _, doc_ids, ranks = unpack(packets)
        order = np.lexsort([ranks, doc_ids])
        unique_ids, bounds = find_runs(doc_ids[order])
        n_repeated = np.diff(bounds)
        lengths = np.minimum(
            n_repeated,
            n_repeated - n_repeated * ratio.numerator // ratio.denominator + 2,
        )
        return [
            unique_ids,
            n_repeated,
            to_list_array(
                lengths_to_offsets(lengths),
                ranks[order[expand_ranges(bounds[:-1], lengths)[1]]],
            ),
        ]

    by_shingle = shuffle_by_group(
        partial(map_slices, texts, "text"), partition_shingles, bins, "int"
    )
    by_document = shuffle_by_group(by_shingle, rank_shingles, bins, "long")
    return by_document(select_rarest, "doc_id long, n_repeated long, ranks array<long>")


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum number of shingles a set of this ``size`` shares with any linked set."""
    return expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _build_prefixes(
    rarest_shingles: DataFrame, distinct_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Build the shingle prefix of each set that could meet the similarity threshold.

    A matching set may lack up to ``spare`` of a set's repeated shingles, so their rarest shared
    shingle is among the first ``spare + 1``, and the two rarest are among the first ``spare + 2``.

    The smaller set of a linked pair needs a higher overlap, and ``is_tight`` flags sets that could
    reach it. Two unflagged sets, such as pages that share only a long template, need no comparison.
    """
    is_tight = f"n_repeated * {ratio.numerator + ratio.denominator} >= size * {2 * ratio.numerator}"
    return (
        rarest_shingles.join(distinct_sets, "doc_id")
        .withColumn("spare", (col("n_repeated") - _min_overlap(ratio)).cast("int"))
        .where("spare >= 0")
        .withColumn("is_tight", expr(is_tight))
        .selectExpr(*_MEMBER_COLUMNS, "spare", "slice(ranks, 1, spare + 2) AS prefix")
    )


def _assign_candidate_groups(
    prefixes: DataFrame, ratio: Fraction, size_boundary: int
) -> DataFrame:
    """Return one row per set and group ``leader``, with its smaller leader ids in ``earlier``."""
    subsets = expr("""flatten(transform(prefix, (one, place) ->
             transform(slice(prefix, 1, place), other -> xxhash64(other, one))))""")
    # Small sets also enter the inverted index if they may match a large set or one shingle suffices.
    may_match_large = (
        col("size") * ratio.denominator >= (size_boundary + 1) * ratio.numerator
    )
    is_indexed = may_match_large | (_min_overlap(ratio) < 2)
    signatures = concat(
        when(col("size") <= size_boundary, subsets).otherwise(F.array()),
        when(is_indexed, expr("slice(prefix, 1, spare + 1)")).otherwise(F.array()),
    )
    postings = prefixes.select(*_MEMBER_COLUMNS, explode(signatures).alias("signature"))
    shared_signatures = (
        postings.groupBy("signature")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .where("leader < last")
    )
    with_leaders = LookupTable(shared_signatures.drop("last"), ["signature"]).attach(
        postings, "inner"
    )
    members = with_leaders.groupBy(*_MEMBER_COLUMNS).agg(
        collect_set("leader").alias("leaders")
    )
    return (
        pin(members)
        .withColumn("leader", explode("leaders"))
        .withColumn("earlier", expr("filter(leaders, other -> other < leader)"))
        .drop("leaders")
    )
