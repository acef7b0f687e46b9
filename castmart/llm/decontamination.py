"""Detect benchmark contamination in documents with word-level approximate matching.

A CGK embedding (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime", 2016) is a random walk over a sequence. Each
step emits the current word, and a hash bit of the step and the word decides whether to advance.
Walks over similar sequences resynchronise after each edit, so a small edit distance becomes a
small Hamming distance.

Every item-sized window of every document is a candidate. A signature is built from a few sampled
positions of its embedding, and a simulation determines how many repetitions the target recall
needs. Signature collisions with an item are verified by exact edit distance. Windows that provably
share too few words with the benchmark are pruned before embedding.

The benchmark index is sent to the executors, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, struct, when, xxhash64

from castmart.llm.arrays import lengths_to_offsets, expand_ranges, find_runs, mix64
from castmart.llm.batches import map_slices
from castmart.llm.words import TokenizedTexts, hash_strings, normalise_texts
from castmart.operators.frames import union_by_name
from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

# Window sizes in words. Each item is covered by windows of the largest size that fits in it.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50)

_MATCH_SCHEMA = "doc_id long, item_id long, edit_distance int, item_words int, end_word long, is_leak boolean"
_BLOCK_CHARS = 2**21
_SAMPLED_POSITIONS = 4
_SAMPLINGS_PER_WALK = 8
_MAX_WALKS = 256
_TRIALS = 1_000
# Batch limits for embedding windows. Batches shrink when many items share a signature.
_WINDOWS_AT_ONCE = 2**14
_CANDIDATES_AT_ONCE = 2**17
# Word n-gram lengths used to prune windows that cannot match.
_NGRAM_LENGTHS = (1, 3)


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria and target recall for the benchmark search.

    Up to ``edit_rate`` of an item's words may be substituted, inserted or deleted. A copy with that
    many random edits is found with probability at least ``recall``; exact copies are always found.
    Items shorter than ``min_words`` must match exactly. They can occur in a longer text by chance,
    so they are reported but only count as contamination when they make up the entire text.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Expected 0 <= edit_rate < 0.5, 0 < recall < 1 and min_words > 0"
            )

    def allowed_edits(self, n_words: np.ndarray) -> np.ndarray:
        rate = Fraction(self.edit_rate).limit_denominator()
        return (
            n_words * rate.numerator // rate.denominator * (n_words >= self.min_words)
        )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: SearchSettings = SearchSettings(),
    block_chars: int = _BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching pair from ``docs`` (doc_id, text) and ``items`` (item_id, text).

    Each row has the word-level ``edit_distance`` of the closest match, the item length
    ``item_words`` and ``end_word``, the word offset at which the match ends. Ties go to the
    earliest match. Case and punctuation are ignored. Null and empty texts never match, items are
    deduplicated, and duplicate documents produce duplicate rows.

    Items are indexed in blocks of about ``block_chars`` characters to limit the data sent to each
    task. Each block requires one pass over the documents.
    """
    return _find_all_matches(docs, items, settings, block_chars).drop("is_leak")


def _find_all_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: SearchSettings,
    block_chars: int = _BLOCK_CHARS,
) -> DataFrame:
    """Return all matches, with ``is_leak`` false for a short item inside a longer text."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    items = items.select(col("item_id").cast("long"), "text").distinct()
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars

    def match_block(block_id: int) -> DataFrame:
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        index = _ItemIndex(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), settings
        )
        return pin(map_slices(texts, "text", index.matches, _MATCH_SCHEMA))

    return union_by_name(map(match_block, range(n_blocks)))


def contamination_report(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Report ``contaminated``, ``n_items`` and the closest match, if any, for each row of ``docs``.

    Short items found inside a longer text are counted separately in ``n_short_items``. Rows with
    the same id, including null, get the same result. Ties go to the smaller item id.
    """
    is_leak = col("is_leak")
    item_key = struct("item_id")
    matches_by_doc = _find_all_matches(docs, items, settings).groupBy("doc_id")
    summary = matches_by_doc.agg(
        count_distinct(when(is_leak, item_key)).alias("n_items"),
        count_distinct(when(~is_leak, item_key)).alias("n_short_items"),
        F.min(when(is_leak, struct("edit_distance", "item_id", "end_word"))).alias(
            "closest"
        ),
    )
    return (
        LookupTable(summary, ["doc_id"])
        .attach(docs.select("doc_id"))
        .selectExpr(
            "doc_id",
            "closest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.*",
            "coalesce(n_short_items, 0) AS n_short_items",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop every row whose ``doc_id`` is contaminated, preserving all columns."""
    contaminated_ids = (
        _find_all_matches(docs, items, settings)
        .where("is_leak")
        .select("doc_id")
        .distinct()
    )
    return LookupTable(contaminated_ids, ["doc_id"]).missing(docs)


def find_closest_substring(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``item``.

    Each column of the distance matrix is encoded as bit vectors of +1 and -1 deltas (Myers, "A fast
    bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
    """
    word_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos, v_neg, distance = mask, 0, len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        equal = word_masks.get(word, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos) ^ v_pos | equal
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        if distance < best[0]:
            best = distance, end
    return best


def _compute_signatures(
    words: np.ndarray, starts: np.ndarray, size: int, seed: list[int]
) -> np.ndarray:
    """Run one CGK walk over each window and return one row of signatures per sampling."""
    rng = np.random.default_rng([size, *seed])
    n_steps = 2 * size
    multipliers = rng.integers(2**64, size=n_steps, dtype=np.uint64) | 1
    embedding = np.empty((n_steps, len(starts)), np.uint64)
    cursors, ends = starts.copy(), starts + size
    for step, multiplier in enumerate(multipliers):
        # Past the window's end the word is 0, which hashes to 0 and never advances the cursor.
        embedding[step] = words.take(cursors, mode="clip") * (cursors < ends)
        cursors += (embedding[step] * multiplier >> 63).view(np.int64)

    # Sample one position per segment of the walk so that a signature spans different words.
    shape = (_SAMPLINGS_PER_WALK, _SAMPLED_POSITIONS)
    positions = (
        (np.arange(_SAMPLED_POSITIONS) + rng.random(shape))
        * n_steps
        // _SAMPLED_POSITIONS
    )
    factors = rng.integers(2**64, size=(*shape, 1), dtype=np.uint64) | 1
    return (embedding[positions.astype(int)] * factors).sum(axis=1)


def _estimate_walk_count(size: int, n_edits: int, settings: SearchSettings) -> int:
    """Estimate the number of walks needed for the target recall by simulating random edits."""
    rng = np.random.default_rng(settings.seed)
    width = size + n_edits + 1
    originals, new_words = rng.integers(1, 2**64, (2, _TRIALS, width), dtype=np.uint64)
    edited, positions = originals, np.arange(width)
    for edit in range(n_edits):
        edit_pos = rng.integers(size, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        shifted = np.take_along_axis(
            edited, (positions + shift * (positions >= edit_pos)) % width, axis=1
        )
        edited = np.where(
            (positions == edit_pos) & (shift < 1), new_words[:, [edit]], shifted
        )

    words = np.concatenate([originals, edited]).ravel()
    has_collided = np.zeros(_TRIALS, bool)
    for walk in range(_MAX_WALKS):
        signatures = _compute_signatures(
            words, np.arange(2 * _TRIALS) * width, size, [settings.seed, walk]
        )
        has_collided |= (signatures[:, :_TRIALS] == signatures[:, _TRIALS:]).any(axis=0)
        if has_collided.mean() >= settings.recall:
            return walk + 1
    raise ValueError(f"A recall of {settings.recall} is out of reach at this edit rate")


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    hashes = words
    for _ in range(length - 1):
        hashes = words + mix64(np.roll(hashes, -1))
    return hashes


class _WindowSignatureTable:
    """A lookup table from signatures to item windows of one size."""

    def __init__(
        self, index: _ItemIndex, items: np.ndarray, size: int, settings: SearchSettings
    ):
        lengths = index.lengths[items]
        self.size, self.seed = size, settings.seed
        # By the pigeonhole principle, one of an item's full windows has at most this many edits.
        self.edits = int((settings.allowed_edits(lengths) // (lengths // size)).max())
        self.walks = _estimate_walk_count(size, self.edits, settings)

        item_idx, window_idx = expand_ranges(
            np.zeros_like(lengths), -(-lengths // size)
        )
        self.items = items[item_idx]
        self.offsets = np.minimum(window_idx * size, lengths[item_idx] - size)
        starts = index.bounds[self.items] + self.offsets
        signatures = np.concatenate([*self._signed(index.words, starts)])
        order = np.argsort(signatures)
        keys, self.buckets = find_runs(signatures[order])
        self.keys = pd.Index(keys)
        self.windows = (order % len(item_idx)).astype(np.int32)
        self.at_once = min(
            _WINDOWS_AT_ONCE, 1 + _CANDIDATES_AT_ONCE // np.diff(self.buckets).max()
        )

    def candidates(
        self, words: np.ndarray, cumulative_hits: list[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield arrays of candidate items, window starts and implied item starts in ``words``."""
        starts = self._promising(cumulative_hits)
        for offset in range(0, len(starts), self.at_once):
            batch = starts[offset : offset + self.at_once]
            unique_pairs = np.empty(0, np.int64)
            for signatures in self._signed(words, batch):
                bucket = self.keys.get_indexer(signatures)
                hits = np.flatnonzero(bucket >= 0)
                begin = self.buckets[bucket[hits]]
                end = self.buckets[bucket[hits] + 1]
                hit_idx, entries = expand_ranges(begin, end - begin)
                pairs = (
                    batch[hits[hit_idx] % len(batch)] * len(self.items)
                    + self.windows[entries]
                )
                unique_pairs = pd.unique(np.concatenate([unique_pairs, pairs]))
            window_starts, window_idx = np.divmod(unique_pairs, len(self.items))
            yield self.items[window_idx], window_starts, window_starts - self.offsets[
                window_idx
            ]

    def _promising(self, cumulative_hits: list[np.ndarray]) -> np.ndarray:
        """Return window starts that pass the q-gram filter: an edit destroys at most q q-grams."""
        span, is_candidate = self.size + self.edits, True
        for length, prefix_sums in zip(_NGRAM_LENGTHS, cumulative_hits):
            min_hits = self.size - length + 1 - length * self.edits
            is_candidate = is_candidate & (
                prefix_sums[span:] - prefix_sums[:-span] >= min_hits
            )
        return np.flatnonzero(is_candidate)

    def _signed(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        for walk in range(self.walks):
            yield _compute_signatures(
                words, starts, self.size, [self.seed, walk]
            ).ravel()


class _ItemIndex:
    """An index over one block of benchmark items, for matching against document batches."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: SearchSettings):
        items = TokenizedTexts.of(normalise_texts(texts))
        self.ids = ids
        self.bounds = items.bounds
        self.lengths = items.lengths
        self.words = hash_strings(items.vocabulary)[items.codes]
        self.allowed = settings.allowed_edits(items.lengths)
        self.min_words = settings.min_words
        self.grams = [
            pd.Index(_hash_ngrams(self.words, length)).unique()
            for length in _NGRAM_LENGTHS
        ]
        non_empty = np.flatnonzero(items.lengths)
        sizes = np.take(
            WINDOW_SIZES, np.digitize(items.lengths[non_empty], WINDOW_SIZES) - 1
        )
        self.tables = [
            _WindowSignatureTable(self, non_empty[sizes == size], size, settings)
            for size in np.unique(sizes).tolist()
        ]

    def matches(self, docs: pa.RecordBatch) -> list:
        """Return the matches in one document batch as columns in ``_MATCH_SCHEMA`` order."""
        texts = TokenizedTexts.of(normalise_texts(docs["text"]))
        # Zero-pad each text so that no window spans two documents.
        padding = 2 * WINDOW_SIZES[-1]
        starts = texts.bounds[:-1] + padding * np.arange(1, len(docs) + 1)
        stops = starts + texts.lengths
        words = np.zeros(stops[-1] + padding, np.uint64)
        words[expand_ranges(starts, texts.lengths)[1]] = hash_strings(texts.vocabulary)[
            texts.codes
        ]

        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, start, stop in self._regions(words, starts, stops):
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            distance, end = find_closest_substring(
                item_words.tolist(), words[start:stop].tolist()
            )
            if distance <= self.allowed[item]:
                match = distance, start + end - starts[row]
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )

        table = np.array(
            [key + value for key, value in best_matches.items()], np.int64
        ).reshape(-1, 4)
        rows, items, distances, ends = table.T
        lengths = self.lengths[items]
        is_leak = (lengths >= self.min_words) | (lengths == texts.lengths[rows])
        return [
            docs["doc_id"].take(rows),
            self.ids.take(items),
            distances,
            lengths,
            ends,
            is_leak,
        ]

    def _regions(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[list]:
        """Yield the document row, item and word range of each candidate region to verify."""
        cumulative_hits = [
            lengths_to_offsets(
                ngrams.get_indexer(_hash_ngrams(words, length)) >= 0
            ).astype(np.int32)
            for length, ngrams in zip(_NGRAM_LENGTHS, self.grams)
        ]
        for table in self.tables:
            for items, window_starts, item_starts in table.candidates(
                words, cumulative_hits
            ):
                rows = np.minimum(
                    np.searchsorted(stops, window_starts, side="right"), len(stops) - 1
                )
                margin = 2 * self.allowed[items]
                region_starts = np.maximum(item_starts - margin, starts[rows])
                region_stops = np.minimum(
                    item_starts + self.lengths[items] + margin, stops[rows]
                )
                yield from _merge_overlapping_regions(
                    np.column_stack([rows, items, region_starts, region_stops]).tolist()
                )


def _merge_overlapping_regions(regions: list[list[int]]) -> list[list[int]]:
    """Merge overlapping word ranges for each (document, item) pair."""
    merged: list[list[int]] = []
    for region in sorted(regions):
        if merged and merged[-1][:2] == region[:2] and region[2] <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], region[3])
        else:
            merged.append(region)
    return merged
