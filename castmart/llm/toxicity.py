"""Toxic passage detection using maximal scoring segments.

1. Each word is scored by the log-odds that it, or its stem, occurs in toxic rather than clean text.
   The odds are smoothed by a Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' words", 2008).
   Words without such evidence get a small penalty, so neutral text has a negative expected score.
2. One linear scan finds all maximal segments (Ruzzo and Tompa, "A linear time algorithm for
   finding all maximal scoring subsequences", 1999).
3. A clean text of n words has about ``K n exp(-lambda S)`` segments of score S by chance (Karlin
   and Altschul, 1990). Both constants are fitted on out-of-fold scores. This gives each segment a
   significance that is adjusted for text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from castmart.llm.arrays import to_list_array, mix64
from castmart.llm.batches import annotate, map_slices, temp_column_name
from castmart.llm.words import (
    TokenizedTexts,
    hash_strings,
    build_shingle_sets,
    normalise_texts,
)
from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

# Score penalty for each neutral word inside a passage.
WORD_PENALTY = 0.1
# Minimum significance for a passage to be reported and its text classified as toxic.
SIGNIFICANCE_THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5)
# Minimum weight for a word to be strong evidence: even at its lower confidence bound, it is four
# times as common in toxic texts. Repeats of such words are not discounted.
_STRONG_EVIDENCE_THRESHOLD = np.log(4)
# A weaker word may be neutral but bursty, so its repeats within this many words are discounted.
_REPEAT_WINDOW_WORDS = 50
_FOLDS = 4
_SHINGLE_WORDS = 5
# MinHash LSH: texts are near-duplicates if all hashes match in at least one band.
_BANDS, _BAND_HASHES = 6, 10
_PASSAGE_TYPE = (
    "struct<start: long, stop: long, log_odds: double, significance: double>"
)


class Segment(NamedTuple):
    """A span of words from ``first`` to ``last`` (inclusive), with the sum of their scores."""

    first: int
    last: int
    score: float


@dataclass(frozen=True)
class EvidenceSettings:
    """Smoothing and threshold settings for treating a token as evidence of toxicity.

    The prior is a pseudo-count of ``prior_texts`` texts, split by class frequency. After smoothing,
    a token must be at least ``min_lift`` times as common in toxic texts. Its weight is its log-odds
    minus ``errors`` standard errors.
    """

    prior_texts: float = 2.0
    min_lift: float = 4.0
    errors: float = 1.5

    def weight(
        self, total_clean: float, total_toxic: float, clean: Column, toxic: Column
    ) -> Column:
        if not (total_toxic and total_clean):
            return lit(0.0)
        toxic_rate = total_toxic / (total_toxic + total_clean)
        toxic = toxic + self.prior_texts * toxic_rate
        clean = clean + self.prior_texts * (1 - toxic_rate)
        log_odds = log(toxic / clean * (total_clean / total_toxic))
        lower_bound = log_odds - self.errors * sqrt(1 / toxic + 1 / clean)
        return when(exp(log_odds) >= self.min_lift, lower_bound).otherwise(0.0)


@dataclass(frozen=True)
class GumbelCalibration:
    """Gumbel distribution of a clean text's top segment score, plus the unexplained toxic rate."""

    decay: float = 1.0
    log_scale: float = 0.0
    unexplained: float = 0.0

    def significance(self, scores: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return the probability that a clean text of this length has no segment scoring as high."""
        log_expected = (
            self.log_scale + np.log(np.maximum(n_words, 1)) - self.decay * scores
        )
        return np.exp(-np.exp(np.minimum(log_expected, 50))) * (scores > 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Positive weights keyed by token hash, and their calibration.

    The ``lexicon`` is sent to every task. Weights that don't fit overflow to the table ``rest``.
    """

    lexicon: pd.Series
    law: GumbelCalibration
    rest: LookupTable | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    evidence: EvidenceSettings = EvidenceSettings(),
    lexicon_size: int = 200_000,
) -> ToxicityModel:
    """Train on every text in ``docs`` (doc_id, text) that has a row in ``labels`` (doc_id, toxic).

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Duplicates and
    near-duplicates share one unit of sample weight, so a heavily duplicated toxic text doesn't
    inflate the weights of its neutral words. The top ``lexicon_size`` tokens are held in memory and
    all others are joined to the texts, with the same result. Unless both classes have examples, the
    model classifies nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    valid_labels = LookupTable(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    )
    labelled = _join_for_reuse(docs.select("doc_id", "text"), valid_labels)
    votes = _assign_folds_and_votes(labelled)
    examples = _join_for_reuse(labelled.drop("toxic"), votes)
    totals = np.zeros((_FOLDS, 2))
    for fold, toxic, total in (
        votes.table.groupBy("fold", "toxic").sum("vote").collect()
    ):
        totals[fold, toxic] = total

    weights = _learn_token_weights(examples, totals, evidence)
    max_weight = greatest(*weights.columns[1:])
    positive_weights = pin(weights.where(max_weight > 0))
    top_weights = positive_weights.orderBy(max_weight.desc(), "token").limit(
        lexicon_size + 1
    )
    lexicons = top_weights.toArrow().to_pandas().set_index("token")
    overflow = None
    if len(lexicons) > lexicon_size:
        cutoff_weight = float(lexicons.iloc[-1].max())
        cutoff_token = int(lexicons.index[-1])
        is_overflow = (max_weight < cutoff_weight) | (
            (max_weight == cutoff_weight) & (col("token") >= cutoff_token)
        )
        lexicons = lexicons.iloc[:-1]
        overflow = LookupTable(positive_weights.where(is_overflow), ["token"])
    calibration = _calibrate(examples, lexicons, overflow)
    overflow = overflow and overflow.view({"token": "token", "all": "all"})
    return ToxicityModel(lexicons["all"][lexicons["all"] > 0], calibration, overflow)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the toxic ``passages``.

    Each passage has the character range ``start:stop``, its log-odds and its significance. If there
    are significant passages, the score is the probability that at least one is not due to chance.
    Otherwise it is below 0.5 and increases with the top segment score. Null and empty texts get the
    lowest score. All rows are kept, including duplicates, and existing columns with these three
    names are replaced.
    """
    calibration = model.law
    lexicons = model.lexicon.to_frame("all")

    def score_text(
        normalised: pa.Scalar, n_words: int, segments: list[Segment]
    ) -> tuple:
        scores = np.array([segment.score for segment in segments])
        probs = calibration.significance(scores, n_words)
        significant = [
            (seg, prob)
            for seg, prob in zip(segments, probs)
            if prob >= SIGNIFICANCE_THRESHOLD
        ]
        if not significant:
            floor = calibration.unexplained * (1 - 0.5 * np.exp(-scores.max(initial=0)))
            return (
                floor + (1 - floor / SIGNIFICANCE_THRESHOLD) * probs.max(initial=0),
                0,
                [],
            )
        spans = [word.span() for word in re.finditer("[^ ]+", normalised.as_py())]
        passages = [
            (spans[seg.first][0], spans[seg.last][1], seg.score, prob)
            for seg, prob in significant
        ]
        return 1 - np.prod([1 - prob for _, prob in significant]), 1, passages

    def score_batch(texts: pa.Array, *joined_weights: pa.Array) -> list:
        normalised = normalise_texts(texts)
        words = TokenizedTexts.of(normalised)
        lexicon = _merge_joined_weights(lexicons, joined_weights)["all"]
        return list(
            zip(
                *map(
                    score_text,
                    normalised,
                    words.lengths,
                    _find_text_segments(words, lexicon),
                )
            )
        )

    docs, weight_cols = _with_weights(docs, text, model.rest)
    schema = f"score double, predicted int, passages array<{_PASSAGE_TYPE}>"
    return annotate(docs, text, score_batch, schema, beside=weight_cols).drop(
        *weight_cols
    )


def find_maximal_segments(
    positions: Sequence[int], gains: Sequence[float], cost: float
) -> list[Segment]:
    """Find all maximal segments of a sequence scoring ``gains`` at ``positions``, else ``-cost``.

    Each candidate segment stores the cumulative score before and after it, and a pointer to the
    nearest earlier candidate with a lower starting total. These pointers keep the scan linear.
    """
    candidates: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, gain in zip(positions, gains):
        first, start_total = position, total - cost * (position - prev_position - 1)
        total = start_total + gain
        prev_position = position
        idx = len(candidates) - 1
        while idx >= 0:
            start, _, before, after, pointer = candidates[idx]
            if before < start_total:
                if after >= total:
                    break
                first, start_total = start, before
                del candidates[idx:]
            idx = pointer
        candidates.append((first, position, start_total, total, idx))
    return [
        Segment(first, last, after - before)
        for first, last, before, after, _ in candidates
    ]


def _hash_tokens(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each vocabulary word and its stem at each stem length."""
    tokens = [hash_strings(words.vocabulary)]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        tokens.append(hash_strings(stems.dictionary)[stems.indices] ^ length)
    return [hashes.view(np.int64) for hashes in tokens]


def _with_weights(
    docs: DataFrame, text: str, overflow: LookupTable | None
) -> tuple[DataFrame, list[str]]:
    """Join each text to its ``overflow`` token weights. Also return the added column names."""
    if overflow is None:
        return docs, []

    def extract_tokens(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(normalise_texts(batch["text"]))
        word_doc_pairs = pd.unique(
            words.codes.astype(np.int64) * len(batch) + words.owners
        )
        word_idx, doc_idx = np.divmod(word_doc_pairs, len(batch))
        tokens = [hashes[word_idx] for hashes in _hash_tokens(words)]
        return [
            np.tile(batch[join_key].to_numpy()[doc_idx], len(tokens)),
            np.concatenate(tokens),
        ]

    # Hash collisions on the join key are harmless: the texts just receive unused weights.
    join_key = temp_column_name()
    weights_col = temp_column_name()
    docs = docs.withColumn(join_key, xxhash64(text))
    texts = docs.select(join_key, col(text).alias("text"))
    tokens = map_slices(texts, "text", extract_tokens, f"{join_key} long, token long")
    weights_agg = collect_set(struct(*overflow.table.columns)).alias(weights_col)
    weights_by_text = LookupTable(
        overflow.attach(tokens, "inner").groupBy(join_key).agg(weights_agg), [join_key]
    )
    return weights_by_text.attach(docs).drop(join_key), [weights_col]


def _merge_joined_weights(
    lexicons: pd.DataFrame, joined_weights: Sequence[pa.Array]
) -> pd.DataFrame:
    """Combine the in-memory weights with those joined to a batch of texts."""
    for weight_lists in joined_weights:
        weights = pa.RecordBatch.from_struct_array(weight_lists.flatten()).to_pandas()
        lexicons = pd.concat(
            [lexicons, weights.drop_duplicates("token").set_index("token")]
        )
    return lexicons


def _find_text_segments(
    words: TokenizedTexts, lexicon: pd.Series
) -> Iterator[list[Segment]]:
    """Yield the maximal segments of each text."""
    weights = [
        lexicon.reindex(hashes, fill_value=0.0) for hashes in _hash_tokens(words)
    ]
    scores = np.max(weights, axis=0)[words.codes]
    hits = np.flatnonzero(scores > 0)
    gains = scores[hits]
    is_weak = gains < _STRONG_EVIDENCE_THRESHOLD
    gains[is_weak] /= (1 + _count_recent_repeats(words, hits[is_weak])) ** 2
    for offset, (start, stop) in zip(
        words.bounds, pairwise(np.searchsorted(hits, words.bounds))
    ):
        positions = hits[start:stop] - offset
        yield find_maximal_segments(
            positions.tolist(), gains[start:stop].tolist(), WORD_PENALTY
        )


def _count_recent_repeats(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """For each position, count earlier ones with the same word in its text and repeat window."""
    padded_positions = positions + _REPEAT_WINDOW_WORDS * np.searchsorted(
        words.bounds, positions, "right"
    )
    keys = (
        words.codes[positions].astype(np.int64) * (padded_positions.max(initial=0) + 1)
        + padded_positions
    )
    sorted_keys = np.sort(keys)
    return np.searchsorted(sorted_keys, keys) - np.searchsorted(
        sorted_keys, keys - _REPEAT_WINDOW_WORDS
    )


def _join_for_reuse(texts: DataFrame, lookup: LookupTable) -> DataFrame:
    """Inner join with ``lookup``, materialising the result for reuse if it requires a shuffle."""
    joined = lookup.attach(texts, "inner")
    return joined if lookup.is_small else pin(joined)


def _compute_minhash_bands(texts: pa.Array) -> list:
    """Compute one key per MinHash band from each text's shingles."""
    offsets, hashes = build_shingle_sets(texts, _SHINGLE_WORDS)
    non_empty = np.flatnonzero(np.diff(offsets))
    keys = np.zeros((len(texts), _BANDS), np.uint64) + np.arange(
        _BANDS, dtype=np.uint64
    )
    for i, multiplier in enumerate(mix64(np.arange(_BANDS * _BAND_HASHES)) | 1):
        min_hashes = np.minimum.reduceat(hashes * multiplier, offsets[non_empty])
        keys[non_empty, i % _BANDS] = mix64(keys[non_empty, i % _BANDS] + min_hashes)
    return [
        to_list_array(np.arange(len(texts) + 1) * _BANDS, keys.ravel().view(np.int64))
    ]


def _assign_folds_and_votes(labelled: DataFrame) -> LookupTable:
    """Return each labelled document's label, fold and sample weight (``vote``).

    A text's weight is 1 / the size of its largest LSH bucket, whose key also determines its fold.
    """
    by_id = annotate(
        labelled, "text", _compute_minhash_bands, "sketch array<long>"
    ).groupBy("doc_id", "toxic")
    sketches = pin(
        by_id.agg(F.min("sketch").alias("sketch"), F.count("*").alias("rows"))
    )
    bands = sketches.withColumn("sketch", explode("sketch"))
    bucket_sizes = bands.groupBy("sketch", "toxic").agg(F.sum("rows").alias("copies"))
    largest_buckets = (
        LookupTable(bucket_sizes.where("copies > 1"), ["sketch", "toxic"])
        .attach(bands)
        .groupBy("doc_id", "toxic")
        .agg(F.max(struct("copies", "sketch")).alias("fullest"))
        .select("doc_id", "toxic", "fullest.*")
    )
    fold = pmod(F.hash("sketch"), lit(_FOLDS)).alias("fold")
    vote = (1 / coalesce("copies", lit(1))).alias("vote")
    return LookupTable(
        largest_buckets.select("doc_id", "toxic", fold, vote), ["doc_id"]
    )


def _learn_token_weights(
    examples: DataFrame, totals: np.ndarray, evidence: EvidenceSettings
) -> DataFrame:
    """Learn word and stem weights on ``all`` folds and with each held out (``without_<fold>``).

    A stem must be toxic both by document frequency and with each of its words counted once. This
    stops one common insult from raising the score of every word with the same prefix.
    """
    count_cols = [f"n_{fold}_{label}" for fold in range(_FOLDS) for label in (0, 1)]
    stem_cols = [f"stem_{length}" for length in _STEM_LENGTHS]
    fields = [f"{name} long" for name in ("token", *stem_cols)] + [
        f"{name} float" for name in count_cols
    ]
    partial_counts = map_slices(examples, "text", _count_words, ", ".join(fields))
    by_word = pin(
        partial_counts.groupBy("token", *stem_cols).agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )
    )

    word_weights, stem_weights = [], []
    for held_out in (None, *range(_FOLDS)):
        name = "all" if held_out is None else f"without_{held_out}"
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out]
        weight_fn = partial(evidence.weight, *totals[train_folds].sum(axis=0).tolist())
        counts = [
            sum(col(f"n_{fold}_{label}") for fold in train_folds) for label in (0, 1)
        ]
        normalised_counts = [count / greatest(sum(counts), lit(1)) for count in counts]
        word_weights.append(weight_fn(*counts).alias(name))
        stem_estimates = (
            weight_fn(*map(F.sum, class_counts))
            for class_counts in (counts, normalised_counts)
        )
        stem_weights.append(least(*stem_estimates).alias(name))
    by_stem = by_word.withColumn("token", explode(array(*stem_cols))).groupBy("token")
    return by_word.select("token", *word_weights).union(by_stem.agg(*stem_weights))


def _count_words(examples: pa.RecordBatch) -> list:
    """Return a batch's word and stem hashes, with weighted document counts by fold and label."""
    words = TokenizedTexts.of(normalise_texts(examples["text"]))
    fold_label_idx = 2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy()
    word_doc_pairs = pd.unique(
        words.codes.astype(np.int64) * len(examples) + words.owners
    )
    word_idx, doc_idx = np.divmod(word_doc_pairs, len(examples))
    counts = np.zeros((2 * _FOLDS, len(words.vocabulary)))
    np.add.at(
        counts,
        (fold_label_idx[doc_idx], word_idx),
        examples["vote"].to_numpy()[doc_idx],
    )
    return [*_hash_tokens(words), *counts.astype(np.float32)]


def _calibrate(
    examples: DataFrame, lexicons: pd.DataFrame, overflow: LookupTable | None
) -> GumbelCalibration:
    """Fit the Gumbel calibration to the examples' out-of-fold scores."""
    examples, weight_cols = _with_weights(examples, "text", overflow)

    def score_out_of_fold(batch: pa.RecordBatch) -> list:
        max_scores, n_words = np.zeros((2, len(batch)))
        weights = _merge_joined_weights(lexicons, [batch[name] for name in weight_cols])
        for fold in range(_FOLDS):
            row_idx = np.flatnonzero(batch["fold"].to_numpy() == fold)
            words = TokenizedTexts.of(normalise_texts(batch["text"].take(row_idx)))
            segments_by_text = _find_text_segments(words, weights[f"without_{fold}"])
            max_scores[row_idx] = [
                max((seg.score for seg in segments), default=0)
                for segments in segments_by_text
            ]
            n_words[row_idx] = words.lengths
        return [max_scores, n_words, batch["toxic"], batch["vote"]]

    def to_log_bin(name: str, resolution: int) -> Column:
        return expm1(F.round(log1p(name) * resolution) / resolution).alias(name)

    schema = "best double, n_words double, toxic int, vote double"
    histogram = (
        map_slices(examples, "text", score_out_of_fold, schema)
        .groupBy(to_log_bin("best", 20), to_log_bin("n_words", 2), "toxic")
        .agg(F.sum("vote"))
        .toArrow()
    )
    return _fit_gumbel(*(column.to_numpy() for column in histogram.columns))


def _fit_gumbel(
    max_scores: np.ndarray,
    n_words: np.ndarray,
    toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> GumbelCalibration:
    """Grid search for the Gumbel calibration that minimises the weighted log loss.

    As in Platt scaling, the labels are smoothed with one pseudo-example per class, so the fit stays
    centred in the margin when the classes are perfectly separable.
    """
    total_toxic = sample_weights @ toxic
    total_clean = sample_weights @ (1 - toxic)
    if not (total_toxic and total_clean):
        return GumbelCalibration()
    smoothing = 1 / (total_toxic + 2)
    target = np.where(toxic, 1 - smoothing, 1 / (total_clean + 2))
    mean_log_length = np.average(np.log1p(n_words), weights=sample_weights)

    def log_loss(calibration: GumbelCalibration) -> float:
        explained = (
            (1 - calibration.unexplained)
            * (1 - smoothing)
            * calibration.significance(max_scores, n_words)
        )
        prob = calibration.unexplained + explained
        return -sample_weights @ (
            target * np.log(prob) + (1 - target) * np.log1p(-prob)
        )

    grid = (
        GumbelCalibration(decay, decay * location - mean_log_length, unexplained)
        for decay in np.geomspace(0.25, 16, 19)
        for location in np.geomspace(0.25, 64, 65)
        for unexplained in np.geomspace(0.0004, 0.4, 10)
    )
    return min(grid, key=log_loss)
