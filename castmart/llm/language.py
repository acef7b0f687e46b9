"""Language identification by sparse multinomial logistic regression.

Each text is an L2-normalised TF-IDF vector over its hashed character n-grams. The regression is
trained with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013),
whose elastic-net penalty leaves most weights at exactly zero. Each epoch runs one task per shard
of the sample and averages the resulting accumulators. Probabilities are then calibrated by
temperature scaling on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from castmart.llm.batches import annotate, map_slices, sum_vectors
from castmart.llm.sampling import bounded_sample
from castmart.llm.words import normalise_texts
from castmart.runtime.scratch import pin

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Every task receives the full weight matrix, so cap its size (hash slots times languages).
MAX_WEIGHTS = 2**24

_MAX_NGRAM_LENGTH = 4
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters: the learning rate and the elastic-net penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted (``z``) and squared (``n``) gradients."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the accumulators of one example's features in place."""
        z, n = state[:, indices]
        weights = self.weights(z, n)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        updated_n = n + gradient**2
        z += gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        state[:, indices] = z, updated_n


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with an IDF per hash slot and a weight per slot and language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        indices, counts = _count_hashed_ngrams(text, len(self.idf))
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[indices]
        return indices, values / np.linalg.norm(values)

    def logits(self, text: str) -> np.ndarray:
        indices, values = self.features(text)
        return (values @ self.weights[indices]).astype(np.float64) / self.temperature


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    texts_per_language: int = 2_000,
    slots: int = 2**18,
    shards: int = 8,
    epochs: int = 3,
    optimiser: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train a classifier for the languages in the ``label`` column.

    Document frequencies are counted over all texts. The regression is fitted on at most
    ``texts_per_language`` distinct texts per language, each used in full and as short excerpts.
    Rows with a null label or no letters are excluded from the fit. If no rows remain, the model
    has no languages.
    """
    df = docs.select(col(text).alias("text"), col(label).cast("string").alias("label"))
    sample = bounded_sample(
        df.filter("label IS NOT NULL"), texts_per_language, by="label"
    )
    sample = sample.filter(col("text").rlike(LETTER)).withColumn(
        "ticket", xxhash64("text")
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    sample = pin(sample.withColumn("is_held_back", row_number % _HOLDOUT_INTERVAL == 0))
    label_rows = (
        sample.select("label").distinct().limit(MAX_WEIGHTS // slots + 1).collect()
    )
    languages = tuple(sorted(row.label for row in label_rows))
    if len(languages) * slots > MAX_WEIGHTS:
        raise ValueError(
            f"More than {len(languages) - 1} languages need fewer than {slots} slots"
        )

    state = np.zeros((2, slots, len(languages)), np.float32)
    model = LanguageModel(languages, _compute_idf(df.select("text"), slots), state[0])
    if not languages:
        return model

    for epoch in range(epochs):
        sort_key = xxhash64("ticket", lit(epoch))
        shard = pmod(sort_key, lit(shards)).cast("int")
        train_df = sample.filter("NOT is_held_back").withColumn("shard", shard)
        epoch_df = train_df.repartitionById(shards, "shard").sortWithinPartitions(
            sort_key, "label"
        )
        state = (
            state + _sum_partition_updates(epoch_df, model, optimiser, state) / shards
        )
    model = replace(model, weights=optimiser.weights(*state))
    return replace(
        model, temperature=_fit_temperature(sample.filter("is_held_back"), model)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the whole text, and ``score``, its probability.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Ties are broken by language name. All rows are kept, including duplicates,
    and existing columns with these two names are overwritten.
    """

    def predict_text(normalised: str, has_letter: bool) -> tuple[str, float]:
        if not (has_letter and model.languages):
            return UNDETERMINED, 0.0
        probabilities = _softmax(model.logits(normalised))
        return model.languages[probabilities.argmax()], probabilities.max()

    def predict_batch(texts: pa.Array) -> list:
        normalised = normalise_texts(texts)
        has_letter = pc.match_substring_regex(normalised, LETTER)
        return list(
            zip(*map(predict_text, normalised.to_pylist(), has_letter.to_pylist()))
        )

    return annotate(docs, text, predict_batch, "lang_pred string, score double")


def _count_hashed_ngrams(text: str, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash a normalised text's character n-grams and return the slot indices and their counts."""
    codepoints = np.frombuffer(
        f" {' '.join(text.split())} ".encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros_like(codepoints)
    ngram_hashes = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(codepoints))):
        hashes = (hashes[: len(codepoints) - offset] + codepoints[offset:]) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
        ngram_hashes.append(hashes)
    return np.unique(
        np.concatenate(ngram_hashes) % np.uint32(slots), return_counts=True
    )


def _compute_idf(texts: DataFrame, slots: int) -> np.ndarray:
    """Compute smoothed IDF from per-task counts. An extra slot holds the document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(slots + 1, np.int64)
        for batch in batches:
            counts[slots] += len(batch)
            for text in normalise_texts(batch["text"]).to_pylist():
                counts[_count_hashed_ngrams(text, slots)[0]] += 1
        return counts

    counts = sum_vectors(texts, "text", count_documents, slots + 1)
    return (1 + np.log((1 + counts[slots]) / (1 + counts[:slots]))).astype(np.float32)


def _generate_examples(
    batch: pa.RecordBatch, model: LanguageModel
) -> Iterator[tuple[str, int]]:
    """Yield (text, label index) pairs, adding excerpts so that the model handles short texts."""
    texts = normalise_texts(batch["text"]).to_pylist()
    labels = map(model.languages.index, batch["label"].to_pylist())
    for text, label, text_hash in zip(texts, labels, batch["ticket"].to_pylist()):
        yield text, label
        words = text.split()
        for length in _EXCERPT_WORDS:
            if length < len(words):
                start = text_hash // length % (len(words) - length + 1)
                yield " ".join(words[start : start + length]), label


def _sum_partition_updates(
    train_df: DataFrame,
    model: LanguageModel,
    optimiser: FtrlSettings,
    state: np.ndarray,
) -> np.ndarray:
    """Run one training pass over each partition and sum the accumulator deltas."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_state = state.copy()
        for batch in batches:
            for text, label in _generate_examples(batch, model):
                optimiser.learn(local_state, *model.features(text), label)
        return (local_state - state).ravel()

    total_delta = sum_vectors(train_df, "text", train_partition, state.size)
    return total_delta.reshape(state.shape).astype(state.dtype)


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises log loss on the holdout set."""
    temperatures = np.geomspace(0.1, 10, 81)

    def compute_losses(batch: pa.RecordBatch) -> list:
        losses = np.zeros_like(temperatures)
        for text, label in _generate_examples(batch, model):
            logits = model.logits(text) / temperatures[:, None]
            losses += np.logaddexp.reduce(logits, axis=1) - logits[:, label]
        return [temperatures, losses]

    batch_losses = map_slices(
        holdout_df, "text", compute_losses, "temperature double, loss double"
    )
    total_losses = batch_losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    best = total_losses.orderBy("loss", "temperature").first()
    return best.temperature if best else 1.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
