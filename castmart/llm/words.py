"""Word tokenization and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from castmart.llm.arrays import (
    buffers_to_binary,
    lengths_to_offsets,
    strings_to_buffers,
    expand_ranges,
    mix64,
)

_ASCII_PUNCTUATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each character other than a letter, mark or digit with a space.

    Character positions are preserved. Nulls become empty strings.
    """
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    offsets, data = strings_to_buffers(pc.utf8_lower(cleaned))
    return buffers_to_binary(
        offsets, data.tobytes().translate(_ASCII_PUNCTUATION_TABLE)
    ).view(pa.large_string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = pc.dictionary_encode(tokens.values)
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, deduplicated 64-bit hashes of each text's shingles.

    A shingle is ``size`` consecutive words, with ASCII letters lowercased. A shorter text yields
    one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    text_ids, starts = expand_ranges(words.bounds[:-1], shingle_counts)
    word_hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, size))
    hashes = np.zeros(len(starts), np.uint64)
    lengths = words.lengths[text_ids]
    for i in range(size):
        hashes = mix64(hashes + word_hashes[starts + i] * (i < lengths))

    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    return lengths_to_offsets(is_first_occurrence)[offsets], hashes[is_first_occurrence]
