"""Column expressions for normalising and fuzzy matching personal names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from castmart.functions.text import is_ascii

# These Latin letters have no Unicode decomposition, so their base letters are mapped explicitly.
_SPECIAL_BASE_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ı": "i", "ß": "s"}


def _build_base_letters() -> dict[str, str]:
    """Map each accented lowercase letter in the alphabetic scripts to its base letter."""
    letters = (char for char in map(chr, range(0xC0, 0x2000)) if char.islower())
    decomposed = {char: unicodedata.normalize("NFD", char) for char in letters}
    return {
        char: parts[0] for char, parts in decomposed.items() if len(parts) > 1
    } | _SPECIAL_BASE_LETTERS


_BASE_LETTERS = _build_base_letters()
# Matches a quoted nickname, an apostrophe or a combining accent.
_IGNORED_PATTERN = r""" "[^"]*"|['’]|\p{InCombiningDiacriticalMarks}"""
_DOUBLED_LETTER = r"([a-z])(?=\1)"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def normalise_name(name: Column) -> Column:
    """Normalise a name to its sorted words, or null if it has no letters or digits.

    Ignores case, accents, Unicode form, spacing, punctuation and quoted nicknames.
    """
    lowercased = lower(name)
    unaccented = translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = regexp_replace(
        when(is_ascii(name), lowercased).otherwise(unaccented), _IGNORED_PATTERN, ""
    )
    return nullif(_sort_and_join(regexp_extract_all(cleaned, lit(_WORD), 0)), lit(""))


def name_key(name: Column) -> Column:
    """Return a blocking key: the normalised name with doubled letters collapsed."""
    return _sort_and_join(
        split(regexp_replace(normalise_name(name), _DOUBLED_LETTER, ""), " ")
    )


def typo_blocking_keys(normalised_name: Column) -> Column:
    """Return hashes of a normalised name and each of its single-character deletions.

    Two names that are one typo apart share at least one hash.
    """

    def hash_deletion(position: Column) -> Column:
        return xxhash64(
            _sort_and_join(split(overlay(normalised_name, lit(""), position, 1), " "))
        )

    return array_distinct(
        transform(sequence(lit(1), length(normalised_name) + 1), hash_deletion)
    )


def is_one_typo_apart(left: Column, right: Column) -> Column:
    """Check whether two normalised names differ by at most one character edit or transposition."""
    words = split(left, " "), split(right, " ")
    left_only, right_only = (
        array_join(array_except(*pair), " ") for pair in (words, words[::-1])
    )
    is_anagram = sort_array(split(left_only, "")) == sort_array(split(right_only, ""))
    return levenshtein(left_only, right_only) <= 1 + is_anagram.cast("int")


def _sort_and_join(words: Column) -> Column:
    return array_join(sort_array(words), " ")
