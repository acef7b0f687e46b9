"""String expressions for names and labels."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    octet_length,
    trim,
    when,
)

# Unicode space separators (category Zs), which end at U+3000. Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)


def is_ascii(text: Column) -> Column:
    """Check whether the string contains only single-byte (ASCII) characters."""
    return octet_length(text) == length(text)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing space separators, including no-break and ideographic spaces."""
    # Plain trim is several times faster and is sufficient for ASCII text.
    return when(is_ascii(text), trim(text)).otherwise(
        btrim(text, lit(SPACE_SEPARATORS))
    )


def differs(left: Column, right: Column) -> Column:
    """Check whether two strings differ in any code point. Returns null if either is null."""
    return left != right


def label(name: Column, group: Column) -> Column:
    """Format a chart label as ``name (group)``. Returns null if either part is null."""
    return concat(name, lit(" ("), group, lit(")"))


def contains_text(text: Column, substring: Column) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case but not accents."""
    return lower(text).contains(lower(substring))
