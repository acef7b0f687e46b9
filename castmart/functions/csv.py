"""Column expressions for validating and parsing a CSV line with RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting. These patterns detect such lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote opens a field, closes one or is escaped by doubling inside one."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise well-quoted line ends in an unterminated quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def has_fields(line: Column, patterns: Iterable[str | None]) -> Column:
    """Check whether the line has exactly one field per pattern, each empty or matching it.

    A pattern of None accepts any text. Patterns must not match commas or quotes.
    """
    field_patterns = (
        _FIELD if pattern is None else f'(?:"(?:{pattern})?"|(?:{pattern})?)'
        for pattern in patterns
    )
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-quoted line into an array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. Empty fields become null, quoted or not."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")
