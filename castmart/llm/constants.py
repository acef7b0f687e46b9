"""Helpers for embedding large literals in query plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nested_literal(value: list | tuple, data_type: str) -> Column:
    """Build one constant-folded literal from nested lists (arrays) and tuples (structs).

    Leaf values are strings or numbers. This avoids the JVM call that ``F.lit`` makes per element.
    """
    return expr(_to_sql_literal(value)).cast(data_type)


def _to_sql_literal(value: list | tuple | str | float) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return f"{value}L"
    return f"{'array' if isinstance(value, list) else 'struct'}({', '.join(map(_to_sql_literal, value))})"
