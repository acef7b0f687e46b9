"""Column expressions that map codes and numbers to categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from castmart.functions.numbers import Number, decimal_literal

TIERS = ("high", "medium", "low")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def decode(
    code: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map a code to its label. Null and unknown codes map to ``default``."""
    return case_when(((code == key, label) for key, label in labels.items()), default)


def fill_null(value: Column, fill_value: object) -> Column:
    """Replace nulls with ``fill_value``. Empty strings are left unchanged."""
    return coalesce(value, lit(fill_value))


def band(
    value: Column, thresholds: Mapping[str, Number | Column], default: str
) -> Column:
    """Return the first label whose threshold the value meets or exceeds.

    List thresholds in descending order. Nulls and values below all of them map to ``default``.
    """
    return case_when(
        (
            (
                value
                >= (bound if isinstance(bound, Column) else decimal_literal(bound)),
                label,
            )
            for label, bound in thresholds.items()
        ),
        default,
    )


def categorize_score(
    score: Column, high: Number | Column = 10, medium: Number | Column = 3
) -> Column:
    """Map a score to the ``high``, ``medium`` or ``low`` tier using inclusive lower bounds."""
    return band(score, {"high": high, "medium": medium}, "low")


def membership_flag(value: Column, members: Iterable[object]) -> Column:
    """Return 1 if the value is in ``members`` and 0 otherwise, so dashboards can sum the flag."""
    return when(value.isin(list(members)), 1).otherwise(0)
