"""Exact arithmetic on fixed-point numbers.

Reported metrics are rounded half up from their exact values. Using doubles would round some
ties incorrectly and make sums depend on row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

Number = int | float | str | Decimal

WIDE_INTEGER = DecimalType(38, 0)


def decimal_literal(number: Number) -> Column:
    """Return an exact decimal literal, e.g. 0.07 rather than the nearest double."""
    return lit(Decimal(format(Decimal(str(number)), "f")))


def to_score(value: Column, precision: int = 10, scale: int = 4) -> Column:
    """Cast to decimal, rounding half up. Values that don't fit raise, even with ANSI mode off."""
    score_type = DecimalType(precision, scale)
    error_message = concat(
        value.cast("string"), lit(f" does not fit {score_type.simpleString()}")
    )
    return coalesce(
        value.try_cast(score_type), when(value.isNotNull(), raise_error(error_message))
    )


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a decimal to its unscaled integer value, e.g. 1.25 at scale 4 becomes 12500."""
    return (value * 10**scale).cast("long")


def from_unscaled(unscaled: Column, scale: int) -> Column:
    """Convert an unscaled value back to a decimal. Inverse of :func:`to_unscaled`."""
    return unscaled * decimal_literal(f"1e-{scale}")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient truncated towards zero, or null if the divisor is 0."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def rounded_ratio(dividend: Column, divisor: Column, digits: int) -> Column:
    """Return the exact ``dividend / divisor`` rounded half up, or null if the divisor is 0.

    Decimal division rounds its own result, which would cause double rounding. Truncating the
    quotient after one extra digit keeps all that is needed to round correctly.
    """
    truncated = integer_divide(dividend, from_unscaled(divisor, digits + 1))
    return F.round(from_unscaled(truncated, digits + 1), digits)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` as an unrounded double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_ratio(part * 100, total, digits)


def rounded_mean(value: Column, digits: int) -> Column:
    """Aggregate a decimal column to its exact mean, rounded half up."""
    return rounded_ratio(F.sum(value), count(value), digits)


def top_row_count(n_rows: Column, fraction: Column) -> Column:
    """Return the row count for the top ``fraction`` (a decimal) of ``n_rows``, rounded up."""
    return ceil(n_rows * fraction).cast("long")
