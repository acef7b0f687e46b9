"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, weekday


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the given wall-clock time."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of the timestamp."""
    return timestamp.cast("date")


def week_of(timestamp: Column) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    day = day_of(timestamp)
    return date_sub(day, weekday(day))
