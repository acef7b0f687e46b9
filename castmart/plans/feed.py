"""Shared helpers for the live feed: filter and order readings, and get each person's state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from castmart.functions.dates import timestamp_ntz_literal
from castmart.operators.history import latest_per_group

# Readings are ordered by event time. A correction has the same event time and a higher ID.
READING_ORDER = ("observed_at", "reading_id")


def has_keys() -> Column:
    """Check whether a feed row has the person ID and event time required of a valid reading."""
    return col("person_id").isNotNull() & col("observed_at").isNotNull()


def readings(feed_df: DataFrame) -> DataFrame:
    """Return the rows that have a person ID and an event time, including tombstones."""
    return feed_df.filter(has_keys())


def scored_readings(feed_df: DataFrame) -> DataFrame:
    """Return the readings with a non-null popularity, excluding tombstones."""
    return exclude_removed(readings(feed_df)).filter(col("popularity").isNotNull())


def exclude_removed(df: DataFrame) -> DataFrame:
    """Filter out tombstones (rows flagged ``is_removed``)."""
    return df.filter(~col("is_removed"))


def get_latest_readings(
    df: DataFrame, *fields: Column | str, per: Sequence[str] = ()
) -> DataFrame:
    """Return ``fields`` of each person's latest reading. ``per`` also groups by some of them."""
    projected_df = df.select("person_id", *READING_ORDER, *fields)
    return latest_per_group(projected_df, ["person_id", *per], READING_ORDER)


def split_by_arrival(
    feed_df: DataFrame, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split the feed into consecutive batches by ``loaded_at``; each boundary starts a new one."""
    batches = []
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch_df = (
            feed_df.filter(col("loaded_at") >= timestamp_ntz_literal(start))
            if start
            else feed_df
        )
        batches.append(
            batch_df.filter(col("loaded_at") < timestamp_ntz_literal(end))
            if end
            else batch_df
        )
    return batches
