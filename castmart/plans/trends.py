"""Rank, tier and score trends over time, and feed health monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from castmart.functions.categories import case_when
from castmart.functions.dates import day_of, timestamp_ntz_literal, week_of
from castmart.functions.numbers import Number, decimal_literal, ratio
from castmart.operators.distribution import ks_distance
from castmart.operators.history import latest_per_group
from castmart.operators.ranking import with_row_number
from castmart.operators.sketches import rolling_approx_distinct
from castmart.plans.feed import (
    READING_ORDER,
    get_latest_readings,
    exclude_removed,
    readings,
    scored_readings,
)
from castmart.plans.people import (
    DEFAULT_THRESHOLDS,
    SCORE,
    Thresholds,
    department,
    score,
)
from castmart.runtime.scratch import pin

_WEEK_DAYS = 7


def rank_movers(
    feed: DataFrame, old_cutoff: datetime, new_cutoff: datetime
) -> DataFrame:
    """Compare each person's rank and score between snapshots at two exclusive cutoff times."""
    observed_at = col("observed_at")
    # Find the latest reading on each side of the earlier cutoff in a single pass.
    candidates = get_latest_readings(
        readings(feed).filter(
            observed_at < timestamp_ntz_literal(max(old_cutoff, new_cutoff))
        ),
        (observed_at < timestamp_ntz_literal(min(old_cutoff, new_cutoff))).alias(
            "is_early"
        ),
        "is_removed",
        "popularity",
        per=["is_early"],
    )
    snapshot_labels = array(
        when(observed_at < timestamp_ntz_literal(old_cutoff), "old"),
        when(observed_at < timestamp_ntz_literal(new_cutoff), "new"),
    )
    labeled = candidates.withColumn("list", explode(array_compact(snapshot_labels)))
    snapshots = exclude_removed(
        latest_per_group(labeled, ["person_id", "list"], READING_ORDER)
    )
    ranked = with_row_number(
        pin(snapshots.select("list", "person_id", score())),
        [desc_nulls_last(SCORE), "person_id"],
        "rank",
        by=["list"],
    )

    def get_snapshot_value(snapshot_label: str, column: str) -> Column:
        return F.max(when(col("list") == snapshot_label, col(column)))

    rank_gain = col("old_rank") - col("new_rank")
    status = case_when(
        [
            (col("old_rank").isNull(), "entered"),
            (col("new_rank").isNull(), "left"),
            (rank_gain > 0, "up"),
            (rank_gain < 0, "down"),
        ],
        "same",
    )
    return (
        ranked.groupBy("person_id")
        .agg(
            get_snapshot_value("old", "rank").alias("old_rank"),
            get_snapshot_value("new", "rank").alias("new_rank"),
            get_snapshot_value("old", SCORE).alias("old_score"),
            get_snapshot_value("new", SCORE).alias("new_score"),
        )
        .withColumns({"places_gained": rank_gain, "status": status})
    )


def tier_transitions(
    feed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count people per tier-to-tier transition between consecutive calendar weeks."""
    person_window = Window.partitionBy("person_id").orderBy("week_start")
    from_tier_window = Window.partitionBy("week_start", "from_tier")
    return (
        _latest_weekly_readings(feed)
        .select("person_id", "week_start", thresholds.tier(score()).alias("to_tier"))
        .withColumns(
            {
                "from_tier": lag("to_tier").over(person_window),
                "gap": datediff("week_start", lag("week_start").over(person_window)),
            }
        )
        .filter(col("gap") == _WEEK_DAYS)
        .groupBy("week_start", "from_tier", "to_tier")
        .agg(count("*").alias("n_people"))
        .withColumn(
            "share_of_from",
            ratio(col("n_people"), F.sum("n_people").over(from_tier_window)),
        )
    )


def daily_trend(feed: DataFrame) -> DataFrame:
    """Return each person's latest score per day, with its 7-day rolling mean and change.

    Readings are first deduplicated to one per person per day, so the number of calendar days
    bounds the size of every window.
    """
    score_date = day_of(col("observed_at")).alias("score_date")
    daily = get_latest_readings(
        scored_readings(feed), score_date, "popularity", per=["score_date"]
    )
    person_window = Window.partitionBy("person_id").orderBy("day_number")
    rolling_window = person_window.rangeBetween(1 - _WEEK_DAYS, 0)
    return daily.select(
        "person_id", "score_date", unix_date("score_date").alias("day_number"), score()
    ).select(
        "person_id",
        "score_date",
        col(SCORE).alias("daily_score"),
        ratio(F.sum(SCORE).over(rolling_window), count("*").over(rolling_window)).alias(
            "avg_7d"
        ),
        (col(SCORE) - lag(SCORE).over(person_window)).alias("score_change"),
    )


def volume_alerts(
    feed: DataFrame, factor: Number = 2, max_null_rate: Number = "0.05"
) -> DataFrame:
    """Compare daily reading counts with the mean of the previous 7 days, including empty days.

    ``volume_alert`` is set if the count deviates from that baseline by more than ``factor`` in
    either direction. ``null_alert`` is set if the share of null scores exceeds ``max_null_rate``.
    """
    distinct_rows = (
        exclude_removed(feed)
        .filter(col("observed_at").isNotNull())
        .select(
            "reading_id",
            day_of(col("observed_at")).alias("feed_date"),
            col("popularity").isNull().alias("lacks_score"),
        )
        .distinct()
    )
    daily_counts = distinct_rows.groupBy("feed_date").agg(
        count("*").alias("n_readings"), count_if("lacks_score").alias("n_null_scores")
    )
    baseline_window = Window.orderBy("feed_date").rowsBetween(-_WEEK_DAYS, -1)
    has_baseline = count("*").over(baseline_window) == _WEEK_DAYS
    baseline_total = when(has_baseline, F.sum("n_readings").over(baseline_window))
    scaled_count = col("n_readings") * _WEEK_DAYS
    is_anomaly = (scaled_count * decimal_literal(factor) < baseline_total) | (
        scaled_count > baseline_total * decimal_literal(factor)
    )
    return _fill_missing_days(daily_counts).withColumns(
        {
            "baseline": baseline_total / _WEEK_DAYS,
            "volume_alert": coalesce(is_anomaly, lit(False)),
            "null_alert": col("n_null_scores")
            > col("n_readings") * decimal_literal(max_null_rate),
        }
    )


def score_drift(feed: DataFrame) -> DataFrame:
    """Measure week-over-week drift in each department's score distribution as a KS distance."""
    weekly = _latest_weekly_readings(feed, "known_for_department")
    # Count each score twice: in its own week, and as the baseline for the following week.
    is_previous_week = col("is_past")
    counts = (
        weekly.withColumn("is_past", explode(lit([False, True])))
        .groupBy(
            department(),
            date_add("week_start", is_previous_week.cast("int") * _WEEK_DAYS).alias(
                "week_start"
            ),
            score(),
        )
        .agg(
            count_if(is_previous_week).alias("n_previous"),
            count_if(~is_previous_week).alias("n_current"),
        )
    )
    return ks_distance(
        counts, ["department", "week_start"], SCORE, "n_previous", "n_current"
    )


def approx_active_people(feed: DataFrame) -> DataFrame:
    """Estimate distinct people per department for each day and its trailing 7-day window."""
    activity = exclude_removed(readings(feed)).select(
        department(), day_of(col("observed_at")).alias("feed_date"), "person_id"
    )
    estimates = rolling_approx_distinct(
        activity, ["department"], "feed_date", "person_id", _WEEK_DAYS
    )
    return estimates.withColumnsRenamed(
        {"on_day": "approx_people_1d", "in_period": "approx_people_7d"}
    )


def _latest_weekly_readings(feed: DataFrame, *extra_cols: str) -> DataFrame:
    week_start = week_of(col("observed_at")).alias("week_start")
    return get_latest_readings(
        scored_readings(feed), week_start, "popularity", *extra_cols, per=["week_start"]
    )


def _fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Fill the gaps in a table of daily counts with zeros."""
    day = col("feed_date")
    gap_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    exploded = daily_counts.withColumn("gap_end", gap_end).withColumn(
        "calendar_day", explode(sequence(day, "gap_end"))
    )
    count_cols = [
        when(col("calendar_day") == day, col(name)).otherwise(0).alias(name)
        for name in daily_counts.columns[1:]
    ]
    return exploded.select(col("calendar_day").alias("feed_date"), *count_cols)
