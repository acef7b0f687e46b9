"""Backfill of department metrics as of the end of each past week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, lead

from castmart.functions.dates import week_of
from castmart.functions.numbers import ratio
from castmart.operators.aggregates import first_by_keys
from castmart.operators.distribution import describe, value_counts
from castmart.operators.frames import decimals_as_doubles, overall
from castmart.plans.feed import get_latest_readings, exclude_removed, readings
from castmart.plans.people import SCORE, department, gender_label, score
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin, scratch_scope

WEEK = "week_start"

_METRICS_SCHEMA = (
    "department string, n_people bigint, n_female bigint, avg_score double, median_score double, "
    "top_person_id bigint"
)


def week_end_snapshots(feed: DataFrame) -> DataFrame:
    """Return an end-of-week snapshot of active people for each week that has any reading.

    A person's latest reading in a week is forward-filled until their next week with a reading.
    Readings are deduplicated first, so the window processes at most one row per person and week.
    """
    week = week_of(col("observed_at")).alias(WEEK)
    columns = (week, "is_removed", department(), gender_label(), score())
    weekly = pin(get_latest_readings(readings(feed), *columns, per=[WEEK]))
    next_reading_week = lead(WEEK, default=date.max.isoformat()).over(
        Window.partitionBy("person_id").orderBy(WEEK)
    )
    intervals = weekly.withColumn("until", next_reading_week).withColumn(
        "all_weeks", overall(weekly, collect_set(WEEK))
    )
    valid_weeks = F.filter(
        "all_weeks", lambda week: (week >= col(WEEK)) & (week < col("until"))
    )
    return exclude_removed(intervals).select(
        explode(valid_weeks).alias(WEEK), "person_id", "department", "gender", SCORE
    )


def weekly_metrics(snapshots: DataFrame) -> DataFrame:
    """Return headcounts, exact mean and median score, and the top scorer per week and department."""
    keys = [WEEK, "department"]
    people_stats = snapshots.groupBy(*keys).agg(
        count("*").alias("n_people"),
        count_if(col("gender") == "female").alias("n_female"),
        first_by_keys(col("person_id"), [-col(SCORE), col("person_id")]).alias(
            "top_person_id"
        ),
    )
    return people_stats.join(
        describe(value_counts(snapshots, keys, SCORE), keys, SCORE), keys
    ).select(
        *keys,
        "n_people",
        "n_female",
        ratio(col("total"), col("n_values")).alias("avg_score"),
        col("median").alias("median_score"),
        "top_person_id",
    )


class WeeklyMart:
    """Weekly department metrics, stored as Parquet partitioned by week."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def backfill(self, feed: DataFrame) -> None:
        """Overwrite the partitions for all weeks in the feed in one job, preserving the others."""
        with scratch_scope():
            metrics = decimals_as_doubles(weekly_metrics(week_end_snapshots(feed)))
            writer = metrics.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.folder.path, "overwrite", partitionBy=WEEK)

    def rerun_week(self, feed: DataFrame, week_start: date) -> None:
        """Overwrite only the partition for the week starting on the given Monday."""
        if week_start.weekday() != 0:
            raise ValueError(f"{week_start} is not a Monday")
        feed_as_of_week = feed.filter(week_of(col("observed_at")) <= week_start)
        partition = self.folder / f"{WEEK}={week_start.isoformat()}"
        with scratch_scope():
            snapshot = week_end_snapshots(feed_as_of_week).filter(
                col(WEEK) == week_start
            )
            metrics = decimals_as_doubles(weekly_metrics(snapshot)).drop(WEEK)
            metrics.write.parquet(partition.path, "overwrite")

    def read(self) -> DataFrame:
        metrics = self.folder.spark.read.schema(
            f"{_METRICS_SCHEMA}, {WEEK} date"
        ).parquet(self.folder.path)
        return metrics.select(WEEK, *metrics.columns[:-1])
