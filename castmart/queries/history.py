"""Current-state, history and trend queries over the people feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.frames import decimals_as_doubles
from castmart.plans import trends
from castmart.plans.backfill import WeeklyMart
from castmart.plans.feed import split_by_arrival
from castmart.plans.incremental import (
    CurrentPeople,
    DepartmentTotals,
    IncrementalTable,
    PeopleHistory,
)
from castmart.runtime.scratch import create_scratch_folder
from castmart.sources.tables import PEOPLE_FEED

# Start times of the second and third feed loads.
_SECOND_LOAD = datetime(2024, 1, 22)
_THIRD_LOAD = datetime(2024, 2, 12)


def people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in three loads and return the current people table."""
    feed_df = PEOPLE_FEED.read(spark, data_dir)
    return _apply_loads(CurrentPeople, feed_df, _SECOND_LOAD, _THIRD_LOAD)


def people_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 people history after an initial load and an incremental load."""
    feed_df = PEOPLE_FEED.read(spark, data_dir)
    return _apply_loads(PeopleHistory, feed_df, _THIRD_LOAD)


def incremental_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department totals after each of three loads."""
    feed_df = PEOPLE_FEED.read(spark, data_dir)
    return _apply_loads(DepartmentTotals, feed_df, _SECOND_LOAD, _THIRD_LOAD)


def weekly_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly mart and return its end-of-week department metrics."""
    mart = WeeklyMart(create_scratch_folder(spark, "weekly"))
    mart.backfill(PEOPLE_FEED.read(spark, data_dir))
    return mart.read()


def rank_movers(
    spark: SparkSession,
    data_dir: str,
    old_as_of: datetime = datetime(2024, 1, 29),
    new_as_of: datetime = datetime(2024, 2, 26),
) -> DataFrame:
    """Return people who rose, fell, entered or left the ranking between two timestamps."""
    return decimals_as_doubles(
        trends.rank_movers(PEOPLE_FEED.read(spark, data_dir), old_as_of, new_as_of)
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week tier transitions."""
    return trends.tier_transitions(PEOPLE_FEED.read(spark, data_dir))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's daily score with a moving average."""
    return decimals_as_doubles(trends.daily_trend(PEOPLE_FEED.read(spark, data_dir)))


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day of the feed, flagging low volume, high volume or too many missing scores."""
    return trends.volume_alerts(PEOPLE_FEED.read(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week score drift for each department."""
    return trends.score_drift(PEOPLE_FEED.read(spark, data_dir))


def _apply_loads(
    table: type[IncrementalTable], feed_df: DataFrame, *start_times: datetime
) -> DataFrame:
    """Apply each load as a separate job that shares only persisted state with earlier loads."""
    folder = create_scratch_folder(feed_df.sparkSession, "loads")
    for load_no, load_df in enumerate(split_by_arrival(feed_df, start_times), start=1):
        table(folder).apply(load_df, load_no)
    return decimals_as_doubles(table(folder).read())
