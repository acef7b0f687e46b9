"""Streaming jobs, each run in a new scratch folder until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.frames import decimals_as_doubles
from castmart.runtime.scratch import create_scratch_folder
from castmart.sources.tables import CSV_LINES, PEOPLE_FEED
from castmart.streaming.alerts import TierChanges
from castmart.streaming.figures import DailyDepartmentStats, LiveTopList, QualityMonitor
from castmart.streaming.job import StreamJob
from castmart.streaming.loading import CsvIngest, ReadingStage


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines into the raw and rejects tables and return control totals per file."""
    return _run_stream_to_completion(CsvIngest, CSV_LINES.read_stream(spark, data_dir))


def stream_stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table of cleaned, typed and deduplicated readings."""
    return _run_stream_to_completion(
        ReadingStage, PEOPLE_FEED.read_stream(spark, data_dir)
    )


def stream_daily_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily score statistics per department for readings that arrived within 48 hours."""
    return _run_stream_to_completion(
        DailyDepartmentStats, PEOPLE_FEED.read_stream(spark, data_dir)
    )


def stream_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard of the 100 most popular people."""
    return _run_stream_to_completion(
        LiveTopList, PEOPLE_FEED.read_stream(spark, data_dir)
    )


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each reading that changed a person's tier."""
    return _run_stream_to_completion(
        TierChanges, PEOPLE_FEED.read_stream(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source data quality checks over 24-hour windows that slide every six hours."""
    return _run_stream_to_completion(
        QualityMonitor, PEOPLE_FEED.read_stream(spark, data_dir)
    )


def _run_stream_to_completion(
    job_class: type[StreamJob], source: DataFrame
) -> DataFrame:
    folder = create_scratch_folder(source.sparkSession, "stream")
    return decimals_as_doubles(job_class(folder).catch_up(source).read())
