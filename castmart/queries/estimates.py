"""Sketch-based approximations and machine learning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from castmart.functions.numbers import to_score
from castmart.learning import effects, outlook, segments
from castmart.operators import sketches
from castmart.operators.frames import decimals_as_doubles
from castmart.plans.people import SCORE, department
from castmart.plans.trends import approx_active_people
from castmart.queries.inputs import cleaned_people
from castmart.sources.tables import PEOPLE_FEED, RAW_PEOPLE

_FORECAST_START = date(2024, 2, 19)


def approx_department_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five score quantiles for each department."""
    popularity_df = RAW_PEOPLE.read(spark, data_dir).select(department(), "popularity")
    quantiles_df = sketches.approx_quantiles(
        popularity_df, ["department"], "popularity", (25, 50, 75, 90, 99)
    )
    # Rounding preserves order, so convert only the estimates to scores instead of every row.
    return quantiles_df.select(
        "department",
        "pct",
        col("n_values").alias("n_scores"),
        to_score(col("estimate")).cast("double").alias("approx_score"),
    )


def approx_gender_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct name count per raw gender code."""
    approx_name_count = sketches.approx_distinct(col("name")).alias(
        "approx_unique_names"
    )
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    return raw_df.groupBy("gender").agg(count("*").alias("n_rows"), approx_name_count)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score percentile of each person with a non-null score."""
    people_df = cleaned_people(spark, data_dir).select(
        "person_name", "department", SCORE
    )
    return decimals_as_doubles(
        sketches.with_approx_percentile(people_df, SCORE, "approx_percentile")
    )


def approx_weekly_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per department, by day and by trailing week."""
    return approx_active_people(PEOPLE_FEED.read(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in over 0.1% of rows, which indicate placeholders or bulk duplicates."""
    frequent_names_df = sketches.frequent_values(
        RAW_PEOPLE.read(spark, data_dir), "name"
    )
    return frequent_names_df.withColumnRenamed("n_records", "approx_records")


def popularity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scores by department, gender and translation, each controlling for the others."""
    return effects.fit_additive_effects(cleaned_people(spark, data_dir))


def popularity_forecast(
    spark: SparkSession, data_dir: str, as_of: date = _FORECAST_START
) -> DataFrame:
    """Return each person's predicted and actual popularity for the week starting ``as_of``."""
    return outlook.forecast_popularity(PEOPLE_FEED.read(spark, data_dir), as_of)


def tier_promotion_model(
    spark: SparkSession, data_dir: str, as_of: date = _FORECAST_START
) -> DataFrame:
    """Predict each low-tier person's promotion probability for the week starting ``as_of``."""
    return decimals_as_doubles(
        outlook.promotion_chances(PEOPLE_FEED.read(spark, data_dir), as_of)
    )


def trajectory_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into four segments by the shape of their weekly popularity trajectory."""
    return segments.cluster_trajectories(PEOPLE_FEED.read(spark, data_dir))
