"""Standard reports. Each computes only the subset of its mart that it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.distribution import histogram
from castmart.operators.frames import decimals_as_doubles
from castmart.operators.reshape import unpivot_metrics
from castmart.plans import marts, reports
from castmart.plans.people import SCORE
from castmart.queries.inputs import (
    load_summary_inputs,
    cleaned_people,
    department_scores,
    aggregate_by_department,
)


def leaderboard(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` people by popularity, with their chart labels."""
    top_people = marts.top_people(cleaned_people(spark, data_dir), k)
    return decimals_as_doubles(reports.leaderboard(top_people, k))


def departments_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by headcount and flag the largest."""
    headcounts = aggregate_by_department(spark, data_dir, marts.n_people())
    return decimals_as_doubles(reports.departments_by_size(headcounts))


def departments_by_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments in ascending order of mean score."""
    departments = department_scores(spark, data_dir).withColumnRenamed(
        "n_rows", "n_people"
    )
    return decimals_as_doubles(reports.departments_by_avg(departments))


def diversity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by percentage of women, with their parity band and gap to parity."""
    departments = aggregate_by_department(
        spark, data_dir, marts.n_people(), marts.pct_female()
    )
    return decimals_as_doubles(reports.diversity_ranking(departments))


def top_ten_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular women and the ten most popular men."""
    return decimals_as_doubles(reports.top_by_gender(cleaned_people(spark, data_dir)))


def top_three_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most popular people in each department."""
    return decimals_as_doubles(
        reports.top_by_department(cleaned_people(spark, data_dir))
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount, share of total and score range for each tier."""
    return decimals_as_doubles(reports.tier_summary(cleaned_people(spark, data_dir)))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scores with 50 equal-width bins."""
    return histogram(cleaned_people(spark, data_dir), SCORE)


def department_gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot department headcounts into one column per gender."""
    matrix = marts.department_gender_matrix(load_summary_inputs(spark, data_dir))
    return reports.department_gender_pivot(matrix)


def kpi_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the global KPIs into one row per metric, with string values."""
    return unpivot_metrics(marts.global_kpis(load_summary_inputs(spark, data_dir)))


def translated_name_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of people whose display name differs from their original name."""
    return decimals_as_doubles(
        reports.translated_name_share(cleaned_people(spark, data_dir))
    )
