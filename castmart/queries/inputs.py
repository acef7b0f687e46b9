"""Shared inputs for the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from castmart.operators.distribution import score_stats, value_counts
from castmart.plans.marts import SummaryInputs
from castmart.plans.people import SCORE, clean_people
from castmart.sources.tables import RAW_PEOPLE


def cleaned_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned people with typed columns and tiers, but no ranks."""
    return clean_people(RAW_PEOPLE.read(spark, data_dir))


def load_summary_inputs(spark: SparkSession, data_dir: str) -> SummaryInputs:
    """Load the inputs needed to build a single summary mart."""
    return SummaryInputs.of(cleaned_people(spark, data_dir))


def aggregate_by_department(
    spark: SparkSession, data_dir: str, *agg_exprs: Column
) -> DataFrame:
    """Group headcounts by department and apply the given department mart aggregations."""
    return (
        load_summary_inputs(spark, data_dir)
        .counts.groupBy("department")
        .agg(*agg_exprs)
    )


def department_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the department mart's score statistics."""
    counts_df = value_counts(cleaned_people(spark, data_dir), ["department"], SCORE)
    return score_stats(counts_df, ["department"], SCORE, "popularity")
