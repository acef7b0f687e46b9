"""Analyses of the raw extract: diversity, concentration, thresholds and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.frames import decimals_as_doubles
from castmart.plans import analysis, identity
from castmart.queries.inputs import cleaned_people
from castmart.sources.tables import DEPARTMENT_SECTORS, RAW_PEOPLE


def sector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statistics for the on-camera and behind-the-camera sectors."""
    sectors_df = DEPARTMENT_SECTORS.read(spark, data_dir)
    return decimals_as_doubles(
        analysis.sector_stats(cleaned_people(spark, data_dir), sectors_df)
    )


def seniority_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of underrepresented people by department and career level."""
    return decimals_as_doubles(
        analysis.seniority_diversity(cleaned_people(spark, data_dir))
    )


def top_percent_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department and gender's share of the top 1% with its overall share."""
    return analysis.top_group_representation(RAW_PEOPLE.read(spark, data_dir))


def department_standouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people scoring at least three standard deviations above their department's mean."""
    return decimals_as_doubles(analysis.standouts(cleaned_people(spark, data_dir)))


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each department's total popularity held by its top-ranked people."""
    return decimals_as_doubles(
        analysis.score_concentration(cleaned_people(spark, data_dir))
    )


def tier_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who would change tier under three alternative threshold pairs."""
    candidates = [(8, 2), (15, 5), (20, 10)]
    return analysis.compare_thresholds(cleaned_people(spark, data_dir), candidates)


def natural_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tiers with thresholds derived by clustering the scores."""
    return decimals_as_doubles(analysis.cluster_tiers(cleaned_people(spark, data_dir)))


def clipped_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust score statistics for each department."""
    return decimals_as_doubles(
        analysis.typical_department_scores(cleaned_people(spark, data_dir))
    )


def name_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group display names and original names that are linked by shared records."""
    return identity.find_alias_groups(RAW_PEOPLE.read(spark, data_dir))


def same_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw record with its person's rank after deduplicating people."""
    return identity.match_people(RAW_PEOPLE.read(spark, data_dir))
