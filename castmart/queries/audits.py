"""Pre-build audits and data quality checks on the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.aggregates import profile
from castmart.operators.frames import decimals_as_doubles
from castmart.plans.build import gender_audit
from castmart.plans.people import GENDER_LABELS
from castmart.quality import checks
from castmart.quality.people import (
    KNOWN_DEPARTMENTS,
    REQUIRED_RAW_COLUMNS,
    reconcile_deliveries,
    source_freshness,
)
from castmart.sources.deliveries import infer_column_types, rejected_lines
from castmart.sources.tables import CSV_LINES, PEOPLE_FEED, RAW_PEOPLE, SOURCE_FILES


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and the schema read from its Parquet files."""
    return profile(spark.read.parquet(RAW_PEOPLE.path(spark, data_dir)))


def raw_gender_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct name count and mean popularity per raw gender code."""
    return decimals_as_doubles(gender_audit(RAW_PEOPLE.read(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null name, gender or popularity."""
    return checks.not_null(RAW_PEOPLE.read(spark, data_dir), *REQUIRED_RAW_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate names in the raw table."""
    return checks.unique(RAW_PEOPLE.read(spark, data_dir), "name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognized gender codes and departments in the raw table."""
    allowed = {
        "gender": GENDER_LABELS.keys(),
        "known_for_department": KNOWN_DEPARTMENTS,
    }
    return checks.accepted_values(RAW_PEOPLE.read(spark, data_dir), allowed)


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 2, 26)
) -> DataFrame:
    """Report the freshness of each file source and the feed at ``as_of``."""
    return source_freshness(
        SOURCE_FILES.read(spark, data_dir), PEOPLE_FEED.read(spark, data_dir), as_of
    )


def check_row_count(
    spark: SparkSession, data_dir: str, expected: int = 9_980
) -> DataFrame:
    """Return one row if the raw table's row count does not equal ``expected``."""
    return checks.row_count_equals(RAW_PEOPLE.read(spark, data_dir), expected)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that can't be loaded, with their rejection reasons."""
    return rejected_lines(CSV_LINES.read(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file and flag schema drift."""
    return infer_column_types(CSV_LINES.read(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count with the count declared by its source."""
    return reconcile_deliveries(
        SOURCE_FILES.read(spark, data_dir), CSV_LINES.read(spark, data_dir)
    )
