"""Data quality checks for the people warehouse and its sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from castmart.functions.categories import TIERS, fill_null, case_when
from castmart.functions.reuse import built_once
from castmart.plans.people import GENDER_LABELS, GENDERS, SCORE, TIER
from castmart.quality.checks import freshness
from castmart.quality.suite import Check
from castmart.sources.deliveries import is_header

REQUIRED_RAW_COLUMNS = ("name", "gender", "popularity")
# The departments that the source is known to use.
KNOWN_DEPARTMENTS = (
    "Acting",
    "Directing",
    "Writing",
    "Production",
    "Sound",
    "Editing",
    "Visual Effects",
    "Crew",
    "Art",
    "Costume & Make-Up",
    "Camera",
    "Lighting",
    "Creator",
)

_NOT_NULL_COLUMNS = {
    "popular_people": REQUIRED_RAW_COLUMNS,
    "stg_popular_people": ("person_sk", "person_name", "department", SCORE),
    "fct_people": ("person_sk",),
    "mart_top_100": ("rank",),
    "mart_department_gender_matrix": ("department", "gender"),
    "mart_global_kpis": ("total_people",),
}
_UNIQUE_KEYS = {
    "stg_popular_people": "person_sk",
    "int_people_enriched": "person_sk",
    "fct_people": "person_sk",
    "dim_department_stats": "department",
    "dim_gender_stats": "gender",
    "mart_top_100": "rank",
}


@built_once
def standard_suite() -> tuple[Check, ...]:
    """Return the checks that a warehouse must pass before its marts are exported."""
    enriched_table = "int_people_enriched"
    return (
        *(
            Check.not_null(table, column)
            for table, columns in _NOT_NULL_COLUMNS.items()
            for column in columns
        ),
        *(Check.unique(table, key) for table, key in _UNIQUE_KEYS.items()),
        Check.accepted_values("popular_people", "gender", GENDER_LABELS.keys()),
        Check.accepted_values("stg_popular_people", "gender", GENDERS),
        Check.accepted_values(enriched_table, TIER, TIERS),
        Check.rank_within_size(
            enriched_table, "popularity_rank_in_department", "department_size"
        ),
        Check.ranks_contiguous(enriched_table, "popularity_rank_overall"),
    )


def source_freshness(
    source_files_df: DataFrame, feed_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Report the freshness of each file source and of the feed as a whole."""
    sources_df = source_files_df.withColumn(
        "source_name", fill_null(col("source_name"), "unknown")
    )
    source_freshness_df = freshness(sources_df, "loaded_at", as_of, by=["source_name"])
    feed_freshness_df = freshness(feed_df, "loaded_at", as_of).withColumn(
        "source_name", lit("feed")
    )
    return source_freshness_df.select(
        lit("source_files").alias("table_name"), "*"
    ).unionByName(feed_freshness_df.withColumn("table_name", lit("people_feed")))


def reconcile_deliveries(source_files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Reconcile each file's record count with the count declared by its source."""
    manifest_df = source_files_df.withColumn("is_announced", lit(True))
    record_counts_df = lines_df.groupBy("file_id").agg(
        count_if(~is_header()).alias("n_records")
    )
    actual = col("n_records")
    expected = col("expected_rows")
    status = case_when(
        [
            (col("is_announced").isNull(), "unannounced"),
            (actual.isNull(), "missing"),
            (expected.isNull(), "unchecked"),
            (actual < expected, "short"),
            (actual > expected, "long"),
        ],
        "ok",
    )
    return manifest_df.join(record_counts_df, "file_id", "full").select(
        "file_id",
        "source_name",
        "expected_rows",
        fill_null(actual, 0).alias("n_records"),
        status.alias("status"),
    )
