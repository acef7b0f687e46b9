"""The eight warehouse models, each built directly from the raw table and published independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from castmart.operators.frames import decimals_as_doubles
from castmart.plans import marts
from castmart.plans.build import qualified_name
from castmart.plans.people import DEFAULT_THRESHOLDS, Thresholds, stage
from castmart.plans.standings import enrich_people
from castmart.queries.inputs import load_summary_inputs, cleaned_people
from castmart.runtime.scratch import scratch_scope
from castmart.sources.tables import RAW_PEOPLE
from castmart.sources.warehouse import Warehouse, publish_temp_view


def stg_popular_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned, typed people with a surrogate key as a temp view of this name."""
    staged_df = stage(RAW_PEOPLE.read(spark, data_dir))
    return decimals_as_doubles(publish_temp_view(staged_df, "stg_popular_people"))


def int_people_enriched(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish people with tier, ranks, percentile and z-score as a temp view of this name."""
    enriched_df = enrich_people(RAW_PEOPLE.read(spark, data_dir), thresholds)
    return decimals_as_doubles(publish_temp_view(enriched_df, "int_people_enriched"))


def fct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table, with one row per person."""
    warehouse = Warehouse.in_scratch(spark)
    with scratch_scope():
        fact_df = marts.fact_people(enrich_people(RAW_PEOPLE.read(spark, data_dir)))
        return decimals_as_doubles(
            warehouse.store(qualified_name("fct_people"), fact_df)
        )


def dim_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each department's headcount, popularity, gender balance and top person."""
    stats_df = _materialize_mart(
        "dim_department_stats",
        marts.department_stats(load_summary_inputs(spark, data_dir)),
    )
    return stats_df.orderBy(desc("n_people"), "department")


def dim_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each gender's headcount, popularity and top person."""
    return _materialize_mart(
        "dim_gender_stats", marts.gender_stats(load_summary_inputs(spark, data_dir))
    )


def mart_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of the 100 most popular people."""
    return _materialize_mart(
        "mart_top_100", marts.top_people(cleaned_people(spark, data_dir))
    )


def mart_department_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the department-by-gender matrix in long format for heatmaps."""
    matrix_df = marts.department_gender_matrix(load_summary_inputs(spark, data_dir))
    return _materialize_mart("mart_department_gender_matrix", matrix_df)


def mart_global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the global KPIs for the dashboard's scorecards."""
    return _materialize_mart(
        "mart_global_kpis", marts.global_kpis(load_summary_inputs(spark, data_dir))
    )


def _materialize_mart(mart: str, rows: DataFrame) -> DataFrame:
    return decimals_as_doubles(
        Warehouse.in_scratch(rows.sparkSession).store(qualified_name(mart), rows)
    )
