"""Warehouse jobs. Each runs against a new warehouse and reports on the data it wrote."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from castmart.functions.categories import TIERS, decode
from castmart.functions.dates import timestamp_ntz_literal
from castmart.operators.frames import (
    decimals_as_doubles,
    create_report_df,
    union_by_name,
)
from castmart.operators.skew import LookupTable
from castmart.plans.build import (
    LAYERS,
    build,
    is_stale,
    load,
    qualified_name,
    report_load,
    read_marts,
)
from castmart.plans.catalog import build_data_dictionary
from castmart.plans.charts import chart_series
from castmart.plans.comparison import compare_marts
from castmart.plans.exports import (
    control_totals,
    export_marts,
    export_name,
    read_exported_marts,
    stage_marts,
)
from castmart.plans.people import Thresholds
from castmart.plans.refresh import Freshness, check_warehouse, refresh
from castmart.runtime.scratch import create_scratch_folder, pin
from castmart.runtime.threads import run_concurrently, map_concurrently
from castmart.sources.csv_files import read_export
from castmart.sources.csv_lines import split_lines
from castmart.sources.deliveries import Delivery, validate_records
from castmart.sources.releases import Release
from castmart.sources.tables import (
    CSV_LINES,
    CSV_UPLOADS,
    PARTNER_PEOPLE,
    RAW_PEOPLE,
    SOURCE_FILES,
)
from castmart.sources.warehouse import Warehouse

_LOWER_THRESHOLDS = Thresholds(high=8, medium=2)
_SCHEDULED_RUNS = (
    Freshness(datetime(2024, 1, 29)),
    Freshness(datetime(2024, 4, 1)),
    Freshness(datetime(2024, 4, 1), error_after=timedelta(days=60)),
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit the delivered CSV lines, then return the raw table."""
    warehouse = Warehouse.in_scratch(spark)
    raw_df = load(warehouse, _csv_delivery(spark, data_dir))
    report_load(warehouse)
    return raw_df


def csv_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files and return each record's loaded values or rejection reason."""
    lines_df = split_lines(CSV_UPLOADS.read(spark, data_dir), "upload_id", "content")
    validated_df = pin(validate_records(pin(lines_df)))
    refresh(
        Warehouse.in_scratch(spark), Delivery.from_judged(validated_df), stages=["load"]
    )
    report_df = validated_df.withColumn("line_no", col("line_no").cast("int")).drop(
        "line_text"
    )
    return report_df.withColumnRenamed("file", "upload_id")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and list its tables and views with their row counts."""
    return _create_built_warehouse(spark, data_dir).inventory(LAYERS)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return a data dictionary of column types, checks and profiles."""
    return build_data_dictionary(_create_built_warehouse(spark, data_dir))


def build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marts before and after adding partner records and deduplicating."""
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    merged_df = raw_df.union(PARTNER_PEOPLE.read(spark, data_dir)).distinct()
    return compare_marts(
        *_build_warehouses_concurrently(
            *map(Delivery.from_records, (raw_df, merged_df))
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the result of every standard quality check."""
    return check_warehouse(_create_built_warehouse(spark, data_dir)).to_frame(spark)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six marts to CSV and compute control totals by reading the files back."""
    warehouse = _create_built_warehouse(spark, data_dir)
    export_dir = create_scratch_folder(spark, "exports").path
    export_marts(warehouse, export_dir)
    return control_totals(read_exported_marts(warehouse, export_dir))


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the data series for the nine standard charts from the stored marts."""
    return chart_series(read_marts(_create_built_warehouse(spark, data_dir)))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV ingestion to export and return each mart's control totals."""
    warehouse = Warehouse.in_scratch(spark)
    export_dir = create_scratch_folder(spark, "exports").path
    result = refresh(warehouse, _csv_delivery(spark, data_dir), export_dir)
    return control_totals(read_marts(warehouse)).select(
        "table_name",
        "n_rows",
        "score_total",
        lit(len(result.failed_checks)).cast("long").alias("n_failed_checks"),
        decode(col("table_name"), result.exported_rows)
        .cast("long")
        .alias("n_exported"),
    )


def refresh_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and exported row counts after each of two deliveries to one warehouse."""
    warehouse = Warehouse.in_scratch(spark)
    export_dir = create_scratch_folder(spark, "exports").path
    runs = []
    for delivery in (_csv_delivery(spark, data_dir), _raw_delivery(spark, data_dir)):
        failed_checks = refresh(warehouse, delivery, export_dir).failed_checks
        fact_df = warehouse.table(qualified_name("fct_people"))
        n_exported = _count_exported_people(warehouse, export_dir)
        status = "blocked" if failed_checks else "exported"
        runs.append(
            (len(runs) + 1, fact_df.count(), len(failed_checks), status, n_exported)
        )
    schema = (
        "run_no int, n_people bigint, n_failed_checks bigint, status string, "
        "n_exported_people bigint"
    )
    return create_report_df(spark, runs, schema)


def refresh_freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three scheduled refreshes with freshness checks, each on the files received by then."""
    warehouse = Warehouse.in_scratch(spark)
    export_dir = create_scratch_folder(spark, "exports").path
    lines_df = CSV_LINES.read(spark, data_dir)
    files_df = SOURCE_FILES.read(spark, data_dir)
    runs = []
    for run_no, policy in enumerate(_SCHEDULED_RUNS, start=1):
        future_files_df = files_df.filter(
            col("loaded_at") > timestamp_ntz_literal(policy.as_of)
        ).select("file_id")
        delivery = Delivery.from_lines(
            LookupTable(future_files_df, ["file_id"]).missing(lines_df), files_df
        )
        result = refresh(warehouse, delivery, export_dir, freshness=policy)
        source_metrics = (
            result.loaded.profile.first().n_rows,
            result.newest_arrival,
            result.freshness,
        )
        status = "blocked" if result.failed_checks else "exported"
        runs.append(
            (
                run_no,
                *source_metrics,
                status,
                _count_exported_people(warehouse, export_dir),
            )
        )
    schema = (
        "run_no int, n_records bigint, max_loaded_at timestamp_ntz, freshness string, "
        "status string, n_exported_people bigint"
    )
    return create_report_df(spark, runs, schema)


def reload_without_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's control totals and staleness after a reload, then after a rebuild."""
    warehouse = Warehouse.in_scratch(spark)

    def build_phase_report(phase: str) -> DataFrame:
        table_names = [name for _, name, _ in warehouse.objects(LAYERS)]
        stale_tables = [name for name in table_names if is_stale(warehouse, name)]
        return control_totals(
            {name: warehouse.table(qualified_name(name)) for name in table_names}
        ).select(
            lit(phase).alias("phase"),
            "table_name",
            col("table_name").isin(stale_tables).alias("is_stale"),
            "n_rows",
            "score_total",
        )

    refresh(warehouse, _csv_delivery(spark, data_dir), stages=["load", "build"])
    refresh(warehouse, _raw_delivery(spark, data_dir), stages=["load"])
    reload_report_df = pin(build_phase_report("reloaded"))
    refresh(warehouse, stages=["build"])
    return reload_report_df.union(build_phase_report("rebuilt"))


def dashboard_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files visible to a dashboard after an export, an interrupted one and a retry."""
    folder = create_scratch_folder(spark, "exports")
    old_warehouse, new_warehouse = _build_warehouses_concurrently(
        _csv_delivery(spark, data_dir), _raw_delivery(spark, data_dir)
    )

    def read_header(file_name: str) -> str:
        return ",".join(read_export(spark, (folder / file_name).path).columns)

    def build_export_report(attempt_no: int) -> DataFrame:
        exports = {
            export_name(mart): df
            for mart, df in read_exported_marts(new_warehouse, folder.path).items()
        }
        totals_df = control_totals(exports).select(
            lit(attempt_no).alias("attempt_no"),
            col("table_name").alias("file_name"),
            decode(
                col("table_name"), map_concurrently(spark, read_header, exports)
            ).alias("header"),
            *("n_rows", "score_total", "name_chars"),
        )
        return pin(totals_df)

    export_marts(old_warehouse, folder.path)
    initial_report_df = build_export_report(1)
    stage_marts(dict(list(read_marts(new_warehouse).items())[:3]), Release(folder))
    interrupted_report_df = build_export_report(2)
    export_marts(new_warehouse, folder.path)
    return union_by_name(
        [initial_report_df, interrupted_report_df, build_export_report(3)]
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a build that stopped after the fact table and return the gender matrix."""
    partial_warehouse = _create_loaded_warehouse(spark, data_dir)
    build(partial_warehouse, only=["fct_people"])
    reopened_warehouse = Warehouse(
        spark, partial_warehouse.root.path, partial_warehouse.prefix
    )
    build(reopened_warehouse)
    return decimals_as_doubles(
        read_marts(reopened_warehouse)["mart_department_gender_matrix"]
    )


def threshold_change_rebuild(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = _LOWER_THRESHOLDS
) -> DataFrame:
    """Compare each department's tier counts before and after a rebuild with new thresholds."""
    warehouse = _create_built_warehouse(spark, data_dir)

    def read_tier_counts(suffix: str) -> DataFrame:
        count_columns = [
            col(f"n_{tier}_tier").alias(f"n_{tier}_{suffix}") for tier in TIERS
        ]
        stats_df = warehouse.table(qualified_name("dim_department_stats"))
        return stats_df.select("department", "n_people", *count_columns)

    before_df = pin(read_tier_counts("before"))
    build(warehouse, thresholds)
    return before_df.join(read_tier_counts("after").drop("n_people"), "department")


def _csv_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_lines(CSV_LINES.read(spark, data_dir))


def _raw_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_records(RAW_PEOPLE.read(spark, data_dir))


def _count_exported_people(warehouse: Warehouse, export_dir: str) -> int | None:
    exported_df = read_exported_marts(warehouse, export_dir).get("fct_people")
    return None if exported_df is None else exported_df.count()


def _build_warehouses_concurrently(*deliveries: Delivery) -> list[Warehouse]:
    spark = deliveries[0].records.sparkSession

    def build_warehouse(delivery: Delivery) -> Warehouse:
        warehouse = Warehouse.in_scratch(spark)
        load(warehouse, delivery)
        build(warehouse)
        return warehouse

    return run_concurrently(
        spark, *(partial(build_warehouse, delivery) for delivery in deliveries)
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    load(warehouse, _raw_delivery(spark, data_dir))
    return warehouse


def _create_built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_loaded_warehouse(spark, data_dir)
    build(warehouse)
    return warehouse
