"""Warehouse lifecycle tests: loads, restarts, threshold changes and pre-export quality checks."""

import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyarrow.dataset import dataset
from pyspark.sql.functions import raise_error

from castmart import cli
from castmart.plans import marts
from castmart.plans.build import (
    INTERMEDIATE,
    LOAD_PROFILE,
    RAW,
    StaleMartsError,
    build,
    load,
    report_load,
    read_marts,
)
from castmart.plans.exports import export_marts, read_exported_marts
from castmart.plans.people import Thresholds
from castmart.plans.refresh import Freshness, refresh
from castmart.queries import models
from castmart.queries.statements import get_statement
from castmart.runtime.folders import Folder, ManagedFolder
from castmart.sources.csv_files import read_export
from castmart.sources.deliveries import Delivery
from castmart.sources.releases import Release
from castmart.sources.tables import CSV_LINES, PERSON_SCHEMA, RAW_PEOPLE
from castmart.sources.warehouse import MissingTableError, Warehouse
from tests import awkward
from tests.support import assert_same_rows, read_files_recursively, run_sql

VALID_ROWS = [
    ("Ada", 1, "Acting", "Ada", 9.0),
    ("Bo", 2, None, "Bö", 2.5),
    ("Bo", 2, None, "Bö", 2.5),
]


@pytest.fixture
def good(frame):
    return Delivery.from_records(frame(PERSON_SCHEMA, VALID_ROWS))


def test_load_is_idempotent(spark, warehouse, awkward_dir):
    delivery = Delivery.from_lines(CSV_LINES.read(spark, awkward_dir))
    load(warehouse, delivery)
    load(warehouse, delivery)
    report = report_load(warehouse)
    assert_same_rows(
        spark.sql(f"SELECT * FROM {warehouse.prefix}{RAW}"), delivery.records
    )
    assert_same_rows(report.rejects, delivery.rejects)
    n_records = delivery.records.count()
    assert ("gender", "int", n_records) in report.profile.collect()
    assert sum(row.n_rows for row in report.gender_audit.collect()) == n_records


def test_two_warehouses_cannot_share_a_table_prefix(spark, warehouse, tmp_path):
    Warehouse(spark, str(tmp_path / "a b%20c"), warehouse.prefix).store(
        RAW, spark.range(3)
    )
    assert (
        Warehouse(spark, str(tmp_path / "a b%20c"), warehouse.prefix).table(RAW).count()
        == 3
    )
    with pytest.raises(ValueError, match="another prefix"):
        warehouse.store(RAW, spark.range(1))


def test_stages_raise_clear_errors_on_missing_input(warehouse, tmp_path):
    with pytest.raises(MissingTableError, match=RAW):
        build(warehouse)
    with pytest.raises(MissingTableError, match="fct_people"):
        export_marts(warehouse, str(tmp_path / "exports"))
    with pytest.raises(ValueError, match="needs a delivery"):
        refresh(warehouse)


def test_failed_build_resumes_and_completes(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    def build_failing_mart(census):
        return census.counts.withColumn(
            "n", raise_error("made up for the test").cast("int")
        )

    load(warehouse, Delivery.from_records(RAW_PEOPLE.read(spark, awkward_dir)))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setitem(
            marts.SUMMARY_MARTS, "mart_department_gender_matrix", build_failing_mart
        )
        build(warehouse)
    with pytest.raises(MissingTableError):
        export_marts(warehouse, str(tmp_path / "exports"))

    assert build(warehouse) == ["mart_department_gender_matrix"]
    export_marts(warehouse, str(tmp_path / "exports"))
    exported_marts = read_exported_marts(warehouse, str(tmp_path / "exports"))
    for name, mart_df in read_marts(warehouse).items():
        expected = run_sql(get_statement(getattr(models, name)), awkward_dir).select(
            mart_df.columns
        )
        assert_same_rows(mart_df, [row.values() for row in expected.to_pylist()])
        assert_same_rows(exported_marts[name], mart_df)

    files_before = read_files_recursively(tmp_path / "warehouse")
    assert build(warehouse) == []
    assert read_files_recursively(tmp_path / "warehouse") == files_before


def test_threshold_change_rebuilds_only_dependent_tables(warehouse, good, tmp_path):
    refresh(warehouse, good, stages=["load", "build"])
    upstream_dirs = [
        tmp_path / "warehouse" / layer for layer in ("raw", "internal", "main_staging")
    ]
    files_before = [read_files_recursively(layer) for layer in upstream_dirs]

    build(warehouse, Thresholds(8, 2), only=["fct_people"])
    with pytest.raises(MissingTableError, match="did not finish"):
        read_marts(warehouse)
    assert len(build(warehouse, Thresholds(8.0, "2.00"))) == 5

    assert [read_files_recursively(layer) for layer in upstream_dirs] == files_before
    tiers_df = warehouse.table(INTERMEDIATE).select("popularity_tier")
    assert_same_rows(tiers_df, [("high",), ("medium",), ("medium",)])
    assert read_marts(warehouse)["mart_global_kpis"].first().n_high_tier == 1


def test_failed_check_preserves_previous_exports(frame, warehouse, good, tmp_path):
    export_dir = str(tmp_path / "exports")
    first_run = refresh(warehouse, good, export_dir)
    assert not first_run.failed_checks and first_run.exported_rows["fct_people"] == len(
        VALID_ROWS
    )
    exports_before = read_files_recursively(export_dir)
    is_file_by_name = {
        entry.name: entry.is_file() for entry in (tmp_path / "exports").glob("[!.]*")
    }
    export_names = (*marts.MARTS, "chart_datasets")
    assert is_file_by_name == {
        f"{name}.csv": name != "fct_people" for name in export_names
    }

    invalid_delivery = Delivery.from_records(
        frame(PERSON_SCHEMA, [("Cy", 9, "Art", "Cy", 1.0)])
    )
    second_run = refresh(warehouse, invalid_delivery, export_dir)
    assert second_run.failed_checks == [
        ("popular_people", "accepted_values", "gender", 1)
    ]
    assert (
        not second_run.exported_rows
        and read_files_recursively(export_dir) == exports_before
    )
    assert_same_rows(
        read_marts(warehouse)["fct_people"].select("person_name"), [("Cy",)]
    )

    assert refresh(warehouse, None, export_dir, stages=["export"]).failed_checks
    assert read_files_recursively(export_dir) == exports_before


def test_unchecked_or_stale_build_is_not_exported(frame, warehouse, good, tmp_path):
    export_dir = str(tmp_path / "exports")
    invalid_delivery = Delivery.from_records(
        frame(PERSON_SCHEMA, [(None, 9, "Art", "Cy", 1.0)])
    )
    result = refresh(
        warehouse, invalid_delivery, export_dir, stages=["load", "build", "export"]
    )
    assert len(result.failed_checks) == 3

    refresh(warehouse, good, stages=["load"])
    assert warehouse.table(INTERMEDIATE).count() == len(VALID_ROWS)
    assert warehouse.table(LOAD_PROFILE).first().n_rows == len(VALID_ROWS)
    for stage in ("check", "export", "charts"):
        with pytest.raises(StaleMartsError):
            refresh(warehouse, None, export_dir, stages=[stage])
    assert not read_files_recursively(export_dir)


def test_source_older_than_30_days_blocks_export(spark, warehouse, tmp_path):
    source = tmp_path / "people.csv"
    modified_at = datetime(2024, 1, 1)
    source.write_text(f"{awkward.HEADER}\nAda,1,Acting,Ada,9.0\n")
    os.utime(source, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    refresh(
        warehouse, Delivery.from_files(spark, str(source)), stages=["load", "build"]
    )

    def run_refresh(age_days, *stages):
        freshness = age_days and Freshness(modified_at + timedelta(days=age_days))
        result = refresh(
            warehouse, None, str(tmp_path / "out"), stages=stages, freshness=freshness
        )
        return result.freshness, bool(result.exported_rows)

    assert run_refresh(31, "check", "export") == ("error", False)
    assert run_refresh(None, "export") == (None, False)
    assert run_refresh(30, "check", "export") == ("warn", True)


def test_interrupted_export_is_completed_by_next_release(spark, folder, monkeypatch):
    def publish(n_rows, parts):
        release = Release(folder)
        release.add_file("small.csv", spark.range(n_rows))
        release.add_parts(
            "large.csv", spark.range(n_rows, numPartitions=parts), single_file=False
        )
        release.publish()

    def get_row_counts():
        files = folder / "small.csv", folder / "large.csv"
        return [read_export(spark, file.path).count() for file in files]

    def publish_with_failure(method_name, file_name):
        def fail_on_staged_file(
            self, *args, original_method=getattr(Folder, method_name)
        ):
            if f"_staging/{file_name}" in self.path:
                raise OSError("a crash made up for the test")
            original_method(self, *args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(Folder, method_name, fail_on_staged_file)
            publish(7, parts=2)

    publish(9, parts=3)
    publish_with_failure("ensure_replaceable", "large.csv")
    assert get_row_counts() == [9, 9]
    publish_with_failure("replace", "large.csv")
    Release(folder)
    assert get_row_counts() == [7, 7]
    publish(4, parts=1)
    assert get_row_counts() == [4, 4]


def test_build_writes_full_dataset_three_times(
    spark, warehouse, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ManagedFolder, "remove", lambda folder: None)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    raw_df = RAW_PEOPLE.read(spark, sample_dir)
    refresh(warehouse, Delivery.from_records(raw_df), stages=["load", "build"])
    table_paths = [
        *set(scratch_dir.iterdir()) - paths_before,
        *(tmp_path / "warehouse").glob("*/*"),
    ]
    assert [dataset(path).count_rows() for path in table_paths].count(
        raw_df.count()
    ) == 3


def test_cli_resumes_from_warehouse_folder_without_catalog(spark, tmp_path, capsys):
    def run_cli(command, *options):
        # A fresh prefix has no catalog entries, simulating a new application without a metastore.
        prefix = f"t{uuid.uuid4().hex[:8]}_"
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "o'ware house"),
            "--prefix",
            prefix,
        ]
        command_args = [str(option).format(prefix=prefix) for option in options]
        return (
            cli.main([command, *warehouse_args, *command_args]),
            capsys.readouterr().out,
        )

    source = tmp_path / "people.csv"
    export_dir = tmp_path / "exports"
    source.write_text(
        f"{awkward.HEADER}\nAda,1,Acting,Ada,9.0\nBo,2,,Bo,2.5\nnot a record\n"
    )
    exit_code, output = run_cli(
        "refresh", "--csv", source, "--stage=load", "--stage=build", "--high=8"
    )
    assert exit_code == cli.SUCCESS and "Rejected lines: 1" in output

    exit_code, output = run_cli(
        "sql", f"SELECT min(popularity_tier) FROM {{prefix}}{INTERMEDIATE}"
    )
    assert "|high" in output
    assert "stg_popular_people" in run_cli("inventory")[1]
    assert "decimal(10,4)" in run_cli("catalog")[1]
    assert (
        "max_abs_change"
        in run_cli("compare", "--candidate", tmp_path / "o'ware house")[1]
    )
    assert (
        run_cli("check", "--table", "fct_people", "--expect-rows", 3)[0]
        == cli.CHECKS_FAILED
    )
    assert run_cli("refresh", "--csv", tmp_path / "absent.csv")[0] == cli.UNUSABLE_INPUT

    exit_code, output = run_cli(
        "refresh", "--stage", "export", "--exports", export_dir, "--single-file"
    )
    assert exit_code == cli.SUCCESS and "Exported fct_people: 2 rows" in output
    assert run_cli("rebuild", "--mart", "mart_top_100") == (
        cli.SUCCESS,
        "Built mart_top_100\n",
    )


def test_cli_writes_query_result_to_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "tier_summary",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path / "tiers"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "tiers")).count() == 3
