"""Tests that incremental tables match a full recomputation regardless of batching and replays."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from castmart.operators.frames import decimals_as_doubles
from castmart.plans.backfill import WeeklyMart
from castmart.plans.incremental import CurrentPeople, DepartmentTotals, PeopleHistory
from castmart.queries import history
from castmart.queries.statements import get_statement
from castmart.sources import batches, upserts
from castmart.sources.batches import AppendTable, SnapshotTable
from castmart.sources.tables import PEOPLE_FEED
from castmart.sources.upserts import KeyedUpsertTable
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    fetch_sql_rows,
)


def make_reading(reading_id, day, popularity, department="Art"):
    """Build a feed row for person 1 in January 2024. A popularity of None makes it a delete."""
    ts = datetime(2024, 1, day)
    return (
        reading_id,
        1,
        ts,
        ts,
        popularity is None,
        "Ada",
        1,
        department,
        "Ada",
        popularity,
    )


@pytest.fixture
def feed_in_disorder(frame, folder):
    """Return a function that applies the feed in out-of-order batches.

    Two batches are replayed, and each batch is applied through a new table instance.
    """

    def apply_batches(table_cls):
        rows = awkward.people_feed()
        random.Random(0).shuffle(rows)
        first, second, third = (
            frame(PEOPLE_FEED.schema, rows[start::3]) for start in range(3)
        )
        for batch_id, batch_df in [
            (1, first),
            (2, second),
            (2, second),
            (3, third),
            (4, first),
        ]:
            table_cls(folder).apply(batch_df, batch_id)
        return table_cls(folder)

    return apply_batches


def test_current_people(feed_in_disorder, awkward_dir):
    table = feed_in_disorder(CurrentPeople)
    assert_matches_sql(table.read(), get_statement(history.people_upsert), awkward_dir)
    null_key_sql = "SELECT DISTINCT * FROM people_feed WHERE person_id IS NULL OR observed_at IS NULL"
    assert_same_rows(
        table.set_aside.read().distinct(), fetch_sql_rows(null_key_sql, awkward_dir)
    )


def test_scd2_history(feed_in_disorder, awkward_dir):
    actual_df = feed_in_disorder(PeopleHistory).read()
    assert_matches_sql(
        actual_df, get_statement(history.people_history_scd2), awkward_dir
    )


def test_department_totals(feed_in_disorder, awkward_dir):
    actual_df = decimals_as_doubles(feed_in_disorder(DepartmentTotals).read())
    expected_sql = (
        "SELECT * EXCLUDE (load_no) FROM incremental_department_stats WHERE load_no = 3"
    )
    for load_no in (3, 4):
        load_totals_df = actual_df.filter(actual_df.load_no == load_no).drop("load_no")
        assert_same_rows(load_totals_df, fetch_sql_rows(expected_sql, awkward_dir))


def test_late_reading_splits_scd2_version_and_correction_merges_it(frame, folder):
    def apply_and_get_periods(batch_id, *rows):
        table = PeopleHistory(folder)
        table.apply(frame(PEOPLE_FEED.schema, rows), batch_id)
        versions = sorted(table.read().collect())
        return [
            (v.version_no, v.valid_from.day, v.valid_to and v.valid_to.day)
            for v in versions
        ]

    assert apply_and_get_periods(
        1, make_reading(1, 1, 5.0), make_reading(2, 9, 5.0)
    ) == [(1, 1, None)]
    assert apply_and_get_periods(2, make_reading(3, 4, 6.0)) == [
        (1, 1, 4),
        (2, 4, 9),
        (3, 9, None),
    ]
    assert apply_and_get_periods(
        3, make_reading(4, 4, 5.0), make_reading(5, 20, None)
    ) == [(1, 1, 20)]


def test_department_is_dropped_when_it_becomes_empty(frame, folder):
    totals = DepartmentTotals(folder)
    totals.apply(frame(PEOPLE_FEED.schema, [make_reading(1, 1, 12.0)]), 1)
    totals.apply(frame(PEOPLE_FEED.schema, [make_reading(2, 2, 4.0, "Crew")]), 2)
    expected = [(1, "Art", 1, 1, 1, 12.0, 12.0), (2, "Crew", 1, 1, 0, 4.0, 4.0)]
    assert_same_rows(totals.read(), expected)


def test_rerun_week_overwrites_only_its_partition(frame, folder):
    mart = WeeklyMart(folder)
    rows = [make_reading(1, 1, 1.0), make_reading(2, 8, 2.0), make_reading(3, 15, 3.0)]
    mart.backfill(frame(PEOPLE_FEED.schema, rows))
    first_week_files = read_files_recursively(f"{folder.path}/week_start=2024-01-01")

    late_rows = [
        make_reading(4, 2, 7.0),
        make_reading(5, 9, 8.0),
        make_reading(6, 16, None),
    ]
    for monday in (8, 15):
        mart.rerun_week(
            frame(PEOPLE_FEED.schema, rows + late_rows), date(2024, 1, monday)
        )

    expected = [(date(2024, 1, 1), 1.0), (date(2024, 1, 8), 8.0)]
    assert_same_rows(mart.read().select("week_start", "avg_score"), expected)
    assert (
        first_week_files
        and read_files_recursively(f"{folder.path}/week_start=2024-01-01")
        == first_week_files
    )


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, folder, tmp_path):
    table = AppendTable(folder, "id bigint")
    table.write(0, spark.range(2))
    table.write(1, spark.range(50, 60))
    (tmp_path / "job" / "batch-00000001" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])
    for _ in range(2):
        table.write(1, spark.range(2, 3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("restart_every", [100, 4])
def test_compaction_limits_directories_scanned(
    spark, folder, tmp_path, monkeypatch, restart_every
):
    monkeypatch.setattr(batches, "MERGED_PARTS", 3)
    for batch_id in range(29):
        if batch_id % restart_every == 0:
            table = AppendTable(folder, "id bigint", sorted_by="id")
        for replay_id in (batch_id, batch_id, batch_id // 2):
            table.write(
                replay_id, spark.range(replay_id, replay_id + 1, numPartitions=1)
            )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 7
    assert_same_rows(table.read(), spark.range(29))
    assert_same_rows(table.read(before=28), spark.range(28))
    assert len(list((tmp_path / "job").glob("batch-*"))) == 3 + len(table.superseded())
    assert bool(table.superseded()) == (restart_every < 29)


def test_history_batch_reads_only_affected_person_ids(frame, folder, monkeypatch):
    def spy_on_overlay(snapshot, changes):
        fetched_ids.update(
            row.person_id for row in snapshot.select("person_id").collect()
        )
        return KeyedUpsertTable._overlaid(table.versions, snapshot, changes)

    table, fetched_ids = PeopleHistory(folder), set()
    monkeypatch.setattr(upserts, "_MAX_CHANGED_SHARE", 100)
    monkeypatch.setattr(table.versions, "_overlaid", spy_on_overlay)
    loads = (
        awkward.people_feed(),
        [make_reading(200_001, 5, 1.0)],
        [make_reading(200_002, 6, 2.0)],
    )
    for batch_id, rows in enumerate(loads):
        table.apply(frame(PEOPLE_FEED.schema, rows), batch_id)
    assert fetched_ids == {1}


def test_snapshot_table_expires_only_versions_it_wrote(spark, folder):
    SnapshotTable(folder, "id bigint").write(0, spark.range(1))
    table = SnapshotTable(folder, "id bigint")
    for batch_id in (1, 2, 3, 1):
        table.write(batch_id, spark.range(batch_id))
    assert table.batch_ids() == [0, 2, 3]
    assert (table.read().count(), table.read(before=3).count()) == (3, 2)


def test_upsert_table_compacts_only_after_changes_exceed_threshold(spark, folder):
    def make_df(start, end, label):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"'{label}' AS label"
        )

    def count_by_label(before):
        return dict(table.read(before).groupBy("label").count().collect())

    table = KeyedUpsertTable(folder, "id bigint, label string", ["id"])
    table.write(0, make_df(0, 50_000, "a"))
    table.write(1, make_df(0, 10, "b"), deleted=make_df(5, 20, "gone"))
    table.write(2, make_df(15, 30_000, "c"))
    assert table.snapshots.batch_ids() == [0]
    table.write(3, make_df(0, 1, "d"), deleted=make_df(40_000, 50_000, "gone"))
    assert table.snapshots.batch_ids() == [0, 3]

    assert count_by_label(before=2) == {"a": 49_980, "b": 10}
    assert count_by_label(before=3) == {"a": 20_000, "b": 10, "c": 29_985}
    assert count_by_label(before=None) == {"a": 10_000, "b": 9, "c": 29_985, "d": 1}
