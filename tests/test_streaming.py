"""Test streaming jobs over multiple input batches, with restarts and a failure in between."""

import random
import shutil
from collections import Counter
from datetime import datetime
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from castmart import cli
from castmart.operators.frames import decimals_as_doubles
from castmart.plans.incremental import PeopleHistory
from castmart.queries import history, streams
from castmart.queries.statements import get_statement
from castmart.sources import batches
from castmart.sources.batches import AppendTable, SnapshotTable
from castmart.sources.tables import CSV_LINES, PEOPLE_FEED
from castmart.streaming.alerts import TierChanges
from castmart.streaming.figures import DailyDepartmentStats, LiveTopList, QualityMonitor
from castmart.streaming.loading import CsvIngest, ReadingStage
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    write_rows,
)

# Each entry is (job class, source table, reference query, table whose write is made to fail).
JOBS = [
    (CsvIngest, CSV_LINES, streams.stream_csv_ingest, "rejects"),
    (ReadingStage, PEOPLE_FEED, streams.stream_stage_readings, "set_aside"),
    (DailyDepartmentStats, PEOPLE_FEED, streams.stream_daily_department_stats, "days"),
    (LiveTopList, PEOPLE_FEED, streams.stream_top_100, "published"),
    (TierChanges, PEOPLE_FEED, streams.stream_tier_changes, "alerts"),
    (QualityMonitor, PEOPLE_FEED, streams.stream_quality_monitor, "windows"),
]


def split_into_batches(table):
    """Split the rows into three batches. Readings are in arrival order, with duplicates last."""
    if table is CSV_LINES:
        rows = awkward.people_csv()
    else:
        counts = Counter(awkward.people_feed())
        duplicates = counts - Counter(counts.keys())
        rows = [*sorted(counts, key=itemgetter(3, 0)), *duplicates.elements()]
    batch_size = len(rows) // 3
    return rows[:batch_size], rows[batch_size : 2 * batch_size], rows[2 * batch_size :]


def inject_write_failure(patch, table_name):
    for table_type in (AppendTable, SnapshotTable):

        def write(self, batch_id, df, original_write=table_type.write):
            if self.folder.path.endswith(table_name):
                raise OSError("a crash made up for the test")
            return original_write(self, batch_id, df)

        patch.setattr(table_type, "write", write)


@pytest.mark.parametrize(
    "job, table, query, fragile", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_restarts_and_write_failures_do_not_affect_results(
    spark, folder, tmp_path, awkward_dir, monkeypatch, job, table, query, fragile
):
    def run_job():
        return job(folder).catch_up(table.read_stream(spark, str(tmp_path)))

    for batch_index, rows in enumerate(split_into_batches(table)):
        write_rows(
            tmp_path / f"{table.name}.parquet" / f"{batch_index}.parquet",
            table.schema,
            rows,
        )
        if batch_index == 1:
            with monkeypatch.context() as patch:
                inject_write_failure(patch, fragile)
                with pytest.raises(
                    StreamingQueryException, match="made up for the test"
                ):
                    run_job()
        run_job()
    assert_matches_sql(
        decimals_as_doubles(run_job().read()), get_statement(query), awkward_dir
    )


def test_alerts_raise_on_new_out_of_order_reading(frame, folder):
    def apply_batch(batch_id, *days):
        timestamps = [datetime(2024, 1, day) for day in days]
        rows = [
            (ts.day, 1, ts, ts, False, "a", 1, "Art", "a", float(ts.day))
            for ts in timestamps
        ]
        TierChanges(folder).apply(frame(PEOPLE_FEED.schema, rows), batch_id)

    apply_batch(0, 1, 20)
    apply_batch(1, 1, 21)
    with pytest.raises(
        ValueError, match="Reading 5 was delivered out of arrival order"
    ):
        apply_batch(2, 5, 22)
    assert_same_rows(TierChanges(folder).read().select("reading_id"), [(20,)])


def test_superseded_batches_from_restarts_are_unlisted_and_deletable(
    frame, folder, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_PARTS", 2)
    ts = datetime(2024, 1, 1)
    for batch_id in range(6):
        job = DailyDepartmentStats(folder)
        rows = [(n, 1, ts, ts, False, "a", 1, "Art", "a", 1.0) for n in (0, batch_id)]
        job.apply(frame(PEOPLE_FEED.schema, rows), batch_id)
        assert len(job.days.batch_ids()) <= 3 and len(job.counted.batch_ids()) <= 3
        if batch_id == 4:
            assert len(job.superseded()) == 14
            for path in job.superseded():
                shutil.rmtree(path)
    assert job.read().first().n_readings == 6


def test_late_readings_are_quarantined(spark, folder, awkward_dir):
    args = ["stream", "daily-stats", "--data", awkward_dir, "--folder", folder.path]
    assert cli.main(args) == cli.SUCCESS
    late_df = DailyDepartmentStats(folder).late.read().select("reading_id").distinct()
    sql = "SELECT reading_id FROM scored_readings WHERE loaded_at - observed_at > INTERVAL 48 HOURS"
    assert_same_rows(late_df, fetch_sql_rows(sql, awkward_dir))


def test_incremental_table_consumes_file_stream_in_micro_batches(
    folder, tmp_path, awkward_dir
):
    for batch_index, rows in enumerate(split_into_batches(PEOPLE_FEED)):
        write_rows(
            tmp_path / "people_feed.parquet" / f"{batch_index}.parquet",
            PEOPLE_FEED.schema,
            rows,
        )
    cli.main(
        [
            "stream",
            "history",
            f"--data={tmp_path}",
            "--folder",
            folder.path,
            "--max-files=2",
        ]
    )
    table = PeopleHistory(folder)
    assert table.readings.batch_ids() == [0, 1]
    assert_matches_sql(
        table.read(), get_statement(history.people_history_scd2), awkward_dir
    )


def test_top_k_is_correct_after_each_batch_as_reserve_is_exhausted(frame, folder):
    job, scores, rng = LiveTopList(folder, k=3, reserve=2), {}, random.Random(0)

    def get_top_ids():
        return sorted(scores, key=lambda person_id: (-scores[person_id], person_id))[:3]

    updates = {person_id: float(rng.randrange(1, 6)) for person_id in range(20)}
    for batch_id in range(5):
        ts = datetime(2024, 1, 1 + batch_id)
        rows = [
            (
                100 * batch_id + person_id,
                person_id,
                ts,
                ts,
                score is None,
                "a",
                1,
                "Art",
                "a",
                score,
            )
            for person_id, score in updates.items()
        ]
        job.apply(frame(PEOPLE_FEED.schema, rows), batch_id)
        scores = {
            person_id: score for person_id, score in (scores | updates).items() if score
        }
        assert_same_rows(
            job.read().select("rank", "person_id"), enumerate(get_top_ids(), start=1)
        )
        updates = {get_top_ids()[0]: rng.choice([None, 0.5])}
