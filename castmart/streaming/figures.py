"""Streaming jobs that maintain daily aggregates, the top-k ranking and data quality metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    struct,
    when,
    window,
)

from castmart.functions.dates import day_of
from castmart.functions.numbers import ratio
from castmart.operators.frames import overall
from castmart.operators.ranking import top_k
from castmart.operators.skew import LookupTable
from castmart.plans.feed import has_keys, exclude_removed, scored_readings
from castmart.plans.incremental import CurrentPeople
from castmart.plans.people import (
    GENDER_LABELS,
    SCORE,
    TIER,
    department,
    person_name,
    score,
    with_tier,
)
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin
from castmart.runtime.threads import run_concurrently
from castmart.sources.batches import AppendTable, SnapshotTable
from castmart.sources.tables import PEOPLE_FEED
from castmart.streaming.job import StreamJob
from castmart.streaming.loading import deduplicate_readings


class DailyDepartmentStats(StreamJob):
    """Aggregates scores by day and department. Late readings are quarantined.

    Lateness is determined from each reading's own event and load times. A watermark depends on
    the other rows seen so far, which would make the results depend on batch boundaries.
    """

    def __init__(self, folder: Folder, max_delay: timedelta = timedelta(hours=48)):
        super().__init__(folder)
        self.max_delay = max_delay
        key_schema = "score_date date, department string"
        self.counted = AppendTable(
            folder / "counted",
            f"reading_id bigint, {key_schema}, {SCORE} decimal(10,4)",
            sorted_by="reading_id",
        )
        self.late = AppendTable(folder / "late", PEOPLE_FEED.schema)
        self.days = SnapshotTable(
            folder / "days",
            f"{key_schema}, n_readings bigint, n_high_tier bigint, total decimal(38,4), "
            "max_score decimal(10,4)",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return scored_readings(source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("loaded_at") > col("observed_at") + lit(self.max_delay)
        run_concurrently(
            batch.sparkSession,
            lambda: self._count(batch.filter(~is_late), batch_id),
            lambda: self.late.write(batch_id, batch.filter(is_late)),
        )

    def read(self) -> DataFrame:
        avg_score = ratio(col("total"), col("n_readings")).alias("avg_score")
        return self.days.read().select(
            "score_date",
            "department",
            "n_readings",
            "n_high_tier",
            avg_score,
            "max_score",
        )

    def _count(self, on_time: DataFrame, batch_id: int) -> None:
        score_date = day_of(col("observed_at")).alias("score_date")
        incoming = on_time.select("reading_id", score_date, department(), score())
        new_readings = deduplicate_readings(incoming, self.counted, batch_id)
        increments = with_tier(self.counted.write(batch_id, new_readings)).select(
            "score_date",
            "department",
            lit(1).alias("n_readings"),
            (col(TIER) == "high").cast("int").alias("n_high_tier"),
            col(SCORE).alias("total"),
            col(SCORE).alias("max_score"),
        )
        sums = [
            F.sum(name).alias(name) for name in ("n_readings", "n_high_tier", "total")
        ]
        merged = (
            self.days.read(before=batch_id)
            .unionByName(increments)
            .groupBy("score_date", "department")
            .agg(*sums, F.max("max_score").alias("max_score"))
        )
        self.days.write(batch_id, merged)


class LiveTopList(StreamJob):
    """Publishes the ``k`` most popular people after each batch.

    State is kept for everyone, since anyone can move up when a top entry drops or is removed.
    The stored ranking has ``reserve`` extra rows, so usually only it and the people in the batch
    need reranking. A full recompute happens only when the reserve is exhausted.
    """

    def __init__(self, folder: Folder, k: int = 100, reserve: int = 900):
        super().__init__(folder)
        self.k, self.reserve = k, reserve
        self.people = CurrentPeople(folder / "people")
        self.published = SnapshotTable(
            folder / "published",
            "rank bigint, person_id bigint, person_name string, department string, "
            f"{SCORE} decimal(10,4)",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.people.apply(batch, batch_id)
        ranking = self._updated(batch, batch_id)
        if ranking is None:
            ranking = self._ranked(self._listed())
        self.published.write(batch_id, ranking)

    def read(self) -> DataFrame:
        return self.published.read().filter(col("rank") <= self.k)

    def _updated(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Update the ranking incrementally, or return None if fewer than ``k`` ranks are known."""
        if self.published.is_first(batch_id):
            return None
        previous = self.published.read(before=batch_id).drop("rank")
        batch_keys = LookupTable(batch.select("person_id").distinct(), ["person_id"])
        unchanged = previous.join(batch_keys.table, "person_id", "left_anti")
        # Only people in the previous ranking or this batch can outrank the previous last entry.
        sort_key = struct(col(SCORE).isNull(), -col(SCORE), "person_id")
        meets_cutoff = sort_key <= overall(previous, F.max(sort_key))
        ranking = pin(
            self._ranked(
                unchanged.unionByName(self._listed(batch_keys)).filter(meets_cutoff)
            )
        )
        return ranking if ranking.count() >= self.k else None

    def _listed(self, key_filter: LookupTable | None = None) -> DataFrame:
        return self.people.read(key_filter).select(
            "person_id", person_name(), department(), score()
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        order = [desc_nulls_last(SCORE), "person_id"]
        return top_k(candidates, order, self.k + self.reserve, "rank")


class QualityMonitor(StreamJob):
    """Runs source data quality checks over sliding windows of arrival time.

    There is no watermark, so no row is dropped. The state is one small row per window.
    """

    output_mode = "update"
    state_partitions = 8
    _FAULTS = ("n_null_keys", "n_null_names", "n_null_scores", "n_bad_genders")

    def __init__(
        self, folder: Folder, duration: str = "24 hours", slide: str = "6 hours"
    ):
        super().__init__(folder)
        self.length, self.slide = duration, slide
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("n_rows", *self._FAULTS)
        )
        self.windows = SnapshotTable(
            folder / "windows",
            f"window_start timestamp_ntz, {counts_schema}, status string",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        gender = col("gender")
        violations = (
            ~has_keys(),
            col("name").isNull(),
            col("popularity").isNull(),
            gender.isNull() | ~gender.isin(*GENDER_LABELS),
        )
        counts = [
            count_if(cond).alias(name) for name, cond in zip(self._FAULTS, violations)
        ]
        status = when(greatest(*self._FAULTS) == 0, "pass").otherwise("fail")
        return (
            exclude_removed(source)
            .groupBy(window("loaded_at", self.length, self.slide))
            .agg(count("*").alias("n_rows"), *counts)
            .withColumns({"window_start": col("window.start"), "status": status})
            .drop("window")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the streaming state, so materialize it exactly once.
        updated = pin(batch)
        unchanged = self.windows.read(before=batch_id).join(
            updated, "window_start", "left_anti"
        )
        self.windows.write(batch_id, unchanged.unionByName(updated))

    def read(self) -> DataFrame:
        return self.windows.read()
