"""Streaming jobs that load the raw and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from castmart.operators.frames import overall
from castmart.operators.skew import LookupTable
from castmart.plans import people
from castmart.plans.feed import has_keys, readings
from castmart.runtime.folders import Folder
from castmart.runtime.threads import run_concurrently
from castmart.sources.batches import AppendTable
from castmart.sources.deliveries import accepted_records, rejected_lines
from castmart.sources.tables import CSV_LINES, PEOPLE_FEED, PERSON_SCHEMA
from castmart.streaming.job import StreamJob


def deduplicate_readings(
    batch: DataFrame, target: AppendTable, batch_id: int
) -> DataFrame:
    """Deduplicate readings within the batch and against all earlier batches in ``target``.

    Checking the target table needs no streaming state that could outgrow the executors, and no
    watermark that could miss a late duplicate. Only stored ids in the batch's id range are read.
    Duplicates within the batch are combined map-side, before the shuffle.
    """
    if target.is_first(batch_id):
        return batch.distinct()
    reading_id = col("reading_id")
    batch_keys = LookupTable(batch.select(reading_id).distinct(), ["reading_id"])
    min_id, max_id = (
        overall(batch_keys.table, agg_fn(reading_id)) for agg_fn in (F.min, F.max)
    )
    existing = batch_keys.matching(
        target.read(before=batch_id).filter(reading_id.between(min_id, max_id))
    )
    return batch.distinct().join(existing, "reading_id", "left_anti")


class CsvIngest(StreamJob):
    """Appends valid CSV lines to the raw table and malformed lines to the rejects table."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.raw = AppendTable(
            folder / "raw", f"line_id bigint, file_id bigint, {PERSON_SCHEMA}"
        )
        self.rejects = AppendTable(
            folder / "rejects", f"{CSV_LINES.schema}, reason string"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.raw.write(
                batch_id, accepted_records(batch, ("line_id", "file_id"))
            ),
            lambda: self.rejects.write(batch_id, rejected_lines(batch)),
        )

    def read(self) -> DataFrame:
        """Compute control totals per file from the raw and rejects tables."""
        is_accepted = col("reason").isNull()
        has_null_department = is_accepted & col("known_for_department").isNull()
        return (
            self.raw.read()
            .unionByName(self.rejects.read(), allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                count_if(is_accepted).alias("n_accepted"),
                count("reason").alias("n_rejected"),
                count_if(has_null_department).alias("n_null_department"),
                F.sum("popularity").alias("popularity_sum"),
            )
        )


class ReadingStage(StreamJob):
    """Stages deduplicated, cleaned and typed readings. Rows with missing keys are quarantined."""

    def __init__(
        self, folder: Folder, thresholds: people.Thresholds = people.DEFAULT_THRESHOLDS
    ):
        super().__init__(folder)
        self.thresholds = thresholds
        self.staged = AppendTable(
            folder / "staged",
            "reading_id bigint, person_id bigint, observed_at timestamp_ntz, is_removed boolean, "
            "person_name string, gender string, department string, "
            "popularity_score decimal(10,4), popularity_tier string, has_translated_name boolean",
            sorted_by="reading_id",
        )
        self.set_aside = AppendTable(folder / "set_aside", PEOPLE_FEED.schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = deduplicate_readings(readings(batch), self.staged, batch_id).select(
            "reading_id",
            "person_id",
            "observed_at",
            "is_removed",
            people.person_name(),
            people.gender_label(),
            people.department(),
            people.score(),
            people.has_translated_name(),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.staged.write(
                batch_id, people.with_tier(cleaned, self.thresholds)
            ),
            lambda: self.set_aside.write(batch_id, batch.filter(~has_keys())),
        )

    def read(self) -> DataFrame:
        return self.staged.read()
