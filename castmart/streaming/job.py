"""Shared streaming job infrastructure: storage, checkpointing and exactly-once micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from castmart.plans.incremental import IncrementalTable
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import scratch_scope
from castmart.sources.batches import BatchTable

_CHECKPOINT = "checkpoint"


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one shared folder.

    On restart, Spark replays the last uncommitted micro-batch with the same id. Table writes
    are idempotent per batch id, so restarting a job on the same folder neither loses nor
    duplicates rows.
    """

    output_mode = "append"
    # Set this if the job's Spark-managed state is tiny: Spark keeps one state store per partition.
    state_partitions: int | None = None

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, source: DataFrame, **trigger: object) -> StreamingQuery:
        """Start in the background with Spark ``trigger`` options, such as ``processingTime``."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / _CHECKPOINT).path)
            .foreachBatch(self._apply_and_tidy)
        )
        with _override_shuffle_partitions(source.sparkSession, self.state_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> Self:
        """Process everything that has arrived since the last run, then stop."""
        self.start(source, availableNow=True).awaitTermination()
        return self

    def superseded(self) -> list[str]:
        """List obsolete folders from earlier runs that are safe to delete."""
        return _find_superseded_paths(self.folder)

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, batch_id)


class TableFollower(StreamJob):
    """Updates an incremental table from a stream instead of scheduled loads."""

    def __init__(self, folder: Folder, table: type[IncrementalTable]):
        super().__init__(folder)
        self.table = table(folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.apply(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _find_superseded_paths(folder: Folder) -> list[str]:
    names = folder.children("*")
    if any(name.startswith("batch-") for name in names):
        return BatchTable(folder, "id bigint").superseded()
    subfolders = [folder / name for name in names if name != _CHECKPOINT]
    return [
        path for subfolder in subfolders for path in _find_superseded_paths(subfolder)
    ]


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count while a query starts and copies the config."""
    if count is None:
        yield
        return
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
