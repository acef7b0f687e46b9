"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch has its own subfolder and is committed only once Spark writes its ``_SUCCESS`` marker.
A partially written batch is invisible to readers and can be retried, while a committed batch is
never written twice. A single writer is assumed.

A table instance deletes only the subfolders it wrote. Subfolders from earlier runs are no longer
read once superseded, and are left for an external retention process to clean up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from castmart.operators.frames import create_empty_df
from castmart.runtime.folders import Folder, ManagedFolder

# Number of same-level segments that an append table compacts into one.
MERGED_PARTS = 16

_SUCCESS = "_SUCCESS"
# Metadata file listing the highest superseded batch ID and the active compacted segments.
_HORIZON = "_horizon"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Segment(NamedTuple):
    """A subfolder containing batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int = 0

    @classmethod
    def named(cls, name: str) -> _Segment:
        first, *rest = map(int, name.split("-")[1:])
        return cls(first, *rest or [first])

    @property
    def name(self) -> str:
        suffix = f"-{self.last:08d}-{self.level}" if self.level else ""
        return f"batch-{self.first:08d}{suffix}"


def _glob_batches_after(batch_id: int) -> str:
    """Build a glob for uncompacted batches after ``batch_id``, to avoid checking earlier ones."""
    digits = f"{batch_id:08d}"
    patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (len(digits) - i - 1)}"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return f"batch-{{{','.join(patterns)}}}"


class BatchTable:
    """A table whose batches can be read individually."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._written: dict[_Segment, ManagedFolder] = {}

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those below ``before``.

        A compacted segment is represented by its last batch ID.
        """
        return [segment.last for segment in self._parts(before)]

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not 0 <= batch_id < 10**8:
            raise ValueError(f"A batch id has at most eight digits, unlike {batch_id}")
        self._store(_Segment(batch_id, batch_id), df)
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._read([_Segment(batch_id, batch_id) for batch_id in batch_ids])

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        return sum(
            (self.folder / _Segment(n, n).name).size_in_bytes() for n in batch_ids
        )

    def includes(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(committed_id >= batch_id for committed_id in self.batch_ids())

    def is_first(self, batch_id: int) -> bool:
        """Return whether no committed batch precedes this one."""
        return not self._parts(before=batch_id)

    def expire(self, before: int) -> None:
        """Delete this instance's batches below ``before``; supersede others as they accumulate."""
        self._remove([segment for segment in self._written if segment.last < before])
        if len(self._parts(before)) >= MERGED_PARTS:
            self._supersede(before - 1)

    def superseded(self) -> list[str]:
        """Return the paths of committed segments that are no longer listed or read."""
        stale = set(self.folder.children_holding(_SUCCESS)) - {
            segment.name for segment in self._parts()
        }
        return [(self.folder / name).path for name in sorted(stale)]

    def _supersede(self, max_batch_id: int, compacted: Sequence[_Segment] = ()) -> None:
        self.folder.commit_note(
            _HORIZON,
            " ".join([str(max_batch_id), *(segment.name for segment in compacted)]),
        )

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """Return the active segments in order: compacted segments first, then later batches."""
        metadata = (self.folder.read_note(_HORIZON) or "").split()
        pattern = (
            _glob_batches_after(int(metadata[0])) if metadata else "batch-????????"
        )
        segments = sorted(
            map(
                _Segment.named,
                metadata[1:] + self.folder.children_holding(_SUCCESS, pattern),
            )
        )
        return [
            segment for segment in segments if before is None or segment.last < before
        ]

    def _store(self, segment: _Segment, df: DataFrame) -> None:
        target = self.folder / segment.name
        if not target.exists():
            self._written[segment] = ManagedFolder.claim(target)
        if not (target / _SUCCESS).exists():
            df.to(self.schema).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                target.path, "overwrite"
            )

    def _read(self, parts: Sequence[_Segment]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return create_empty_df(spark, self.schema)
        paths = [(self.folder / segment.name).path for segment in parts]
        return spark.read.schema(self.schema).parquet(*paths)

    def _remove(self, parts: Iterable[_Segment]) -> None:
        for segment in parts:
            self._written.pop(segment).remove()


class AppendTable(BatchTable):
    """A table to which each batch appends rows.

    Earlier batches undergo tiered compaction, so the number of segments to read and the write
    amplification grow only logarithmically with the number of batches. Compacted segments are
    sorted by the ``sorted_by`` column, which lets a filter on it skip most of their files.
    """

    def __init__(self, folder: Folder, schema: str, sorted_by: str | None = None):
        super().__init__(folder, schema)
        self.sorted_by = sorted_by

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those below ``before`` (the latest or next batch ID)."""
        return self._read(self._parts(before))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed. Return its rows, or none if compacted."""
        segments = self._parts()
        if any(segment.level and batch_id <= segment.last for segment in segments):
            return self._read([])
        # Deleting the previous batch's compaction inputs is deferred to here so readers can finish.
        self._remove(
            {segment for segment in self._written if segment.last < batch_id}
            - set(segments)
        )
        self._merge([segment for segment in segments if segment.last < batch_id])
        return super().write(batch_id, df)

    def _merge(self, parts: list[_Segment]) -> None:
        while (
            len(parts) >= MERGED_PARTS and parts[-MERGED_PARTS].level == parts[-1].level
        ):
            tier = parts[-MERGED_PARTS:]
            compacted = _Segment(tier[0].first, tier[-1].last, tier[0].level + 1)
            df = self._read(tier)
            self._store(compacted, df.sort(self.sorted_by) if self.sorted_by else df)
            parts[-MERGED_PARTS:] = [compacted]
            self._supersede(compacted.last, parts)


class SnapshotTable(BatchTable):
    """A table that each batch fully replaces, without disrupting readers of the previous version.

    An instance retains the latest two versions it wrote and never deletes those written by others.
    """

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below ``before``; empty if there is none."""
        return self._read(self._parts(before)[-1:])

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the next version and return the latest. Replaying a batch is a no-op."""
        versions = self.batch_ids()
        if versions and versions[-1] >= batch_id:
            return self.read_batches(versions[-1:])
        stored_df = super().write(batch_id, df)
        if versions:
            self.expire(before=versions[-1])
        return stored_df
