"""Merge-on-read tables that support batch upserts without a full rewrite each time.

Each batch stores only its changes, which readers merge into the latest snapshot. Changes are
compacted into a new snapshot once their relative size or batch count reaches a threshold.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from castmart.operators.history import latest_per_group
from castmart.operators.skew import LookupTable
from castmart.runtime.folders import Folder
from castmart.sources.batches import BatchTable, SnapshotTable

_MAX_CHANGED_SHARE = 0.25
_MAX_CHANGE_BATCHES = 100


class _UpsertTable(ABC):
    def __init__(
        self, folder: Folder, schema: str, change_schema: str, key: Sequence[str]
    ):
        self.key = list(key)
        self.snapshots = SnapshotTable(folder / "snapshots", schema)
        self.changes = BatchTable(folder / "changes", change_schema)

    def includes(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.snapshots.includes(batch_id) or self.changes.includes(batch_id)

    def is_first(self, batch_id: int) -> bool:
        """Return whether no batch was committed before this one."""
        return self.snapshots.is_first(batch_id)

    def read(
        self, before: int | None = None, only: LookupTable | None = None
    ) -> DataFrame:
        """Read the latest state or the state ``before`` a batch. ``only`` filters it by key."""
        snapshot_ids, change_ids = self._parts(before)
        filter_keys = only.matching if only else lambda df: df
        snapshot = filter_keys(self.snapshots.read_batches(snapshot_ids))
        if not change_ids:
            return snapshot
        return self._overlaid(
            snapshot, filter_keys(self.changes.read_batches(change_ids))
        )

    @abstractmethod
    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the snapshot with the changes applied."""

    def _store(self, batch_id: int, updates: DataFrame) -> None:
        if self.includes(batch_id):
            return
        snapshot_ids, change_ids = self._parts(batch_id)
        max_change_bytes = _MAX_CHANGED_SHARE * self.snapshots.size_in_bytes(
            snapshot_ids
        )
        is_under_size_limit = self.changes.size_in_bytes(change_ids) < max_change_bytes
        if not snapshot_ids:
            self.snapshots.write(batch_id, updates)
        elif is_under_size_limit and len(change_ids) < _MAX_CHANGE_BATCHES:
            self.changes.write(batch_id, updates)
        else:
            changes = self.changes.read_batches(change_ids).unionByName(
                updates.to(self.changes.schema)
            )
            snapshot = self.snapshots.read_batches(snapshot_ids)
            self.snapshots.write(batch_id, self._overlaid(snapshot, changes))
            self.changes.expire(before=snapshot_ids[0])

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the changes after it."""
        latest = self.snapshots.batch_ids(before)[-1:]
        return latest, [
            batch_id
            for batch_id in self.changes.batch_ids(before)
            if latest and batch_id > latest[0]
        ]


class VersionedUpsertTable(_UpsertTable):
    """Keeps the row with the highest ``version`` per key, regardless of batch order."""

    def __init__(
        self, folder: Folder, schema: str, key: Sequence[str], version: Sequence[str]
    ):
        super().__init__(folder, schema, schema, key)
        self.version = version

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch with one row per key. Replaying a batch is a no-op."""
        self._store(batch_id, rows)

    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return latest_per_group(snapshot.unionByName(changes), self.key, self.version)


class KeyedUpsertTable(_UpsertTable):
    """Applies upserts and deletes by key, last write wins. Unchanged rows are only scanned."""

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]):
        super().__init__(
            folder, schema, f"{schema}, batch_id bigint, is_live boolean", key
        )

    def write(
        self, batch_id: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Drop the ``deleted`` keys, then upsert one row per key. Replaying a batch is a no-op."""
        changes = rows.withColumn("is_live", lit(True))
        if deleted is not None and not self.is_first(batch_id):
            tombstones = deleted.select(*self.key, lit(False).alias("is_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._store(batch_id, changes.withColumn("batch_id", lit(batch_id)))

    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = latest_per_group(changes, self.key, ["batch_id", "is_live"]).filter(
            "is_live"
        )
        unchanged = snapshot.join(changes, self.key, "left_anti")
        return upserts.select(*snapshot.columns).unionByName(unchanged)
