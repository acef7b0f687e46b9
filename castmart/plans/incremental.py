"""Incremental tables, updated by merging one feed batch at a time.

Batch IDs must increase. Batch ``n`` reads only the state written by earlier batches and writes
only under its own ID. Batches are therefore idempotent: an interrupted job can reapply its batch,
and a new instance on the same folder resumes from the stored state.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from castmart.operators.frames import overall
from castmart.operators.history import latest_per_group, versions
from castmart.operators.skew import LookupTable
from castmart.plans.feed import (
    READING_ORDER,
    has_keys,
    get_latest_readings,
    exclude_removed,
    readings,
)
from castmart.plans.people import (
    DEFAULT_THRESHOLDS,
    SCORE,
    department,
    gender_label,
    score,
)
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin, scratch_scope
from castmart.runtime.threads import run_concurrently
from castmart.sources.batches import AppendTable, SnapshotTable
from castmart.sources.tables import PEOPLE_FEED, PERSON_FIELDS, PERSON_SCHEMA
from castmart.sources.upserts import KeyedUpsertTable, VersionedUpsertTable

_READING_KEY_SCHEMA = (
    "person_id bigint, reading_id bigint, observed_at timestamp_ntz, is_removed boolean"
)
_PERSON_KEY = ["person_id"]


class IncrementalTable(Protocol):
    """Common interface for the incremental tables in this module."""

    def __init__(self, folder: Folder): ...

    def apply(self, batch_df: DataFrame, batch_id: int, /) -> None: ...

    def read(self) -> DataFrame: ...


class CurrentPeople:
    """Current-state table with the latest reading for each person.

    Tombstones are retained so that an older, late-arriving reading cannot restore a deleted person.
    """

    def __init__(self, folder: Folder):
        self.states = _state_table(folder, PERSON_SCHEMA)
        self.set_aside = AppendTable(folder / "set_aside", PEOPLE_FEED.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply upserts and deletes. Rows missing a person ID or event time are quarantined."""
        latest_df = get_latest_readings(
            readings(batch_df), "is_removed", *PERSON_FIELDS
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.states.write(batch_id, latest_df),
            lambda: self.set_aside.write(batch_id, batch_df.filter(~has_keys())),
        )

    def read(self, only: LookupTable | None = None) -> DataFrame:
        """Return one row per active person, optionally restricted to the IDs in ``only``."""
        return exclude_removed(self.states.read(only=only)).drop("is_removed")


class PeopleHistory:
    """SCD Type 2 history of the five person fields, with each version's validity period.

    Readings are also stored, because late-arriving data can turn a later no-op into a change.
    """

    def __init__(self, folder: Folder):
        self.readings = AppendTable(
            folder / "readings",
            f"{_READING_KEY_SCHEMA}, {PERSON_SCHEMA}",
            sorted_by="observed_at",
        )
        self.versions = KeyedUpsertTable(
            folder / "versions",
            "person_id bigint, version_no bigint, valid_from timestamp_ntz, "
            f"valid_to timestamp_ntz, {PERSON_SCHEMA}",
            ["person_id", "version_no"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rebuild each person's history from their earliest reading in the batch onwards."""
        if self.versions.includes(batch_id):
            return
        incoming_df = self.readings.write(
            batch_id, _keep_latest_corrections(readings(batch_df).drop("loaded_at"))
        )
        with scratch_scope():
            if self.versions.is_first(batch_id):
                self.versions.write(batch_id, _build_versions(incoming_df))
            else:
                self._repair(incoming_df, batch_id)

    def read(self) -> DataFrame:
        """Return all versions, flagging those with a null ``valid_to`` as ``is_current``."""
        is_current = col("valid_to").isNull().alias("is_current")
        return self.versions.read().select(
            "person_id",
            "version_no",
            "valid_from",
            "valid_to",
            is_current,
            *PERSON_FIELDS,
        )

    def _repair(self, incoming_df: DataFrame, batch_id: int) -> None:
        replay_lookup = LookupTable(
            incoming_df.groupBy(_PERSON_KEY).agg(F.min("observed_at").alias("since")),
            _PERSON_KEY,
        )
        replay_from = col("since")
        valid_from = col("valid_from")
        valid_to = col("valid_to")
        # Filter to the affected people at the scan, so only their versions are shuffled.
        history_df = replay_lookup.attach(
            self.versions.read(only=replay_lookup), "inner"
        )
        invalidated_df = pin(
            history_df.filter(valid_to.isNull() | (valid_to >= replay_from))
        )
        closed_by_person = history_df.filter(valid_to < replay_from).groupBy(
            _PERSON_KEY
        )

        # Seed the replay with the version in effect at its start, in place of all earlier readings.
        seed_df = invalidated_df.filter(valid_from < replay_from).select(
            "person_id",
            valid_from.alias("observed_at"),
            lit(False).alias("is_removed"),
            *PERSON_FIELDS,
        )
        observed_at = col("observed_at")
        # Nothing before the earliest replay start can change, so the scan can skip most readings.
        recent_df = self.readings.read().filter(
            observed_at >= overall(replay_lookup.table, F.min(replay_from))
        )
        replay_df = (
            replay_lookup.attach(recent_df, "inner")
            .filter(observed_at >= replay_from)
            .drop("since")
        )
        corrected_df = _keep_latest_corrections(
            replay_df.unionByName(seed_df, allowMissingColumns=True)
        )
        rebuilt_df, offset_lookup = run_concurrently(
            incoming_df.sparkSession,
            lambda: _build_versions(pin(corrected_df)),
            lambda: LookupTable(
                closed_by_person.agg(F.max("version_no").alias("n_closed")), _PERSON_KEY
            ),
        )
        renumbered_df = offset_lookup.attach(rebuilt_df).withColumn(
            "version_no", col("version_no") + zeroifnull("n_closed")
        )
        self.versions.write(batch_id, renumbered_df, deleted=invalidated_df)


class DepartmentTotals:
    """Headcounts, score sum and maximum score per department, as of the latest batch.

    Each batch applies deltas only for the people whose state changed. A maximum cannot be
    retracted that way, so counts are stored per score and the totals are derived from them.
    """

    def __init__(self, folder: Folder):
        group_schema = f"department string, gender string, {SCORE} decimal(10,4)"
        self.states = _state_table(folder, group_schema)
        self.counts = SnapshotTable(folder / "counts", f"{group_schema}, n bigint")
        self.totals = AppendTable(
            folder / "totals",
            "load_no int, department string, n_people bigint, n_female bigint, "
            "n_high_tier bigint, sum_score decimal(38,4), max_score decimal(10,4)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals with one batch. Duplicate and outdated readings are ignored."""
        if self.states.includes(batch_id) and self.totals.includes(batch_id):
            return
        latest_df = get_latest_readings(
            readings(batch_df), "is_removed", department(), gender_label(), score()
        )
        with scratch_scope():
            changes_df = pin(_state_changes(self.states, latest_df, batch_id))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.states.write(
                    batch_id, changes_df.select("person_id", "new.*")
                ),
                lambda: self._update_totals(changes_df, batch_id),
            )

    def read(self) -> DataFrame:
        """Return the totals as of each applied batch."""
        return self.totals.read()

    def _update_totals(self, changes_df: DataFrame, batch_id: int) -> None:
        n, score_col = col("n"), col(SCORE)
        retraction = col("old").withField("n", lit(-1))
        addition = col("new").withField("n", lit(1))
        previous_df = self.counts.read(before=batch_id)
        deltas_df = exclude_removed(
            changes_df.select(inline(array(retraction, addition)))
        ).select(*previous_df.columns)
        grouped = previous_df.unionByName(deltas_df).groupBy(
            "department", "gender", SCORE
        )
        counts_df = self.counts.write(
            batch_id, grouped.agg(F.sum(n).alias("n")).filter(n != 0)
        )
        totals_df = counts_df.groupBy("department").agg(
            lit(batch_id).alias("load_no"),
            F.sum(n).alias("n_people"),
            F.sum(when(col("gender") == "female", n).otherwise(0)).alias("n_female"),
            F.sum(when(score_col >= DEFAULT_THRESHOLDS.high, n).otherwise(0)).alias(
                "n_high_tier"
            ),
            F.sum(score_col * n).alias("sum_score"),
            F.max(score_col).alias("max_score"),
        )
        self.totals.write(batch_id, totals_df)


def _state_table(folder: Folder, value_schema: str) -> VersionedUpsertTable:
    return VersionedUpsertTable(
        folder / "states",
        f"{_READING_KEY_SCHEMA}, {value_schema}",
        _PERSON_KEY,
        READING_ORDER,
    )


def _state_changes(
    state_table: VersionedUpsertTable, latest_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the ``old`` and ``new`` state of each person who is new or has a newer reading.

    Only the stored states of people in the batch are read, so the rest are never shuffled.
    """
    value_cols = [
        name for name in latest_df.columns if name not in (*_PERSON_KEY, *READING_ORDER)
    ]
    state = struct(*READING_ORDER, *value_cols)
    if state_table.is_first(batch_id):
        stored_df = state_table.read(before=batch_id)
    else:
        batch_lookup = LookupTable(latest_df, _PERSON_KEY)
        latest_df, stored_df = batch_lookup.table, state_table.read(
            before=batch_id, only=batch_lookup
        )
    return (
        latest_df.select("person_id", state.alias("new"))
        .join(stored_df.select("person_id", state.alias("old")), "person_id", "left")
        .filter("old IS NULL OR new > old")
    )


def _keep_latest_corrections(df: DataFrame) -> DataFrame:
    """Deduplicate readings by person and event time, keeping the highest ``reading_id``."""
    return latest_per_group(df, ["person_id", "observed_at"], ["reading_id"])


def _build_versions(corrected_df: DataFrame) -> DataFrame:
    return versions(
        corrected_df, "person_id", "observed_at", "is_removed", PERSON_FIELDS
    )
