"""Alerts for readings that change a person's tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from castmart.operators.frames import union_by_name
from castmart.operators.history import latest_per_group
from castmart.operators.skew import LookupTable
from castmart.operators.slices import (
    SLICE,
    RunningAggregate,
    split_hot_groups,
    with_running_aggregates,
)
from castmart.plans.feed import scored_readings
from castmart.plans.people import DEFAULT_THRESHOLDS, SCORE, Thresholds, score
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import pin
from castmart.runtime.threads import run_concurrently
from castmart.sources.batches import AppendTable
from castmart.sources.upserts import VersionedUpsertTable
from castmart.streaming.job import StreamJob
from castmart.streaming.loading import deduplicate_readings

_ARRIVAL_ORDER = ("loaded_at", "reading_id")
# Among the readings received so far, the latest in this order determines the tier.
_EVENT_ORDER = ("observed_at", *_ARRIVAL_ORDER)


class TierChanges(StreamJob):
    """Appends one alert per tier change. The source must deliver rows in arrival order.

    Alerts are never retracted, so a batch fails if a new reading precedes the person's current
    reading in arrival order. Duplicates of earlier readings may arrive at any time.

    The state between batches is one reading per person. Within a batch, the readings for a hot
    key are spread across tasks, which a per-key stateful function could not do.
    """

    def __init__(self, folder: Folder, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        super().__init__(folder)
        self.thresholds = thresholds
        reading_schema = (
            "reading_id bigint, person_id bigint, observed_at timestamp_ntz"
        )
        self.in_force = VersionedUpsertTable(
            folder / "in_force",
            f"{reading_schema}, loaded_at timestamp_ntz, {SCORE} decimal(10,4)",
            ["person_id"],
            _EVENT_ORDER,
        )
        self.alerts = AppendTable(
            folder / "alerts",
            f"{reading_schema}, from_tier string, to_tier string, {SCORE} decimal(10,4)",
        )
        self.seen = AppendTable(
            folder / "seen", "reading_id bigint", sorted_by="reading_id"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return scored_readings(source).select("person_id", *_EVENT_ORDER, "popularity")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self._remembered(batch, batch_id).withColumn("is_new", lit(False))
        readings = state.unionByName(
            batch.select("person_id", *_EVENT_ORDER, score(), lit(True).alias("is_new"))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.seen.write(batch_id, batch),
            lambda: self.alerts.write(batch_id, self._changes(readings)),
            lambda: self.in_force.write(
                batch_id, latest_per_group(readings, ["person_id"], _EVENT_ORDER)
            ),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _remembered(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Load the latest prior reading for each person in the batch and check arrival order."""
        if self.in_force.is_first(batch_id):
            return self.in_force.read(before=batch_id)
        batch_keys = LookupTable(batch.select("person_id").distinct(), ["person_id"])
        state = pin(self.in_force.read(before=batch_id, only=batch_keys))
        self._check_order(batch, state, batch_id)
        return state

    def _check_order(self, batch: DataFrame, state: DataFrame, batch_id: int) -> None:
        arrival = struct(*_ARRIVAL_ORDER)
        state_arrivals = LookupTable(
            state.select("person_id", arrival.alias("reached")), ["person_id"]
        )
        out_of_order = state_arrivals.attach(batch, "inner").filter(
            arrival < col("reached")
        )
        if violation := deduplicate_readings(
            out_of_order.select("reading_id"), self.seen, batch_id
        ).first():
            raise ValueError(
                f"Reading {violation.reading_id} was delivered out of arrival order"
            )

    def _changes(self, readings: DataFrame) -> DataFrame:
        order = ["is_new", *_ARRIVAL_ORDER]
        current = struct(*_EVENT_ORDER, SCORE)
        with_previous = union_by_name(
            with_running_aggregates(
                part,
                ["person_id"],
                order,
                {"previous": RunningAggregate(F.max, current)},
            ).drop(SLICE)
            for part in split_hot_groups(
                readings, ["person_id"], order, copies_matter=False
            )
        )
        tiers = {
            "from_tier": self.thresholds.tier(col("previous")[SCORE]),
            "to_tier": self.thresholds.tier(col(SCORE)),
        }
        # Exclude stale and duplicate readings, which do not supersede the previous reading.
        return (
            with_previous.filter(current > col("previous"))
            .withColumns(tiers)
            .filter(col("from_tier") != col("to_tier"))
        )
