"""Load the raw table and build the downstream layers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from castmart.operators.aggregates import audit, profile
from castmart.operators.skew import can_broadcast
from castmart.plans import standings
from castmart.plans.marts import DETAIL_MARTS, MARTS, SUMMARY_MARTS, SummaryInputs
from castmart.plans.people import DEFAULT_THRESHOLDS, Thresholds, with_tier
from castmart.runtime.scratch import scratch_scope
from castmart.runtime.threads import run_concurrently, map_concurrently
from castmart.sources.deliveries import Delivery
from castmart.sources.tables import PERSON_FIELDS
from castmart.sources.warehouse import PREFIX, MissingTableError, Warehouse

LAYERS = ("raw", "main_staging", "main_intermediate", "main_marts")

RAW = "raw.popular_people"
STAGING = "main_staging.stg_popular_people"
INTERMEDIATE = "main_intermediate.int_people_enriched"
REJECTS = "audit.rejected_lines"
LOAD_PROFILE = "audit.load_profile"
GENDER_AUDIT = "audit.gender_audit"
ARRIVALS = "audit.arrivals"
# Rankings are materialised here so that queries on the two views avoid a global sort.
RANKING_LAYER = "internal"
# Metadata file with the data quality results for the current marts.
LAST_CHECK = "_last_check.json"

_VIEW_THRESHOLDS = "_view_thresholds"


class StaleMartsError(MissingTableError):
    """The marts were built from an earlier load than the one in the raw table."""


class LoadReport(NamedTuple):
    """The raw table's columns and row count, its audit by gender code, and the rejected lines."""

    profile: DataFrame
    gender_audit: DataFrame
    rejects: DataFrame


def qualified_name(model: str) -> str:
    """Return the ``layer.name`` of a published model."""
    for name in (RAW, STAGING, INTERMEDIATE):
        if name.endswith(f".{model}"):
            return name
    return f"main_marts.{model}"


def gender_audit(raw_df: DataFrame) -> DataFrame:
    """Compute row count, distinct names and mean popularity per gender code to detect bad loads."""
    return audit(raw_df, ["gender"], "name", "popularity").withColumnsRenamed(
        {"n_distinct": "n_unique_names", "mean": "avg_popularity"}
    )


def load(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Overwrite the raw table with a delivery's records and return it. Rejects are also stored.

    Published views reflect the new load immediately. The marts are not updated and remain stale
    until the next build.
    """
    load_id = uuid.uuid4().hex
    tables = {
        RAW: delivery.records,
        REJECTS: delivery.rejects,
        ARRIVALS: delivery.arrivals,
    }
    table_names = [name for name, df in tables.items() if df is not None]
    spark = warehouse.spark
    stored = map_concurrently(
        spark, lambda name: warehouse.store(name, tables[name], load_id), table_names
    )
    if view_thresholds := warehouse.root.read_note(_VIEW_THRESHOLDS):
        _build_rankings(warehouse, load_id)
        _publish_views(warehouse, Thresholds(*view_thresholds.split()))
    return stored[RAW]


def report_load(warehouse: Warehouse) -> LoadReport:
    """Profile the latest load and store the report in the audit layer alongside its rejects."""
    raw_df = warehouse.table(RAW)
    summaries = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(LOAD_PROFILE, profile(raw_df)),
        lambda: warehouse.store(GENDER_AUDIT, gender_audit(raw_df)),
    )
    return LoadReport(*summaries, warehouse.table(REJECTS))


def build(
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    only: Iterable[str] = MARTS,
    force: bool = False,
) -> list[str]:
    """Refresh the views and marts from the raw table and return the names of the marts written.

    Each table is tagged with the load ID and thresholds it was built from, and is skipped if
    both are unchanged. An interrupted build therefore resumes where it stopped, and new thresholds
    rebuild the intermediate view and the marts without recomputing the rankings. ``force``
    rebuilds unconditionally, which is required after a change to the models' code.
    """
    selected_marts = list(only)
    if unknown := set(selected_marts) - set(MARTS):
        raise ValueError(f"Unknown marts: {', '.join(sorted(unknown))}")
    load_id = warehouse.stamp(RAW)
    if load_id is None:
        raise MissingTableError(f"{RAW} has not been loaded in {warehouse.root.path}")
    build_id = f"{load_id} high={thresholds.high:f} medium={thresholds.medium:f}"

    def needs_rebuild(table: str, expected_stamp: str) -> bool:
        return force or warehouse.stamp(table) != expected_stamp

    ranking_tables = [standings.SLICES, *standings.LOOKUP_TABLES]
    if any(
        needs_rebuild(f"{RANKING_LAYER}.{name}", load_id) for name in ranking_tables
    ):
        _build_rankings(warehouse, load_id)
    _publish_views(warehouse, thresholds)
    pending_marts = [
        mart for mart in selected_marts if needs_rebuild(qualified_name(mart), build_id)
    ]
    if pending_marts:
        warehouse.root.write_note(LAST_CHECK, "")
    with scratch_scope():
        _write_marts(warehouse, pending_marts, thresholds, build_id)
    return pending_marts


def is_stale(warehouse: Warehouse, model: str) -> bool:
    """Return whether a model's load ID differs from the raw table's, even if the rows match."""
    load_id, _, _ = (warehouse.stamp(qualified_name(model)) or "").partition(" ")
    return load_id != warehouse.stamp(RAW)


def get_last_build_id(warehouse: Warehouse) -> str:
    """Return the build ID of the six marts. Raise if any is missing or their IDs differ."""
    build_ids = {mart: warehouse.stamp(qualified_name(mart)) for mart in MARTS}
    if missing := [mart for mart, build_id in build_ids.items() if build_id is None]:
        raise MissingTableError(
            f"{', '.join(missing)}: not built in {warehouse.root.path}"
        )
    if len(set(build_ids.values())) > 1:
        raise MissingTableError(
            f"The last build of {warehouse.root.path} did not finish"
        )
    return build_ids[MARTS[0]]


def get_current_build_id(warehouse: Warehouse) -> str:
    """Like :func:`get_last_build_id`, but also raise if the raw table has since been reloaded."""
    build_id = get_last_build_id(warehouse)
    if is_stale(warehouse, MARTS[0]):
        raise StaleMartsError(
            f"The marts of {warehouse.root.path} are stale; build them again"
        )
    return build_id


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all six marts. Raise if any is missing or they come from different builds."""
    get_last_build_id(warehouse)
    return {mart: warehouse.table(qualified_name(mart)) for mart in MARTS}


def _build_rankings(warehouse: Warehouse, load_id: str) -> None:
    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.store(f"{RANKING_LAYER}.{name}", df, load_id)

    with scratch_scope():
        standings.rank_people(warehouse.table(RAW).select(*PERSON_FIELDS), write_table)


def _publish_views(warehouse: Warehouse, thresholds: Thresholds) -> None:
    def is_broadcastable(table: str) -> bool:
        name = f"{RANKING_LAYER}.{table}"
        return can_broadcast(warehouse.table(name), warehouse.size_in_bytes(name))

    ranking_db = PREFIX + RANKING_LAYER
    broadcast_tables = list(filter(is_broadcastable, standings.LOOKUP_TABLES))
    views = {
        STAGING: standings.staging_sql(ranking_db, broadcast_tables),
        INTERMEDIATE: standings.enriched_sql(ranking_db, broadcast_tables, thresholds),
    }
    map_concurrently(
        warehouse.spark, lambda name: warehouse.publish_view(name, views[name]), views
    )
    warehouse.root.write_note(
        _VIEW_THRESHOLDS, f"{thresholds.high:f} {thresholds.medium:f}"
    )


def _write_marts(
    warehouse: Warehouse, marts: list[str], thresholds: Thresholds, build_id: str
) -> None:
    spark = warehouse.spark
    enriched_df = warehouse.table(INTERMEDIATE)

    def write_mart(mart: str, df: DataFrame) -> None:
        warehouse.store(qualified_name(mart), df, build_id)

    def write_detail_marts() -> None:
        map_concurrently(
            spark,
            lambda mart: write_mart(mart, DETAIL_MARTS[mart](enriched_df)),
            DETAIL_MARTS.keys() & marts,
        )

    def write_summary_marts() -> None:
        if summary_marts := SUMMARY_MARTS.keys() & marts:
            tiered_df = with_tier(
                warehouse.table(f"{RANKING_LAYER}.{standings.SLICES}"), thresholds
            )
            inputs = SummaryInputs.of_everyone(enriched_df, tiered_df)
            map_concurrently(
                spark,
                lambda mart: write_mart(mart, SUMMARY_MARTS[mart](inputs)),
                summary_marts,
            )

    run_concurrently(spark, write_summary_marts, write_detail_marts)
