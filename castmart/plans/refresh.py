"""The end-to-end pipeline: load a delivery, build and validate marts, export marts and charts."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from castmart.plans.build import (
    ARRIVALS,
    LAST_CHECK,
    RAW,
    LoadReport,
    build,
    get_current_build_id,
    load,
    qualified_name,
    report_load,
    read_marts,
)
from castmart.plans.charts import chart_series
from castmart.plans.exports import stage_marts
from castmart.plans.people import DEFAULT_THRESHOLDS, Thresholds
from castmart.quality import checks
from castmart.quality.people import standard_suite
from castmart.quality.suite import Check, CheckResult, QualityReport, run_checks
from castmart.runtime.folders import Folder
from castmart.runtime.threads import run_concurrently
from castmart.sources.deliveries import Delivery
from castmart.sources.releases import Release
from castmart.sources.warehouse import Warehouse

STAGES = ("load", "build", "check", "export", "charts")
CHARTS_EXPORT = "chart_datasets.csv"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Freshness:
    """Age limits for the latest loaded file, measured at ``as_of`` (a naive UTC datetime)."""

    as_of: datetime
    warn_after: timedelta = timedelta(days=7)
    error_after: timedelta = timedelta(days=30)


@dataclass
class RefreshResult:
    """The result of a refresh. A field stays empty if its stage did not run."""

    loaded: LoadReport | None = None
    built: list[str] = field(default_factory=list)
    failed_checks: list[CheckResult] = field(default_factory=list)
    newest_arrival: datetime | None = None
    freshness: str | None = None
    exported_rows: dict[str, int] = field(default_factory=dict)


def check_warehouse(
    warehouse: Warehouse,
    extra_checks: Iterable[Check] = (),
    table_name: str | None = None,
) -> QualityReport:
    """Run the standard checks and ``extra_checks`` on all tables, or only on ``table_name``."""
    suite = [*standard_suite(), *extra_checks]
    return run_checks(
        warehouse.spark,
        lambda name: warehouse.table(qualified_name(name)),
        suite,
        table_name,
    )


def check_freshness(
    warehouse: Warehouse, limits: Freshness
) -> tuple[datetime | None, str]:
    """Return the last load's latest file arrival time and a ``pass``/``warn``/``error`` status."""
    if warehouse.stamp(ARRIVALS) != warehouse.stamp(RAW):
        return None, "error"
    return tuple(
        checks.freshness(warehouse.table(ARRIVALS), "loaded_at", **vars(limits)).first()
    )


def refresh(
    warehouse: Warehouse,
    delivery: Delivery | None = None,
    export_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    stages: Collection[str] = STAGES,
    extra_checks: Collection[Check] = (),
    single_file: bool = False,
    freshness: Freshness | None = None,
) -> RefreshResult:
    """Run the selected stages (all by default) in pipeline order.

    ``export_dir`` is only modified if the marts were built from the last load and passed their
    checks, so dashboards keep the last good data. Check results are stored with the build and
    reused until the check stage runs again. A build with no stored results is checked before
    export. If ``freshness`` is set, a stale source also fails the checks.

    Each stage overwrites its own output, so reruns are idempotent.
    """
    should_publish = not {"export", "charts"}.isdisjoint(stages)
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
    if "load" in stages and delivery is None:
        raise ValueError("The load stage needs a delivery")
    if should_publish and export_dir is None:
        raise ValueError("The export and charts stages need an export folder")

    result = RefreshResult()
    if "load" in stages:
        load(warehouse, delivery)
    result.loaded, result.built = run_concurrently(
        warehouse.spark,
        lambda: report_load(warehouse) if "load" in stages else None,
        lambda: build(warehouse, thresholds) if "build" in stages else [],
    )
    if "check" in stages or should_publish:
        build_id = get_current_build_id(warehouse)
        stored_failures = (
            None if "check" in stages else _read_failed_checks(warehouse, build_id)
        )
        if stored_failures:
            result.failed_checks = stored_failures
        elif stored_failures is None or extra_checks or freshness:
            _check_build(warehouse, build_id, extra_checks, freshness, result)

    if result.failed_checks:
        log.warning(
            "Stopped by failed checks: %s", "; ".join(map(str, result.failed_checks))
        )
    elif should_publish:
        result.exported_rows = _publish(warehouse, export_dir, stages, single_file)
    return result


def _read_failed_checks(
    warehouse: Warehouse, build_id: str
) -> list[CheckResult] | None:
    """Return the stored check failures for a build, or None if it has not been checked."""
    failures = json.loads(warehouse.root.read_note(LAST_CHECK) or "{}").get(build_id)
    return None if failures is None else [CheckResult(*failure) for failure in failures]


def _check_build(
    warehouse: Warehouse,
    build_id: str,
    extra_checks: Iterable[Check],
    freshness: Freshness | None,
    result: RefreshResult,
) -> None:
    result.failed_checks = check_warehouse(warehouse, extra_checks).failed
    if freshness:
        result.newest_arrival, result.freshness = check_freshness(warehouse, freshness)
        if result.freshness == "error":
            result.failed_checks.append(
                CheckResult("popular_people", "freshness", "loaded_at", 1)
            )
        elif result.freshness == "warn":
            log.warning("The newest loaded file arrived at %s", result.newest_arrival)
    warehouse.root.commit_note(LAST_CHECK, json.dumps({build_id: result.failed_checks}))


def _publish(
    warehouse: Warehouse, export_dir: str, stages: Collection[str], single_file: bool
) -> dict[str, int]:
    """Publish the marts and chart data as a single release."""
    marts = read_marts(warehouse)
    release = Release(Folder(warehouse.spark, export_dir))

    def stage_charts() -> None:
        if "charts" in stages:
            release.add_file(CHARTS_EXPORT, chart_series(marts), ["chart", "position"])

    row_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_marts(marts if "export" in stages else {}, release, single_file),
        stage_charts,
    )
    release.publish()
    return row_counts
