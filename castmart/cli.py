"""The command line: refresh a warehouse, check it, list it, query it or follow a feed."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from castmart.plans.build import LAYERS, build, get_current_build_id
from castmart.plans.catalog import build_data_dictionary
from castmart.plans.comparison import compare_marts
from castmart.plans.incremental import CurrentPeople, DepartmentTotals, PeopleHistory
from castmart.plans.marts import MARTS
from castmart.plans.people import DEFAULT_THRESHOLDS, Thresholds
from castmart.plans.refresh import STAGES, Freshness, check_warehouse, refresh
from castmart.quality.suite import Check
from castmart.queries.listing import all_queries
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import scratch_scope
from castmart.runtime.session import get_session
from castmart.sources.deliveries import Delivery
from castmart.sources.tables import CSV_LINES, PEOPLE_FEED
from castmart.sources.warehouse import MissingTableError, Warehouse
from castmart.streaming.alerts import TierChanges
from castmart.streaming.figures import DailyDepartmentStats, LiveTopList, QualityMonitor
from castmart.streaming.job import TableFollower
from castmart.streaming.loading import CsvIngest, ReadingStage

SUCCESS, CHECKS_FAILED, UNUSABLE_INPUT = 0, 1, 2

_STREAMS = {
    "csv-ingest": (CsvIngest, CSV_LINES),
    "stage-readings": (ReadingStage, PEOPLE_FEED),
    "daily-stats": (DailyDepartmentStats, PEOPLE_FEED),
    "top-list": (LiveTopList, PEOPLE_FEED),
    "tier-changes": (TierChanges, PEOPLE_FEED),
    "quality-monitor": (QualityMonitor, PEOPLE_FEED),
    "current-people": (partial(TableFollower, table=CurrentPeople), PEOPLE_FEED),
    "history": (partial(TableFollower, table=PeopleHistory), PEOPLE_FEED),
    "department-totals": (partial(TableFollower, table=DepartmentTotals), PEOPLE_FEED),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        with scratch_scope():
            return args.run(spark, args)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingTableError,
        ValueError,
    ) as problem:
        print(f"castmart: {problem}", file=sys.stderr)
        return UNUSABLE_INPUT


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _build_warehouse(spark, args)
    stages = args.stage or STAGES
    result = refresh(
        warehouse,
        _build_delivery(spark, args),
        args.exports,
        Thresholds(args.high, args.medium),
        stages,
        _build_extra_checks(args),
        args.single_file,
        _build_freshness(args),
    )
    if loaded := result.loaded:
        _show(loaded.profile, args)
        _show(loaded.gender_audit.orderBy("gender"), args)
        print(f"Rejected lines: {loaded.rejects.count()}")
    for mart in result.built:
        print(f"Built {mart}")
    if result.freshness:
        print(
            f"Freshness: {result.freshness}, the newest file arrived at {result.newest_arrival}"
        )
    for outcome in result.failed_checks:
        print(f"FAILED {outcome}")
    for mart, n_rows in result.exported_rows.items():
        print(f"Exported {mart}: {n_rows} rows")
    return CHECKS_FAILED if result.failed_checks else SUCCESS


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    thresholds = Thresholds(args.high, args.medium)
    for mart in build(
        _build_warehouse(spark, args), thresholds, args.mart or MARTS, force=True
    ):
        print(f"Built {mart}")
    return SUCCESS


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _build_warehouse(spark, args)
    if args.table in (None, *MARTS):
        get_current_build_id(warehouse)
    report = check_warehouse(warehouse, _build_extra_checks(args), args.table)
    _show(report.to_frame(spark), args)
    return CHECKS_FAILED if report.failed else SUCCESS


def _inventory(spark: SparkSession, args: argparse.Namespace) -> int:
    _show(_build_warehouse(spark, args).inventory(LAYERS), args)
    return SUCCESS


def _catalog(spark: SparkSession, args: argparse.Namespace) -> int:
    _show(build_data_dictionary(_build_warehouse(spark, args)), args)
    return SUCCESS


def _compare(spark: SparkSession, args: argparse.Namespace) -> int:
    candidate = Warehouse(spark, args.candidate, f"{args.prefix}candidate_")
    _show(compare_marts(_build_warehouse(spark, args), candidate), args)
    return SUCCESS


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    _build_warehouse(spark, args).register(LAYERS)
    _show(spark.sql(args.statement), args)
    return SUCCESS


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    result = all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result, args)
    return SUCCESS


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    job_type, table = _STREAMS[args.job]
    job = job_type(Folder(spark, args.folder))
    limits = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    source = table.read_stream(spark, args.data, **limits)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
    else:
        _show(job.catch_up(source).read(), args)
    for path in job.superseded() if args.list_superseded else []:
        print(f"Superseded: {path}")
    return SUCCESS


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _build_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery | None:
    if args.csv:
        return Delivery.from_files(spark, args.csv)
    if args.lines:
        log = SOURCE_FILES.read(spark, args.lines) if args.check_freshness else None
        return Delivery.from_lines(CSV_LINES.read(spark, args.lines), log)
    return None


def _build_freshness(args: argparse.Namespace) -> Freshness | None:
    if not args.check_freshness:
        return None
    as_of = args.as_of or datetime.now(UTC).replace(tzinfo=None)
    return Freshness(
        as_of, timedelta(days=args.warn_days), timedelta(days=args.error_days)
    )


def _build_extra_checks(args: argparse.Namespace) -> list[Check]:
    return (
        []
        if args.expect_rows is None
        else [Check.row_count("fct_people", args.expect_rows)]
    )


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    printing = argparse.ArgumentParser(add_help=False)
    printing.add_argument(
        "--show", type=int, default=100, help="how many rows to print"
    )
    located = argparse.ArgumentParser(add_help=False, parents=[printing])
    located.add_argument("--warehouse", required=True, help="the warehouse's folder")
    located.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    checked = argparse.ArgumentParser(add_help=False, parents=[located])
    checked.add_argument(
        "--expect-rows", type=int, help="also check the number of people"
    )

    tiered = argparse.ArgumentParser(add_help=False)
    for tier in ("high", "medium"):
        default = getattr(DEFAULT_THRESHOLDS, tier)
        tiered.add_argument(
            f"--{tier}", type=float, default=default, help="its lowest score"
        )

    parser = argparse.ArgumentParser(prog="castmart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=summary
        )
        added.set_defaults(run=run)
        return added

    refreshing = command(
        _refresh, "load, build, check, export and chart", checked, tiered
    )
    source = refreshing.add_mutually_exclusive_group()
    source.add_argument("--csv", help="a CSV file, or a folder of them")
    source.add_argument(
        "--lines", help="a data folder with the table of delivered lines"
    )
    refreshing.add_argument(
        "--check-freshness", action="store_true", help="stop a stale source"
    )
    refreshing.add_argument(
        "--as-of", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    refreshing.add_argument(
        "--warn-days", type=float, default=Freshness.warn_after.days
    )
    refreshing.add_argument(
        "--error-days", type=float, default=Freshness.error_after.days
    )
    refreshing.add_argument("--exports", help="the folder for the CSV exports")
    refreshing.add_argument(
        "--single-file", action="store_true", help="the fact table in one part"
    )
    refreshing.add_argument(
        "--stage", action="append", choices=STAGES, help="run only these"
    )

    rebuilding = command(
        _rebuild, "build again, even what is up to date", located, tiered
    )
    rebuilding.add_argument("--mart", action="append", choices=MARTS, help="only these")

    command(_check, "run the data checks", checked).add_argument(
        "--table", help="only this one"
    )
    command(_inventory, "list the tables and views", located)
    command(_catalog, "describe every column", located)
    comparing = command(_compare, "show what another build would change", located)
    comparing.add_argument(
        "--candidate", required=True, help="the other warehouse's folder"
    )
    command(_sql, "query the warehouse", located).add_argument("statement")

    querying = command(_query, "run a ready-made query", printing)
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument("--data", required=True, help="the folder of input tables")
    querying.add_argument("--out", help="write the result to this new Parquet folder")

    streaming = command(
        _stream, "process what has arrived since the last run", printing
    )
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument("--data", required=True, help="the folder of input tables")
    streaming.add_argument(
        "--folder", required=True, help="for the job's tables and checkpoint"
    )
    streaming.add_argument(
        "--max-files", type=int, help="at most this many files per batch"
    )
    streaming.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    streaming.add_argument(
        "--list-superseded", action="store_true", help="name unused folders"
    )
    return parser
