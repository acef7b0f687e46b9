"""Run a suite of data quality checks across tables and report the results."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when
from pyspark.sql.types import IntegralType

from castmart.operators.frames import create_report_df
from castmart.quality import checks
from castmart.runtime.threads import run_concurrently, map_concurrently


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table. ``violations`` returns the failing rows.

    Two optional fields make counting violations cheaper. ``tally`` is an aggregate expression;
    checks that define one share a single table scan. ``surely_passes`` is a fast pre-check
    that returns true only if there are no violations.
    """

    table: str
    name: str
    column: str
    violations: Callable[[DataFrame], DataFrame]
    tally: Column | None = None
    surely_passes: Callable[[DataFrame], bool] | None = None

    @classmethod
    def not_null(cls, table: str, column: str) -> Check:
        null_count = count_if(col(column).isNull())
        return cls(
            table,
            "not_null",
            column,
            lambda df: checks.not_null(df, column),
            null_count,
        )

    @classmethod
    def unique(cls, table: str, column: str) -> Check:
        def is_unique_integer_column(df: DataFrame) -> bool:
            is_integer = isinstance(df.schema[column].dataType, IntegralType)
            return is_integer and not checks.has_duplicate_integers(df, column)

        find_duplicates = partial(checks.unique, column=column)
        return cls(
            table,
            "unique",
            column,
            find_duplicates,
            surely_passes=is_unique_integer_column,
        )

    @classmethod
    def accepted_values(
        cls, table: str, column: str, allowed: Collection[object]
    ) -> Check:
        return cls(
            table,
            "accepted_values",
            column,
            lambda df: checks.accepted_values(df, {column: allowed}),
            count_distinct(checks.unaccepted_value(column, allowed)),
        )

    @classmethod
    def row_count(cls, table: str, expected: int) -> Check:
        failure_count = (count("*") != expected).cast("long")
        return cls(
            table,
            "row_count",
            "*",
            lambda df: checks.row_count_equals(df, expected),
            failure_count,
        )

    @classmethod
    def rank_within_size(cls, table: str, rank_column: str, size_column: str) -> Check:
        return cls(
            table,
            "rank_within_size",
            rank_column,
            lambda df: checks.rank_within_size(df, rank_column, size_column),
            count_if(col(rank_column) > col(size_column)),
        )

    @classmethod
    def ranks_contiguous(cls, table: str, rank_column: str) -> Check:
        return cls(
            table,
            "ranks_contiguous",
            rank_column,
            lambda df: checks.ranks_contiguous(df, rank_column),
            when(F.max(rank_column) != count("*"), 1).otherwise(0).cast("long"),
        )


class CheckResult(NamedTuple):
    """The violation count for a single check."""

    table: str
    check: str
    column: str
    n_failures: int

    @property
    def status(self) -> str:
        return "fail" if self.n_failures else "pass"

    def __str__(self) -> str:
        return f"{self.check} on {self.table}.{self.column}: {self.n_failures} failing"


@dataclass(frozen=True)
class QualityReport:
    """The results of all checks in a run."""

    outcomes: Sequence[CheckResult]

    @property
    def failed(self) -> list[CheckResult]:
        """The failed checks. An empty list means that all passed."""
        return [result for result in self.outcomes if result.n_failures]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(
            spark,
            [(*result, result.status) for result in self.outcomes],
            "table_name string, check_name string, column_name string, n_failures bigint, "
            "status string",
        )


def run_checks(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    suite: Iterable[Check],
    only: str | None = None,
) -> QualityReport:
    """Run checks concurrently, continuing past failed checks. ``only`` selects a single table."""
    checks_by_table: dict[str, list[Check]] = {}
    for check in suite:
        if only in (None, check.table):
            checks_by_table.setdefault(check.table, []).append(check)
    if not checks_by_table:
        raise ValueError(f"There are no checks for {only or 'any table'}")
    results_by_table = map_concurrently(
        spark,
        lambda name: _check_table(read_table(name), checks_by_table[name]),
        checks_by_table,
    )
    return QualityReport(
        [result for results in results_by_table.values() for result in results]
    )


def _check_table(df: DataFrame, table_checks: Sequence[Check]) -> list[CheckResult]:
    aggregate_checks = [check for check in table_checks if check.tally is not None]
    standalone_checks = [check for check in table_checks if check.tally is None]

    def run_aggregate_checks() -> Sequence[int]:
        return (
            df.agg(*(check.tally for check in aggregate_checks)).first()
            if aggregate_checks
            else ()
        )

    def count_violations(check: Check) -> int:
        if check.surely_passes and check.surely_passes(df):
            return 0
        return check.violations(df).count()

    aggregate_counts, *standalone_counts = run_concurrently(
        df.sparkSession,
        run_aggregate_checks,
        *(partial(count_violations, check) for check in standalone_checks),
    )
    return [
        CheckResult(check.table, check.name, check.column, n_failures)
        for check, n_failures in zip(
            [*aggregate_checks, *standalone_checks],
            [*aggregate_counts, *standalone_counts],
        )
    ]
