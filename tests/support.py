"""Helpers for comparing results and for writing small input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castmart.operators import ranking, skew, slices
from castmart.queries.statements import inline_sql_dependencies
from castmart.sources import csv_lines, tables

INPUT_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.InputTable)
]


@contextmanager
def large_data_paths() -> Iterator[None]:
    """Make small inputs take the routes of large ones: many slices, hot keys and no broadcast."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "FULL_SORT_ROWS", 0)
        patch.setattr(slices, "MIN_SLICE_ROWS", 1)
        patch.setattr(csv_lines, "SLICE_LINES", 4)
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(skew, "HOT_KEY_ROWS", 50)
        patch.setattr(skew, "PROBE_FRACTION", 0.5)
        yield


def round_half_up(value: Fraction | Decimal | float, digits: int) -> Decimal:
    """Round as the library should. A float counts as its shortest decimal form."""
    if isinstance(value, Fraction):
        value = Decimal(value.numerator) / value.denominator
    return Decimal(str(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_files_recursively(path: Path | str) -> dict[Path, bytes]:
    """The content of every file below a folder, to tell whether anything was touched."""
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


def write_rows(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(fields)), path)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables of a data folder."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """The rows of DuckDB SQL that may select from the library's named statements."""
    return _to_tuples(run_sql(inline_sql_dependencies(sql), data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """The frame has the same columns, types and rows as the statement's result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.select(actual.column_names))
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Both hold the same rows in any order. Doubles may differ in their last digits."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for one, other in zip(left, right):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def _get_column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return dict(zip(table.column_names, table.schema.types))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def key(row: tuple) -> list:
        rounded = (
            round(value, 7) if isinstance(value, float) else value for value in row
        )
        return [(value is None, 0 if value is None else value) for value in rounded]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    plain = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(plain, key=key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other
