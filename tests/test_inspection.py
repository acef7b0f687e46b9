"""Tests for the warehouse catalog and build comparison against plain Python references."""

import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from castmart.operators.inspection import diff_columns, profile_columns
from castmart.plans.build import build, load
from castmart.plans.comparison import compare_marts
from castmart.plans.marts import MARTS
from castmart.queries import jobs
from castmart.queries.statements import inline_sql_dependencies
from castmart.runtime.scratch import pin
from castmart.sources.deliveries import Delivery
from castmart.sources.tables import PERSON_SCHEMA
from castmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    fetch_sql_rows,
    write_rows,
)

DATA_SETS = ["awkward_dir", "empty_dir"]
TABLE_KEYS = {
    "fct_people": ["person_name", "original_name", "gender_code", "department"],
    "mart_top_100": ["rank"],
    "dim_department_stats": ["department"],
    "dim_gender_stats": ["gender"],
    "mart_department_gender_matrix": ["department", "gender"],
    "mart_global_kpis": [],
}


def model(name, data_dir):
    source = "raw_people" if name == "popular_people" else name
    return run_sql(inline_sql_dependencies(f"SELECT * FROM {source}"), data_dir)


def is_number(value):
    return type(value) in (int, float)


@pytest.mark.parametrize("data", DATA_SETS)
def test_catalog_profiles_every_column(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    check_counts = Counter(
        fetch_sql_rows("SELECT table_name, column_name FROM quality_report", data_dir)
    )
    for table in (
        "popular_people",
        "stg_popular_people",
        "int_people_enriched",
        *MARTS,
    ):
        for column, values in model(table, data_dir).to_pydict().items():
            numbers = [float(value) for value in values if is_number(value)]
            lengths = [len(value) for value in values if isinstance(value, str)]
            counts = (
                check_counts[table, column],
                len(values),
                values.count(None),
                len({*values} - {None}),
            )
            bounds = [agg(numbers, default=None) for agg in (min, max)] + [
                max(lengths, default=None)
            ]
            expected.append((table, column, *counts, *bounds))
    actual = jobs.warehouse_catalog(spark, data_dir).collect()
    assert len(actual) == 96
    assert_same_rows([row[:2] + row[3:] for row in actual], expected)
    assert ("fct_people", "popularity_percentile", "decimal(5,4)") in [
        row[:3] for row in actual
    ]


@pytest.mark.parametrize("data", DATA_SETS)
def test_builds_are_compared_row_by_row(request, spark, data, tmp_path):
    def index_rows_by_key(mart, source_dir):
        rows_by_key, key_counts = {}, Counter()
        for row in sorted(
            model(mart, source_dir).to_pylist(), key=lambda row: row.get("person_sk", 0)
        ):
            key = tuple(row[name] for name in TABLE_KEYS[mart])
            key_counts[key] += 1
            rows_by_key[key, key_counts[key]] = row
        return rows_by_key

    data_dir = request.getfixturevalue(data)
    expected = []
    merged_rows = fetch_sql_rows("FROM raw_people UNION FROM partner_people", data_dir)
    write_rows(tmp_path / "raw_people.parquet", PERSON_SCHEMA, merged_rows)
    for mart in MARTS:
        old, new = index_rows_by_key(mart, data_dir), index_rows_by_key(
            mart, str(tmp_path)
        )
        matched_keys = old.keys() & new.keys()
        counts = (
            len(matched_keys),
            len(old) - len(matched_keys),
            len(new) - len(matched_keys),
        )
        for column in model(mart, data_dir).column_names:
            pairs = [(old[key][column], new[key][column]) for key in matched_keys]
            numeric_pairs = [
                map(Decimal, map(str, pair))
                for pair in pairs
                if all(map(is_number, pair))
            ]
            max_diff = max(
                (abs(after - before) for before, after in numeric_pairs), default=None
            )
            expected.append(
                (mart, column, *counts, sum(a != b for a, b in pairs), max_diff)
            )
    assert_same_rows(jobs.build_comparison(spark, data_dir), expected)


def test_profile_grouping_key_count_is_independent_of_column_count(spark):
    def get_max_key_count(n_columns):
        df = spark.range(9).selectExpr(
            *(f"id % {i + 2} AS c{i}" for i in range(n_columns))
        )
        groupings = re.findall(
            r"keys=\[(.*?)\]", get_physical_plan(profile_columns(df))
        )
        return max(keys.count("#") for keys in groupings)

    assert get_max_key_count(16) == get_max_key_count(2)


def test_columns_of_similar_types_are_profiled_independently(frame):
    schema = "small int, large long, fine decimal(5,4), coarse decimal(20,1), at string, ok boolean"
    rows = [
        (1, 2**60, Decimal("0.0001"), Decimal(1), "", True),
        (1, 2**60 + 1, Decimal("0.0002"), None, "\N{CLAPPER BOARD}", None),
        (None, 1, Decimal(1), None, None, None),
    ]
    expected = [
        ("small", "int", 3, 1, 1, 1.0, 1.0, None),
        ("large", "bigint", 3, 0, 3, 1.0, 2.0**60, None),
        ("fine", "decimal(5,4)", 3, 0, 3, 0.0001, 1.0, None),
        ("coarse", "decimal(20,1)", 3, 2, 1, 1.0, 1.0, None),
        ("at", "string", 3, 1, 2, None, None, 1),
        ("ok", "boolean", 3, 2, 1, None, None, None),
    ]
    assert_same_rows(profile_columns(frame(schema, rows)), expected)


def test_build_comparison_shuffles_fact_table_once_without_checkpointing(spark, frame):
    warehouses = Warehouse.in_scratch(spark), Warehouse.in_scratch(spark)
    for n_rows, warehouse in zip((11_000, 12_000), warehouses):
        people = [
            (f"Person {n // 2}", 1, "Acting", None, n / 100) for n in range(n_rows)
        ]
        load(warehouse, Delivery.from_records(frame(PERSON_SCHEMA, people)))
        build(warehouse)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    diff_df = compare_marts(*warehouses).filter("table_name = 'fct_people'")
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert get_physical_plan(diff_df).count("Exchange hashpartitioning") == 1
    assert {row[2:5] for row in diff_df.collect()} == {(11_000, 0, 1_000)}


def test_diff_matches_rows_in_order_for_skewed_and_regular_keys(frame, as_if_large):
    old = [(None, n) for n in range(300)] + [("a", 5), ("a", 1), ("a", 9), ("b", 1)]
    new = [(None, n + 2) for n in reversed(range(310))] + [("a", 1), ("a", 6), ("", 1)]
    dfs = (pin(frame("name string, place int", rows)) for rows in (old, new))
    diff_df = diff_columns(*dfs, ["name"], ["place"])
    assert "LeftAnti" in get_physical_plan(diff_df)
    assert_same_rows(
        diff_df, [("name", 302, 2, 11, 0, None), ("place", 302, 2, 11, 301, 2.0)]
    )
