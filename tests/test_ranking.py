import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from castmart.operators import ranking
from castmart.operators.ranking import RowNumberSpec
from castmart.operators.slices import SLICE, partition_by_range
from castmart.runtime.scratch import pin
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "team string, side int, score int"


@pytest.fixture(scope="module")
def rows():
    """Rows with skewed teams, null keys and scores, and one row duplicated to fill a third."""
    rng = random.Random(0)
    teams = ["big"] * 8 + ["small", None]
    scores = [None, *range(40)]
    random_rows = [tuple(map(rng.choice, (teams, [1, 2], scores))) for _ in range(800)]
    all_rows = random_rows + [("big", 1, 20)] * 400
    rng.shuffle(all_rows)
    return all_rows


@pytest.fixture
def order(spark):
    return [desc_nulls_last("score"), asc_nulls_last("team"), "side"]


def sort_rows(rows):
    return sorted(
        rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0] is None, r[0] or "", r[1])
    )


def number_rows_by_key(rows, key):
    counts = Counter()
    for row in rows:
        counts[key(row)] += 1
        yield counts[key(row)]


def test_multiple_row_number_specs_match_python_reference(
    frame, rows, order, as_if_large
):
    specs = [
        RowNumberSpec("overall", size="n_all"),
        RowNumberSpec("in_team", ["team"], "n_team"),
        RowNumberSpec("in_side", [col("side") * 2]),
    ]
    actual_df = ranking.with_row_numbers(frame(SCHEMA, rows), order, specs)
    sorted_rows = sort_rows(rows)
    team_sizes = Counter(row[0] for row in rows)
    row_numbers = zip(
        number_rows_by_key(sorted_rows, lambda r: r[0]),
        number_rows_by_key(sorted_rows, lambda r: r[1]),
    )
    expected = [
        (*row, overall, len(rows), in_team, team_sizes[row[0]], in_side)
        for overall, (row, (in_team, in_side)) in enumerate(
            zip(sorted_rows, row_numbers), start=1
        )
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_independent_of_partitioning(
    frame, rows, order, partitions, as_if_large
):
    df = frame(SCHEMA, rows).repartition(partitions)
    actual_df = ranking.with_row_number(df, order, "n", ["team"])
    sorted_rows = sort_rows(rows)
    row_numbers = number_rows_by_key(sorted_rows, lambda row: row[0])
    assert_same_rows(
        actual_df, [(*row, number) for row, number in zip(sorted_rows, row_numbers)]
    )


def test_with_row_number_at_keeps_global_row_numbers(frame, rows, order, as_if_large):
    keys_df = frame("lead int", [(-39,), (-20,), (-20,), (-3,), (None,), (-1_000,)])
    actual_df = ranking.with_row_number_at(
        frame(SCHEMA, rows), order, "n", -col("score"), keys_df
    )
    numbered_rows = [
        (*row, number) for number, row in enumerate(sort_rows(rows), start=1)
    ]
    assert_same_rows(
        actual_df, [row for row in numbered_rows if row[2] in (39, 20, 3, None)]
    )


def test_with_row_number_where_keeps_global_row_numbers(
    frame, rows, order, as_if_large
):
    actual_df = ranking.with_row_number_where(
        frame(SCHEMA, rows), order, "n", col("score") % 7 == 0
    )
    numbered_rows = [
        (*row, number) for number, row in enumerate(sort_rows(rows), start=1)
    ]
    assert_same_rows(
        actual_df,
        [row for row in numbered_rows if row[2] is not None and row[2] % 7 == 0],
    )


@pytest.mark.parametrize("in_one_file", [False, True])
def test_identical_rows_are_balanced_across_range_partitions(spark, in_one_file):
    duplicates_df = spark.range(64_000, numPartitions=64).select(
        lit("same").alias("text")
    )
    duplicates_df = pin(duplicates_df.coalesce(1)) if in_one_file else duplicates_df
    sizes = (
        partition_by_range(duplicates_df, ["text"], 8).groupBy(SLICE).count().collect()
    )
    assert sum(size for _, size in sizes) == 64_000
    assert max(size for _, size in sizes) < 64_000 / 5


def test_row_numbers_are_correct_after_task_retries(frame, rows, order, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    flaky_df = (
        frame(SCHEMA, rows)
        .repartition(3, "score")
        .mapInArrow(fail_first_attempt, SCHEMA)
    )
    expected = [(*row, number) for number, row in enumerate(sort_rows(rows), start=1)]
    assert_same_rows(ranking.with_row_number(flaky_df, order, "n"), expected)


@pytest.mark.parametrize("size, flagged", [(1, 1), (100, 1), (101, 2)])
def test_top_fraction_rounds_up(spark, size, flagged):
    actual_df = ranking.with_top_fraction(spark.range(1, size + 1), "id", "is_top")
    assert actual_df.filter("is_top").count() == flagged


@pytest.mark.parametrize("k", [3, ranking.SMALL_LIST_THRESHOLD + 1])
def test_top_k_per_group_truncates_ties_at_k(frame, rows, order, k):
    sorted_rows = sort_rows(rows)
    numbered_rows = zip(
        sorted_rows, number_rows_by_key(sorted_rows, lambda row: row[0])
    )
    actual_df = ranking.top_k_per_group(frame(SCHEMA, rows), ["team"], order, k)
    assert_same_rows(
        actual_df, [(*row, number) for row, number in numbered_rows if number <= k]
    )


def test_small_top_k_applies_limit_before_shuffle(frame, rows, order):
    df = frame(SCHEMA, rows)
    assert "TakeOrderedAndProject" in get_physical_plan(ranking.top_k(df, order, 5))
    assert "5, Partial" in get_physical_plan(
        ranking.top_k_per_group(df, ["team"], order, 5)
    )


def test_pagination_has_no_overlaps_or_gaps(frame, rows, order):
    pages = [
        ranking.page(frame(SCHEMA, rows), order, offset, 500)
        for offset in (0, 500, 1000)
    ]
    expected = [(*row, number) for number, row in enumerate(sort_rows(rows), start=1)]
    assert_same_rows([row for page in pages for row in page.collect()], expected)
    with pytest.raises(ValueError):
        ranking.page(pages[0], order, -1, 10)
