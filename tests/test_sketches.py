"""Check that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from castmart.operators import sketches
from castmart.queries import estimates
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = "SELECT department, list_sort(list(popularity_score)) FROM people"
    scores_by_department = dict(
        fetch_sql_rows(f"{sql} WHERE units IS NOT NULL GROUP BY 1", data_dir)
    )
    actual = estimates.approx_department_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(scores_by_department)
    for department, pct, n, estimate in actual:
        scores = scores_by_department[department]
        target_rank = n * pct / 100
        tolerance = n / 1000 + 1
        assert n == len(scores) and estimate in scores
        min_rank = bisect_left(scores, estimate) + 1
        max_rank = bisect_right(scores, estimate)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_distinct_name_counts_are_within_five_percent(spark, data_dir):
    sql = "SELECT gender, count(*), count(DISTINCT name) FROM raw_people GROUP BY 1"
    exact = {
        (gender, n_rows): n_names
        for gender, n_rows, n_names in fetch_sql_rows(sql, data_dir)
    }
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_gender_audit(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    assert all(is_close_count(actual[key], exact[key]) for key in exact)


def test_approx_distinct_counts_empty_string_but_not_null(frame):
    names_df = frame("team int, name string", [(1, ""), (1, None), (2, None)])
    actual_df = names_df.groupBy("team").agg(sketches.approx_distinct(col("name")))
    assert_same_rows(actual_df, [(1, 1), (2, 0)])


def test_approx_percentiles_are_accurate_monotonic_and_shuffle_free(spark, data_dir):
    actual_df = estimates.approx_score_percentiles(spark, data_dir)
    assert "Exchange" not in get_physical_plan(actual_df)
    actual = actual_df.collect()
    sql = "SELECT person_name, department, popularity_score FROM people WHERE units IS NOT NULL"
    assert_same_rows([row[:3] for row in actual], fetch_sql_rows(sql, data_dir))
    scores = sorted(row.popularity_score for row in actual)
    score_ranks = sorted({row[2:] for row in actual})
    assert len(score_ranks) == len(set(scores))
    assert [pct_rank for _, pct_rank in score_ranks] == sorted(
        pct_rank for _, pct_rank in score_ranks
    )
    for score, pct_rank in score_ranks:
        exact = bisect_left(scores, score) / (len(scores) - 1)
        assert 0 <= pct_rank <= 1 and abs(pct_rank - exact) <= 0.001 + 2 / len(scores)


def test_daily_and_weekly_distinct_people_are_within_five_percent(spark, data_dir):
    daily_people = defaultdict(set)
    sql = "SELECT department, observed_on, person_id FROM readings WHERE NOT is_removed"
    for department, day, person_id in fetch_sql_rows(sql, data_dir):
        daily_people[department, day.toordinal()].add(person_id)
    actual = estimates.approx_weekly_people(spark, data_dir).collect()
    assert sorted((row[0], row[1].toordinal()) for row in actual) == sorted(
        daily_people
    )
    for department, day, daily_count, weekly_count in actual:
        daily_sets = [
            daily_people[department, day.toordinal() - offset] for offset in range(7)
        ]
        assert is_close_count(daily_count, len(daily_sets[0]))
        assert is_close_count(weekly_count, len(set().union(*daily_sets)))


def test_frequent_names_match_exact_counts_above_threshold(spark, data_dir):
    counts = Counter(
        fetch_sql_rows("SELECT name FROM raw_people WHERE name IS NOT NULL", data_dir)
    )
    total = counts.total()
    expected = [(name, n) for (name,), n in counts.items() if n * 1000 > total]
    assert_same_rows(estimates.approx_frequent_names(spark, data_dir), expected)


@pytest.mark.parametrize("is_planted", ["id < 101", "id % 991 = 0"])
def test_value_just_above_frequency_threshold_is_found_regardless_of_partition(
    spark, is_planted
):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        f"if({is_planted}, -1, id) AS value"
    )
    assert_same_rows(sketches.frequent_values(df, "value"), [(-1, 101)])
