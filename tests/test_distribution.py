import random
import statistics
from decimal import Decimal

import pytest

from castmart.operators import distribution
from castmart.operators.distribution import value_counts
from tests.support import assert_same_rows, round_half_up

SCHEMA = "team string, score decimal(10,4)"


def table(groups):
    return [
        (team, value and Decimal(value))
        for team, values in groups.items()
        for value in values
    ]


def test_statistics_match_exact_arithmetic(frame, as_if_large):
    rng = random.Random(0)
    groups = {
        f"team {number}": [
            Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-4)
            for _ in range(rng.randrange(2, 12))
        ]
        for number, digits in enumerate([1, 2, 6, 10] * 60)
    }
    groups[None] = [
        Decimal("999999.9990"),
        Decimal("999999.9995"),
        Decimal("999999.9985"),
    ]
    rows = [
        (team, value) for team, values in groups.items() for value in [*values, None]
    ]
    counts = value_counts(frame(SCHEMA, rows), ["team"], "score")
    agg_funcs = (statistics.mean, statistics.median, max, min, statistics.stdev, sum)
    expected = [
        (
            team,
            len(values) + 1,
            *(round_half_up(agg_func(values), 3) for agg_func in agg_funcs),
        )
        for team, values in groups.items()
    ]
    assert_same_rows(
        distribution.score_stats(counts, ["team"], "score", "score"), expected
    )


def test_statistics_stay_exact_for_trillions_of_rows(frame):
    counts = [
        (Decimal("999999.9000"), 4 * 10**12),
        (Decimal("999999.9020"), 4 * 10**12),
    ]
    result = distribution.score_stats(
        frame("score decimal(10,4), n long", counts), [], "score", "x"
    )
    row = result.first()
    assert (row.avg_x, row.median_x) == (Decimal("999999.901"), Decimal("999999.901"))
    assert (row.stddev_x, row.sum_x) == (
        Decimal("0.001"),
        Decimal("999999.901") * 8 * 10**12,
    )


def test_undefined_statistics_are_null(frame):
    counts = value_counts(
        frame(SCHEMA, table({"one": ["2"], "none": [None]})), ["team"], "score"
    )
    assert_same_rows(
        distribution.score_stats(counts, ["team"], "score", "score"),
        [("one", 1, 2.0, 2.0, 2.0, 2.0, None, 2.0), ("none", 1, *[None] * 6)],
    )


def test_rejects_floating_point_columns(frame):
    with pytest.raises(TypeError, match="to_score"):
        distribution.with_percentile(
            frame("score double", [(1.0,)]), "score", "percentile"
        )


def test_ties_share_a_percentile_and_null_is_highest(frame):
    scores = frame(SCHEMA, table({"a": ["-50", "1", "1", "700", None]})).drop("team")
    assert_same_rows(
        distribution.with_percentile(scores, "score", "p"),
        [(-50.0, 0.0), (1.0, 0.25), (1.0, 0.25), (700.0, 0.75), (None, 1.0)],
    )
    assert distribution.with_percentile(scores.limit(1), "score", "p").first().p == 0


def test_zscore_handles_zero_variance_and_nulls(frame):
    groups = {
        "flat": ["0.1", "0.1", "0.1", None],
        "lone": ["4"],
        "wide": ["1", "2", "3", None],
    }
    result = distribution.with_zscore(
        frame(SCHEMA, table(groups)), ["team"], "score", "z"
    )
    expected = {"flat": [0.0] * 4, "lone": [0.0], "wide": [-1.0, 0.0, 1.0, None]}
    assert_same_rows(
        result.select("team", "z"), [(t, z) for t in expected for z in expected[t]]
    )


def test_histogram_keeps_empty_bins_and_assigns_edges_to_upper_bin(frame):
    scores = frame(SCHEMA, table({"a": ["0", "0.1", "0.0999", "0.4", None]}))
    bins = distribution.histogram(scores, "score", bins=4).drop("mean_score")
    expected = [(0, 0.0, 0.1, 2), (1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 1)]
    assert_same_rows(bins, expected)


def test_histogram_of_equal_values_spans_one_unit(frame):
    bins = distribution.histogram(
        frame(SCHEMA, table({"a": ["2", "2"]})), "score", bins=2
    )
    assert_same_rows(bins, [(0, 1.5, 2.0, 0, 2.0), (1, 2.0, 2.5, 2, 2.0)])


def test_outlier_zscore_stays_accurate_for_millions_of_rows(frame, monkeypatch):
    schema = "team string, score decimal(10,4), n long"
    counts = frame(schema, [("a", Decimal(1), 120_000_000), ("a", Decimal(50_000), 1)])
    monkeypatch.setattr(distribution, "value_counts", lambda *_: counts)
    outliers = distribution.with_zscore(counts, ["team"], "score", "z").filter("z >= 3")
    assert_same_rows(outliers.select("score", "z"), [(50_000.0, 10_954.4511)])
