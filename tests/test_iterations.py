"""Tests for the iterative algorithms against plain Python reference implementations."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from castmart.operators import clipping
from castmart.operators.breaks import ValueClass, find_natural_breaks
from castmart.queries import analysis
from tests.support import assert_same_rows, round_half_up, fetch_sql_rows

DATA_SETS = ["sample_dir", "awkward_dir", "empty_dir"]


def get_scores_by_department(data_dir):
    groups = defaultdict(list)
    for department, units in fetch_sql_rows(
        "SELECT department, units FROM people", data_dir
    ):
        if units is not None:
            groups[department].append(Fraction(units, 10_000))
    return groups


def compute_tiers_reference(scores, medium=Fraction(3), high=Fraction(10), steps=200):
    tiers = [
        [score for score in scores if score < medium],
        [score for score in scores if medium <= score < high],
        [score for score in scores if score >= high],
    ]
    means = [statistics.mean(tier) if tier else None for tier in tiers]
    if steps and all(tiers):
        new_breaks = [
            Fraction(round_half_up((means[i] + means[i + 1]) / 2, 4)) for i in (0, 1)
        ]
        if new_breaks != [medium, high]:
            return compute_tiers_reference(scores, *new_breaks, steps - 1)
    lower_bounds = [None, float(medium), float(high)]
    return [
        (lb, len(t), m if m is None else float(m))
        for lb, t, m in zip(lower_bounds, tiers, means)
    ]


def clip_outliers_reference(scores):
    inliers, n_passes = scores, 0
    while len(inliers) > 1:
        mean, squared_threshold = statistics.mean(inliers), 9 * statistics.variance(
            inliers
        )
        outliers = {
            score for score in set(inliers) if (score - mean) ** 2 > squared_threshold
        }
        if not outliers:
            break
        inliers, n_passes = [
            score for score in inliers if score not in outliers
        ], n_passes + 1
    stddev = float(statistics.stdev(inliers)) if len(inliers) > 1 else None
    return (
        len(scores),
        len(inliers),
        n_passes,
        float(statistics.mean(inliers)),
        stddev,
        float(max(inliers)),
    )


@pytest.mark.parametrize("data", DATA_SETS)
def test_natural_tiers(request, spark, data):
    data_dir = request.getfixturevalue(data)
    scores = [
        score
        for group in get_scores_by_department(data_dir).values()
        for score in group
    ]
    expected = [
        (tier, *row)
        for tier, row in zip(("low", "medium", "high"), compute_tiers_reference(scores))
    ]
    assert_same_rows(analysis.natural_tier_thresholds(spark, data_dir), expected)


def test_breaks_cross_block_boundaries_and_stop_at_max_steps(frame):
    rng = random.Random(0)
    scores = [Decimal(rng.randrange(-(10**7), 10**7)).scaleb(-4) for _ in range(300)]
    df = frame("score decimal(10,4)", [(score,) for score in scores])
    classes = find_natural_breaks(
        df, "score", [Decimal(-990), Decimal(-900)], max_steps=4
    )
    expected = compute_tiers_reference(
        [*map(Fraction, scores)], Fraction(-990), Fraction(-900), steps=4
    )
    assert_same_rows([(tier.floor, tier.size, tier.mean) for tier in classes], expected)


def test_breaks_are_unchanged_when_a_class_is_empty(frame):
    classes = find_natural_breaks(
        frame("score int", [(1,), (2,)]), "score", [Decimal(5)]
    )
    assert classes == [ValueClass(None, 2, 1.5), ValueClass(5, 0, None)]


@pytest.mark.parametrize("data", DATA_SETS)
def test_clipped_department_stats(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (dept, *clip_outliers_reference(scores))
        for dept, scores in get_scores_by_department(data_dir).items()
    ]
    assert_same_rows(analysis.clipped_department_stats(spark, data_dir), expected)


@pytest.mark.parametrize("task_values", [clipping.TASK_VALUES, 31, 2])
def test_sigma_clip_is_independent_of_task_count(frame, monkeypatch, task_values):
    monkeypatch.setattr(clipping, "TASK_VALUES", task_values)
    groups = {
        "both tails": [-5_000, *range(-15, 15), 200],
        "exactly three deviations": [-3, *[0] * 17, 3],
        "a tie that doubles miss": [0] * 16 + [97] * 26 + [485] * 4,
        "flat after one pass": [*[7] * 30, 8],
        None: [1],
    }
    df = frame(
        "team string, score int", [(t, score) for t in groups for score in groups[t]]
    )
    expected = [
        (team, *clip_outliers_reference([*map(Fraction, groups[team])]))
        for team in groups
    ]
    assert_same_rows(clipping.sigma_clip(df, ["team"], "score"), expected)
