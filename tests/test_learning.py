"""Tests for the ML models, using a dense least-squares reference and a holdout week."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from castmart.learning import outlook, segments
from castmart.learning.effects import fit_additive_effects
from castmart.plans.people import clean_people
from castmart.queries import estimates
from castmart.sources.tables import PEOPLE_FEED, PERSON_SCHEMA
from tests.support import assert_same_rows, fetch_sql_rows

AS_OF = date(2024, 2, 19)
DATA_SETS = ["sample_dir", "awkward_dir", "empty_dir"]
BEFORE_AS_OF_FILTER = f"observed_at < '{AS_OF}'"
AS_OF_WEEK_FILTER = f"week_start = '{AS_OF}'"


@pytest.mark.parametrize("data", DATA_SETS)
def test_additive_effects_match_dense_least_squares(request, spark, data):
    data_dir = request.getfixturevalue(data)
    factors = ["department", "gender", "translated"]
    sql = "SELECT department, gender, has_translated_name IS true, ln(popularity_score) FROM people"
    people = pd.DataFrame(
        fetch_sql_rows(f"{sql} WHERE units > 0", data_dir), columns=[*factors, "y"]
    )
    design_matrix = pd.get_dummies(people[factors].astype(str)).to_numpy(float)
    people["fit"] = (
        design_matrix @ np.linalg.lstsq(design_matrix, people.y.to_numpy(float))[0]
    )
    expected = [
        (*key, len(group), math.exp(group.y.mean()), math.exp(group.fit.mean()))
        for key, group in people.groupby(factors)
    ]
    assert_same_rows(estimates.popularity_drivers(spark, data_dir), expected)


def test_additive_effects_handle_collinear_factors(frame):
    rows = [
        ("a", 1, "Art", "a", 2.0),
        ("b", 2, "Art", "c", 8.0),
        ("d", 3, "Crew", "d", 5.0),
    ]
    fitted_df = fit_additive_effects(clean_people(frame(PERSON_SCHEMA, rows))).select(
        "fitted_score"
    )
    assert_same_rows(fitted_df, [(2.0,), (8.0,), (5.0,)])


@pytest.mark.parametrize("data", DATA_SETS)
def test_forecast_reports_actuals_and_beats_last_value_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    predictions = estimates.popularity_forecast(spark, data_dir).collect()
    actuals_sql = f"""
        SELECT person_id, last(popularity ORDER BY observed_at, reading_id) FILTER ({BEFORE_AS_OF_FILTER}),
               exp(avg(ln(popularity)) FILTER ({AS_OF_WEEK_FILTER}))
        FROM scored_readings WHERE popularity > 0 GROUP BY 1 HAVING bool_or({BEFORE_AS_OF_FILTER})"""
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(actuals_sql, data_dir)
    )
    assert all(0 < row.predicted_popularity < math.inf for row in predictions)
    if data == "sample_dir":
        baseline, actual, predicted = np.log(
            [row[1:] for row in predictions if row.actual_popularity]
        ).T
        assert np.linalg.norm(predicted - actual) <= 0.92 * np.linalg.norm(
            baseline - actual
        )


@pytest.mark.parametrize("data", DATA_SETS)
def test_promotion_model_reports_actuals_and_meets_auc_and_brier_thresholds(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    predictions = estimates.tier_promotion_model(spark, data_dir).collect()
    actuals_sql = f"""
        SELECT person_id, last(score ORDER BY observed_at, reading_id) FILTER ({BEFORE_AS_OF_FILTER}) AS latest,
               bool_or({AS_OF_WEEK_FILTER} AND score >= 3)
        FROM scored_readings GROUP BY 1 HAVING latest < 3"""
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(actuals_sql, data_dir)
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if data == "sample_dir":
        labels, probabilities = np.array([row[2:] for row in predictions], float).T
        roc_auc = (
            probabilities[labels == 1][:, None] > probabilities[labels == 0]
        ).mean()
        assert roc_auc >= 0.85
        assert ((probabilities - labels) ** 2).mean() <= 0.8 * labels.var()


@pytest.mark.parametrize(
    "model", [outlook.forecast_popularity, outlook.promotion_chances]
)
def test_predictions_have_no_future_data_leakage(spark, sample_dir, model):
    feed_df = PEOPLE_FEED.read(spark, sample_dir)
    perturbed_df = feed_df.withColumn(
        "popularity", expr(f"if({BEFORE_AS_OF_FILTER}, popularity, 50 / popularity)")
    )
    expected_df, actual_df = (
        model(df, AS_OF) for df in (feed_df.where(BEFORE_AS_OF_FILTER), perturbed_df)
    )
    prediction_cols = ["person_id", expected_df.columns[-1]]
    assert_same_rows(
        actual_df.select(*prediction_cols), expected_df.select(*prediction_cols)
    )


@pytest.mark.parametrize("data", DATA_SETS)
def test_clustering_assigns_people_to_nearest_centroid(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = estimates.trajectory_segments(spark, data_dir).collect()
    sql = "SELECT person_id, week_start, avg(ln(popularity)) FROM scored_readings"
    weekly_rows = fetch_sql_rows(f"{sql} WHERE popularity > 0 GROUP BY ALL", data_dir)
    log_scores = pd.DataFrame(weekly_rows, columns=["person", "week", "level"]).pivot(
        index="person", columns="week", values="level"
    )
    assert_same_rows([row[:2] for row in actual], log_scores.count(axis=1).items())
    if actual:
        features = log_scores.sub(log_scores.mean(axis=1), axis=0).fillna(0)
        labels = pd.Series({row.person_id: row.segment for row in actual})[
            features.index
        ]
        centroids = features.groupby(labels).mean()
        sq_dists = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_dists = (
            (features.to_numpy() - centroids.loc[labels].to_numpy()) ** 2
        ).sum(axis=1)
        assert set(labels) <= {0, 1, 2, 3}
        assert (assigned_sq_dists <= sq_dists.min(axis=1) + 1e-12).mean() >= 0.98
    if data == "sample_dir":
        assert (
            assigned_sq_dists.sum()
            <= 0.7 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def test_models_handle_single_reading(frame):
    ts = datetime(2024, 2, 18)
    feed_df = frame(
        PEOPLE_FEED.schema, [(1, 5, ts, ts, False, "a", 1, "Art", "a", 2.0)]
    )
    assert_same_rows(outlook.forecast_popularity(feed_df, AS_OF), [(5, 2.0, None, 2.0)])
    assert_same_rows(outlook.promotion_chances(feed_df, AS_OF), [(5, 2.0, False, 0.5)])
    assert_same_rows(segments.cluster_trajectories(feed_df), [(5, 1, 0)])


def test_forecast_learns_from_few_old_training_examples(frame):
    def make_reading(person_id, week, popularity):
        ts = datetime(2023, 11, 6 + 7 * week)
        return (
            10 * person_id + week,
            person_id,
            ts,
            ts,
            False,
            "a",
            1,
            "Art",
            "a",
            popularity,
        )

    # Mean reversion 14 weeks before AS_OF: low scores rose and high scores fell.
    pairs = [(1.0, 2.0), (1.1, 2.1), (8.0, 4.0), (9.0, 4.7)]
    rows = [
        make_reading(n, week, pair[week])
        for n, pair in enumerate(pairs)
        for week in (0, 1)
    ]
    feed_df = frame(
        PEOPLE_FEED.schema, [*rows, make_reading(8, 0, 1.0), make_reading(9, 0, 8.0)]
    )
    forecast_df = outlook.forecast_popularity(feed_df, AS_OF)
    predicted = dict(forecast_df.select("person_id", "predicted_popularity").collect())
    assert predicted[8] > 1.3 and predicted[9] < 6
