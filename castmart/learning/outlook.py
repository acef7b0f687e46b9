"""Forecasts of next week's popularity and tier promotions, trained on the feed's history.

Both models train on every earlier weekly cutoff: features come from a person's readings before
the cutoff, and labels from the following week. Readings from ``as_of`` onwards only populate the
actual-outcome columns and never leak into a model.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    median,
    min_by,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from castmart.functions.dates import day_of
from castmart.functions.numbers import Number, decimal_literal, to_score
from castmart.operators.skew import LookupTable
from castmart.plans.feed import READING_ORDER, scored_readings
from castmart.plans.people import DEFAULT_THRESHOLDS
from castmart.runtime.scratch import pin

HORIZON_DAYS = 7

_HALF_LIVES = {"fast": 2, "medium": 7, "slow": 28}
# Keeps the logarithm finite for scores of 0 or less, and weights positive for very old readings.
_TINY_SCORE, _TINY_WEIGHT = 1e-4, 1e-30


def forecast_popularity(feed: DataFrame, as_of: date) -> DataFrame:
    """Predict each person's geometric mean popularity over the week that starts on ``as_of``."""
    features_df = _build_forecast_features(
        scored_readings(feed).filter(col("popularity") > 0), as_of
    )
    last_level = col("last")
    staleness = log(col("days_since"))
    deltas = [col(name) - last_level for name in _HALF_LIVES]
    # Terms scaled by 1 / sqrt(n_days) let the model give less weight to short histories.
    features = [
        *deltas,
        *(term / sqrt("n_days") for term in (*deltas, last_level)),
        staleness,
    ]
    log_change = col("coming_mean") - last_level
    return _fit_predict(
        features_df, features, log_change, "gaussian", default=0.0
    ).select(
        "person_id",
        "last_popularity",
        exp("coming_mean").alias("actual_popularity"),
        exp(last_level + col("prediction")).alias("predicted_popularity"),
    )


def promotion_chances(
    feed: DataFrame, as_of: date, threshold: Number = DEFAULT_THRESHOLDS.medium
) -> DataFrame:
    """Predict the probability of reaching ``threshold`` within a week for people now below it."""
    last_score = to_score(col("last_popularity")).alias("last_score")
    features_df = _build_forecast_features(scored_readings(feed), as_of).filter(
        last_score < decimal_literal(threshold)
    )
    was_promoted = coalesce(
        to_score(col("coming_peak")) >= decimal_literal(threshold), lit(False)
    )
    # People who are polled more often are more likely to be observed above the threshold.
    features = [*map(col, ("last", *_HALF_LIVES, "spread")), log1p("polling")]
    return _fit_predict(
        features_df, features, was_promoted.cast("double"), "binomial", default=0.5
    ).select(
        "person_id",
        last_score,
        was_promoted.alias("was_promoted"),
        col("prediction").alias("probability"),
    )


def _log_popularity() -> Column:
    return coalesce(log("popularity"), log(lit(_TINY_SCORE)))


def _compute_weekly_effects(dated_readings: DataFrame) -> LookupTable:
    """Compute each past week's mean log popularity across people, relative to the median week."""
    weekly_levels = (
        dated_readings.filter("week < 0")
        .groupBy("week", "person_id")
        .agg(avg(_log_popularity()).alias("level"))
        .groupBy("week")
        .agg(avg("level").alias("level"))
    )
    weekly_effect = col("level") - median("level").over(Window.partitionBy())
    return LookupTable(
        weekly_levels.select("week", F.round(weekly_effect, 3).alias("tide")), ["week"]
    )


def _aggregate_person_days(readings: DataFrame, as_of: date) -> DataFrame:
    """Aggregate readings to one row per person and ``day``, an offset from ``as_of``.

    A weekly shift in all scores carries no signal about an individual, so the weekly effect
    (``tide``) is removed from every score except the last observed ``popularity``.
    """
    day_offset = datediff(day_of(col("observed_at")), lit(as_of))
    dated_readings = readings.select(
        "person_id",
        *READING_ORDER,
        "popularity",
        day_offset.alias("day"),
        floor(day_offset / 7).alias("week"),
    )
    daily_stats = (
        dated_readings.distinct()
        .groupBy("person_id", "week", "day")
        .agg(
            count("*").alias("n"),
            avg(_log_popularity()).alias("level"),
            F.max("popularity").alias("peak"),
            F.max(struct(*READING_ORDER, "popularity"))["popularity"].alias(
                "popularity"
            ),
        )
    )
    weekly_effect = zeroifnull("tide")
    adjusted_columns = {
        "level": col("level") - weekly_effect,
        "peak": col("peak") / exp(weekly_effect),
        "closing_level": _log_popularity() - weekly_effect,
    }
    return (
        _compute_weekly_effects(dated_readings)
        .attach(daily_stats)
        .withColumns(adjusted_columns)
    )


def _build_forecast_features(readings: DataFrame, as_of: date) -> DataFrame:
    """Build features and next-week targets per person and cutoff, ``weeks_back`` from ``as_of``."""
    daily_stats = _aggregate_person_days(readings, as_of)
    age_days = -col("day") - col("weeks_back") * HORIZON_DAYS
    level, n_readings = col("level"), col("n")

    def past(value: Column) -> Column:
        return when(age_days > 0, value)

    def future(value: Column) -> Column:
        return when(age_days <= 0, value)

    def decay_weight(half_life: int) -> Column:
        return past(F.pow(0.5, age_days / half_life) + _TINY_WEIGHT)

    ewma_columns = [
        (F.sum(decay_weight(half_life) * level) / F.sum(decay_weight(half_life))).alias(
            name
        )
        for name, half_life in _HALF_LIVES.items()
    ]
    # Each day contributes to the cutoff at the start of its week and to every later cutoff.
    return pin(
        daily_stats.filter("week <= 0")
        .withColumn("weeks_back", explode(sequence(lit(0), -col("week"))))
        .groupBy("person_id", "weeks_back")
        .agg(
            *ewma_columns,
            min_by("popularity", past(age_days)).alias("last_popularity"),
            min_by("closing_level", past(age_days)).alias("last"),
            F.min(past(age_days)).alias("days_since"),
            count(past(n_readings)).alias("n_days"),
            stddev_pop(past(level)).alias("spread"),
            F.sum(decay_weight(_HALF_LIVES["medium"])).alias("polling"),
            (F.sum(future(level * n_readings)) / F.sum(future(n_readings))).alias(
                "coming_mean"
            ),
            F.max(future(col("peak"))).alias("coming_peak"),
        )
        .filter(col("n_days") > 0)
    )


def _fit_predict(
    df: DataFrame, features: list[Column], label: Column, family: str, default: float
) -> DataFrame:
    """Fit a GLM to ``label`` on earlier cutoffs and add a ``prediction`` for the latest cutoff.

    If all training labels are equal, predict that value. If there are none, predict ``default``.
    """
    feature_columns = {f"feature_{i}": feature for i, feature in enumerate(features)}
    features_df = df.withColumns(feature_columns)
    scoring_df = features_df.filter("weeks_back = 0")
    train_df = (
        features_df.filter("weeks_back > 0")
        .withColumn("label", label)
        .dropna(subset="label")
    )
    n_train, min_label, max_label, mean_label = train_df.agg(
        count("*"), F.min("label"), F.max("label"), avg("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "prediction", lit(default if mean_label is None else mean_label)
        )
    # A small L2 penalty, equivalent to a fraction of one training row, keeps the fit well defined.
    regression = GeneralizedLinearRegression(
        family=family, regParam=0.1 / n_train, tol=1e-3
    )
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    predictions = (
        Pipeline(stages=[assembler, regression]).fit(train_df).transform(scoring_df)
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return predictions.withColumn("prediction", F.round("prediction", 6))
