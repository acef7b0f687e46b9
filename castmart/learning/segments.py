"""Segmentation of people by their popularity trajectories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from castmart.functions.dates import week_of
from castmart.operators.frames import overall
from castmart.plans.feed import scored_readings
from castmart.runtime.scratch import pin


def build_weekly_profiles(feed: DataFrame) -> DataFrame:
    """Compute each person's weekly mean log popularity, centred on their average across weeks.

    ``profile`` has one value per week in the feed, with 0 where the person has no reading.
    Centring lets people with similar trends share a segment regardless of overall popularity.
    """
    readings = scored_readings(feed).filter(col("popularity") > 0)
    readings = readings.select(
        "reading_id",
        "person_id",
        week_of(col("observed_at")).alias("week"),
        "popularity",
    )
    person_stats = (
        readings.distinct()
        .groupBy("person_id", "week")
        .agg(avg(log("popularity")).alias("level"))
        .groupBy("person_id")
        .agg(
            count("*").alias("n_weeks"),
            avg("level").alias("average"),
            map_from_entries(collect_list(struct("week", "level"))).alias(
                "level_by_week"
            ),
        )
        .withColumn("weeks", overall(readings, sort_array(collect_set("week"))))
    )
    profile = transform(
        "weeks", lambda week: zeroifnull(col("level_by_week")[week] - col("average"))
    )
    return person_stats.select("person_id", "n_weeks", profile.alias("profile"))


def cluster_trajectories(feed: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Assign each person to one of ``k`` segments using k-means on their weekly profiles."""
    profiles = pin(build_weekly_profiles(feed)).withColumn(
        "profile", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select("person_id", "n_weeks", lit(0).alias("segment"))
    kmeans = KMeans(
        featuresCol="profile",
        predictionCol="segment",
        k=k,
        seed=seed,
        maxIter=100,
        tol=1e-3,
    )
    return (
        kmeans.fit(profiles)
        .transform(profiles)
        .select("person_id", "n_weeks", "segment")
    )
