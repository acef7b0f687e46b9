"""Analyses of a single people snapshot: diversity, concentration, outliers and tier thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from castmart.functions.categories import TIERS, categorize_score, fill_null
from castmart.functions.numbers import (
    Number,
    decimal_literal,
    top_row_count,
    percent,
    ratio,
)
from castmart.operators.breaks import find_natural_breaks
from castmart.operators.clipping import sigma_clip
from castmart.operators.distribution import (
    COUNT_COL,
    top_fraction_values,
    score_stats,
    top_shares,
    value_counts,
    with_zscore,
)
from castmart.operators.frames import overall, create_report_df
from castmart.operators.ranking import with_row_number, with_top_fraction
from castmart.operators.skew import LookupTable
from castmart.plans.marts import n_people, pct_female
from castmart.plans.people import (
    DEFAULT_THRESHOLDS,
    SCORE,
    TIER,
    Thresholds,
    career_seniority,
    clean_people,
    is_underrepresented,
    rank_keys,
    rank_order,
    stage_for_scores,
)
from castmart.runtime.scratch import pin

UNMAPPED_SECTOR = "unmapped"


def sector_stats(people: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return counts, female percentage and mean and median score per sector in the department lookup."""
    with_sector = (
        LookupTable(sectors, ["department"])
        .attach(people)
        .withColumn("sector", fill_null(col("sector"), UNMAPPED_SECTOR))
    )
    headcounts = (
        value_counts(with_sector, ["sector", "department"], "gender")
        .groupBy("sector")
        .agg(
            count_distinct("department").alias("n_departments"),
            n_people(),
            pct_female(),
        )
    )
    scores = score_stats(
        value_counts(with_sector, ["sector"], SCORE), ["sector"], SCORE, "popularity"
    )
    return headcounts.join(
        scores.select("sector", "avg_popularity", "median_popularity"), "sector"
    )


def seniority_diversity(people: DataFrame) -> DataFrame:
    """Return the underrepresented percentage per seniority level, alongside the department's."""
    department_window = Window.partitionBy("department")
    underrepresented = col("n_underrepresented")
    total = col("n_people")
    return (
        people.groupBy("department", career_seniority())
        .agg(
            count("*").alias("n_people"),
            F.sum(is_underrepresented()).alias("n_underrepresented"),
        )
        .withColumns(
            {
                "pct_underrepresented": percent(underrepresented, total),
                "department_pct": percent(
                    F.sum(underrepresented).over(department_window),
                    F.sum(total).over(department_window),
                ),
            }
        )
    )


def top_group_representation(raw: DataFrame, fraction: Number = "0.01") -> DataFrame:
    """Return each department and gender's share of the top group divided by its overall share.

    A ratio of 1 means proportional representation. Only the top group and the highest scorers
    of each department and gender need to be ranked.
    """
    keys = ["department", "gender"]
    people = clean_people(raw)
    group_stats = pin(
        people.groupBy(keys).agg(
            count("*").alias("n_people"), F.max(SCORE).alias(SCORE)
        )
    )
    total_people = overall(group_stats, F.sum("n_people"))
    staged = stage_for_scores(
        raw,
        group_stats.select(SCORE).union(top_fraction_values(people, SCORE, fraction)),
    )
    top_stats = (
        with_top_fraction(staged, "person_sk", "is_top", fraction, total_people)
        .groupBy(keys)
        .agg(count_if("is_top").alias("n_top"), F.min("person_sk").alias("best_rank"))
    )
    share_of_top = ratio(
        col("n_top"), top_row_count(total_people, decimal_literal(fraction))
    )
    share_of_all = ratio(col("n_people"), total_people)
    joined = group_stats.drop(SCORE).join(top_stats, keys)
    return joined.withColumn("representation_ratio", share_of_top / share_of_all)


def standouts(people: DataFrame, min_zscore: Number = 3) -> DataFrame:
    """Return people scoring at least ``min_zscore`` standard deviations above their department mean.

    These outliers are their department's top scorers, so ranking them alone gives their
    department ranks without sorting the remaining rows.
    """
    if float(min_zscore) <= 0:
        raise ValueError("min_zscore must be positive")
    zscore_col = "popularity_zscore_in_department"
    rank_col = "popularity_rank_in_department"
    outliers = pin(
        with_zscore(people, ["department"], SCORE, zscore_col)
        .filter(col(zscore_col) >= decimal_literal(min_zscore))
        .select("department", "person_name", SCORE, zscore_col, *rank_keys(people))
    )
    return with_row_number(
        outliers, rank_order(people), rank_col, by=["department"]
    ).select("department", rank_col, "person_name", SCORE, zscore_col)


def score_concentration(
    people: DataFrame, percents: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Return the share of each department's total score held by its top ``top_pct`` percent."""
    return top_shares(people, ["department"], SCORE, percents).withColumnsRenamed(
        {"cutoff": "cutoff_score", "share": "score_share"}
    )


def compare_thresholds(
    people: DataFrame, candidates: Sequence[tuple[float, float]]
) -> DataFrame:
    """Count people by gender, current tier and new tier for each ``(high, medium)`` threshold pair."""
    threshold_pairs = [
        struct(lit(high).alias("high_threshold"), lit(medium).alias("medium_threshold"))
        for high, medium in candidates
    ]
    new_tier = categorize_score(
        col(SCORE), col("high_threshold"), col("medium_threshold")
    )
    return (
        value_counts(people, ["gender", TIER], SCORE)
        .select("*", inline(array(*threshold_pairs)))
        .groupBy(
            "high_threshold",
            "medium_threshold",
            "gender",
            col(TIER).alias("current_tier"),
            new_tier.alias("new_tier"),
        )
        .agg(F.sum(COUNT_COL).alias("n_people"))
    )


def cluster_tiers(
    people: DataFrame, initial_thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cluster scores into three tiers, with each threshold midway between the adjacent tier means."""
    clusters = find_natural_breaks(
        people, SCORE, [initial_thresholds.medium, initial_thresholds.high]
    )
    rows = [
        (tier, cluster.floor, cluster.size, cluster.mean)
        for tier, cluster in zip(TIERS, reversed(clusters))
    ]
    schema = (
        f"{TIER} string, lower_bound decimal(10,4), n_people bigint, avg_score double"
    )
    return create_report_df(people.sparkSession, rows, schema)


def typical_department_scores(people: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Return score statistics per department after removing outliers by sigma clipping."""
    return sigma_clip(people, ["department"], SCORE, n_sigma).withColumnsRenamed(
        {
            "n_values": "n_scores",
            "n_passes": "n_rounds",
            "mean": "avg_score",
            "deviation": "stddev_score",
            "highest": "max_score",
        }
    )
