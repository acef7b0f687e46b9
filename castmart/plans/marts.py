"""The six data marts used by reports and dashboards."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from castmart.functions.categories import TIERS
from castmart.functions.numbers import percent, rounded_ratio
from castmart.functions.reuse import built_once
from castmart.operators.aggregates import category_counts, counted, share, first_by_keys
from castmart.operators.distribution import (
    COUNT_COL,
    roll_up_counts,
    score_stats,
    value_counts,
)
from castmart.operators.ranking import top_k
from castmart.plans.people import (
    ENRICHED_COLUMNS,
    GENDERS,
    SCORE,
    TIER,
    rank_keys,
    rank_order,
)
from castmart.runtime.scratch import pin
from castmart.runtime.threads import run_concurrently

FACETS = ("department", "gender", TIER)

_SCORE_STAT_COLUMNS = [
    f"{name}_popularity" for name in ("avg", "median", "max", "min", "stddev", "sum")
]
_TIER_COUNT_COLUMNS = [f"n_{tier}_tier" for tier in TIERS]
_TOP_PERSON_COLUMNS = ["top_person_name", "top_person_popularity"]


@dataclass(frozen=True)
class SummaryInputs:
    """Input DataFrames for the summary marts.

    All metrics come from ``counts``, the headcounts by department, gender, tier and score.
    ``contenders`` only supplies names, and includes the top person of each department and gender.
    """

    counts: DataFrame
    contenders: DataFrame
    is_tallied: bool = False

    @classmethod
    def of(cls, people: DataFrame) -> SummaryInputs:
        """Build inputs for a single mart from any cleaned or enriched people.

        Nothing is pre-aggregated, so the mart aggregates only what it needs.
        """
        return cls(people.select(*FACETS, SCORE, lit(1).alias(COUNT_COL)), people)

    @classmethod
    def of_everyone(
        cls, enriched: DataFrame, unranked: DataFrame | None = None
    ) -> SummaryInputs:
        """Build inputs shared by several marts from the full enriched model.

        Headcounts are aggregated once, and the existing ranks identify the top people. Pass
        the same people as ``unranked`` if they are cheaper to read without their ranks.
        """
        is_top_ranked = (
            "popularity_rank_in_department = 1 OR popularity_rank_in_gender = 1"
        )
        top_ranked = enriched.filter(is_top_ranked).select(
            "person_sk", "person_name", *FACETS
        )
        inputs = value_counts(unranked or enriched, FACETS, SCORE), top_ranked
        materialized = run_concurrently(
            enriched.sparkSession, *(partial(pin, df) for df in inputs)
        )
        return cls(*materialized, is_tallied=True)


def fact_people(enriched: DataFrame) -> DataFrame:
    """Return one row per person with all enriched columns."""
    return enriched.select(*ENRICHED_COLUMNS)


def top_people(people: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most popular people."""
    return top_k(people, rank_order(people), k, "rank").select(
        "rank", "person_name", "department", SCORE, "gender"
    )


def department_stats(census: SummaryInputs) -> DataFrame:
    """Return each department's size, gender mix, score statistics, tier counts and top person."""
    return _summarize_by(census, "department", *gender_counts()).select(
        "department",
        "n_people",
        *(f"n_{gender}" for gender in GENDERS),
        *_SCORE_STAT_COLUMNS,
        *_TIER_COUNT_COLUMNS,
        percent(col("n_female"), col("n_people")).alias("pct_female"),
        *_TOP_PERSON_COLUMNS,
    )


def gender_stats(census: SummaryInputs) -> DataFrame:
    """Return each gender's size, share of total, score statistics, tier counts and top person."""
    return _summarize_by(census, "gender").select(
        "gender",
        "n_people",
        share("n_people").alias("pct_of_total"),
        *_SCORE_STAT_COLUMNS,
        *_TIER_COUNT_COLUMNS,
        *_TOP_PERSON_COLUMNS,
    )


def department_gender_matrix(census: SummaryInputs) -> DataFrame:
    """Return headcount, mean score and department share per non-empty department-gender pair."""
    return (
        census.counts.groupBy("department", "gender")
        .agg(n_people(), mean_score(3).alias("avg_popularity"))
        .withColumn("pct_of_department", share("n_people", within=["department"]))
    )


def global_kpis(census: SummaryInputs) -> DataFrame:
    """Return one row of global KPIs. For empty input, counts are 0 and other values are null."""
    candidates = census.contenders
    top_person = (
        candidates.orderBy(*rank_order(candidates)[:2]).limit(1).select("person_name")
    )
    return census.counts.agg(
        zeroifnull(F.sum(COUNT_COL)).alias("total_people"),
        count_distinct("department").alias("n_departments"),
        mean_score(3).alias("avg_popularity_score"),
        F.round(F.max(SCORE), 3).alias("max_popularity_score"),
        pct_female(),
        counted(col(TIER) == "high").alias("n_high_tier"),
    ).withColumn("top_person_name", top_person.scalar())


# Mart builders by name. Detail marts read the enriched model; summary marts read SummaryInputs.
DETAIL_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "fct_people": fact_people,
    "mart_top_100": lambda enriched: top_people(enriched.filter("person_sk <= 100")),
}
SUMMARY_MARTS: dict[str, Callable[[SummaryInputs], DataFrame]] = {
    "dim_department_stats": department_stats,
    "dim_gender_stats": gender_stats,
    "mart_department_gender_matrix": department_gender_matrix,
    "mart_global_kpis": global_kpis,
}
MARTS = (*DETAIL_MARTS, *SUMMARY_MARTS)


@built_once
def n_people() -> Column:
    """Aggregate headcounts into the total number of people."""
    return F.sum(COUNT_COL).alias("n_people")


@built_once
def gender_counts() -> tuple[Column, ...]:
    """Aggregate headcounts into one count column per gender."""
    return category_counts(col("gender"), GENDERS)


@built_once
def tier_counts() -> tuple[Column, ...]:
    """Aggregate headcounts into one count column per tier."""
    return category_counts(col(TIER), TIERS, "n_{}_tier")


@built_once
def pct_female() -> Column:
    """Aggregate headcounts into the percentage of women. The total includes unspecified gender."""
    return percent(counted(col("gender") == "female"), F.sum(COUNT_COL)).alias(
        "pct_female"
    )


@built_once
def mean_score(digits: int) -> Column:
    """Aggregate headcounts into the exact weighted mean score, rounded half up."""
    score = col(SCORE)
    return rounded_ratio(
        F.sum(score * col(COUNT_COL)), counted(score.isNotNull()), digits
    )


def leaders(people: DataFrame, group_col: str) -> DataFrame:
    """Return the ``top_person_name`` of each department or each gender."""
    # Sort keys after popularity and name only break ties between identical names, so skip them.
    top_name = first_by_keys(col("person_name"), rank_keys(people)[:2]).alias(
        "top_person_name"
    )
    return people.groupBy(group_col).agg(top_name)


def _summarize_by(
    census: SummaryInputs, group_col: str, *extra_aggs: Column
) -> DataFrame:
    counts = census.counts
    if not census.is_tallied:
        counts = roll_up_counts(counts, sorted({group_col, "gender", TIER}), SCORE)
    return (
        score_stats(
            counts, [group_col], SCORE, "popularity", *tier_counts(), *extra_aggs
        )
        .join(leaders(census.contenders, group_col), group_col)
        .selectExpr(
            "*", "n_rows AS n_people", "max_popularity AS top_person_popularity"
        )
    )
