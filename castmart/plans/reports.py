"""Standard reports: leaderboards, department rankings and score summaries.

Each report takes a mart, or any DataFrame with the required columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
)

from castmart.functions.categories import TIERS, band
from castmart.functions.numbers import rounded_mean
from castmart.functions.text import label
from castmart.operators.aggregates import conditional_pct, share
from castmart.operators.filters import filter_by_min_size
from castmart.operators.ranking import top_k_per_group, with_position
from castmart.operators.reshape import crosstab
from castmart.plans.people import GENDERS, SCORE, TIER, rank_order

PARITY_PCT = 50
# Minimum percentage of women for each parity band. Anything lower is red.
PARITY_THRESHOLDS = {"green": 35, "orange": 20}


def person_label() -> Column:
    """Format a person's chart label as ``name (department)``."""
    return label(col("person_name"), col("department")).alias("label")


def leaderboard(top_people: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` people by rank, with chart labels."""
    return top_people.filter(col("rank") <= k).select(
        "rank", "person_name", "department", SCORE, person_label()
    )


def departments_by_size(departments: DataFrame) -> DataFrame:
    """Rank departments by headcount, descending.

    The largest is flagged so charts can show it separately, as it is far larger than the rest.
    """
    return with_position(departments, [desc("n_people"), "department"]).select(
        "position",
        "department",
        "n_people",
        share("n_people").alias("pct_of_total"),
        (col("position") == 1).alias("is_leader"),
    )


def departments_by_avg(departments: DataFrame) -> DataFrame:
    """Rank departments by mean score, ascending."""
    return with_position(
        departments, [asc_nulls_last("avg_popularity"), "department"]
    ).select(
        "position", "department", "avg_popularity", "median_popularity", "n_people"
    )


def with_parity(groups: DataFrame) -> DataFrame:
    """Add the parity band for ``pct_female`` and its gap from parity in percentage points."""
    pct_female = col("pct_female")
    return groups.withColumns(
        {
            "parity_band": band(pct_female, PARITY_THRESHOLDS, "red"),
            "parity_gap": pct_female - PARITY_PCT,
        }
    )


def diversity_ranking(departments: DataFrame, at_least: int = 5) -> DataFrame:
    """Rank departments with ``at_least`` or more people by percentage of women, ascending."""
    eligible = filter_by_min_size(departments, "n_people", at_least)
    ranked = with_position(eligible, ["pct_female", "department"])
    return with_parity(
        ranked.select("position", "department", "n_people", "pct_female")
    )


def top_by_gender(
    people: DataFrame, k: int = 10, genders: Sequence[str] = ("female", "male")
) -> DataFrame:
    """Return the ``k`` most popular people for each gender in ``genders``."""
    filtered = people.filter(col("gender").isin(*genders))
    return top_k_per_group(filtered, ["gender"], rank_order(people), k).select(
        "gender", "position", "person_name", "department", SCORE, person_label()
    )


def top_by_department(people: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most popular people in each department."""
    return top_k_per_group(people, ["department"], rank_order(people), k).select(
        "department", "position", "person_name", "gender", SCORE
    )


def tier_summary(people: DataFrame) -> DataFrame:
    """Return the size, share and score statistics of each non-empty tier, from high to low."""
    tier_stats = people.groupBy(TIER).agg(
        count("*").alias("n"),
        rounded_mean(col(SCORE), 2).alias("avg_pop"),
        F.round(F.min(SCORE), 2).alias("min_pop"),
        F.round(F.max(SCORE), 2).alias("max_pop"),
    )
    tier_order = array_position(lit(list(TIERS)), col(TIER))
    return with_position(tier_stats, [tier_order]).select(
        "position", *tier_stats.columns, share("n", digits=1).alias("pct_of_total")
    )


def department_gender_pivot(matrix: DataFrame) -> DataFrame:
    """Pivot headcounts to one column per gender, largest department first."""
    pivoted = crosstab(matrix, "department", "gender", "n_people", GENDERS)
    return with_position(pivoted, [desc("total"), "department"]).select(
        "position", *pivoted.columns
    )


def translated_name_share(people: DataFrame) -> DataFrame:
    """Return the count and percentage of people whose display and original names differ."""
    is_translated = col("has_translated_name")
    return people.agg(
        count("*").alias("n_people"),
        count_if(is_translated).alias("n_translated"),
        count_if(is_translated.isNull()).alias("n_unknown"),
        conditional_pct(is_translated).alias("pct_translated"),
    )
