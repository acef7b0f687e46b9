"""Queries for the dashboard's browser page and filter bar."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    lit,
)

from castmart.functions.numbers import Number, ratio
from castmart.functions.text import contains_text
from castmart.operators.aggregates import compare_to_group
from castmart.operators.distribution import describe, value_counts
from castmart.operators.filters import in_facets, in_range
from castmart.operators.ranking import page, top_k
from castmart.plans.marts import FACETS
from castmart.plans.people import (
    SCORE,
    career_seniority,
    is_underrepresented,
    rank_order,
)

CARD_COLUMNS = ("person_name", "department", "gender", SCORE)


def with_calculated_fields(people: DataFrame) -> DataFrame:
    """Select the card columns and add career seniority and the diversity flag."""
    return people.select(*CARD_COLUMNS, career_seniority(), is_underrepresented())


def passes_filters(
    departments: Collection[str] | None = None,
    genders: Collection[str] | None = None,
    tiers: Collection[str] | None = None,
    min_score: Number | None = None,
    max_score: Number | None = None,
) -> Column:
    """Build a predicate that requires every given filter. An omitted filter matches all rows."""
    facets = dict(zip(FACETS, (departments, genders, tiers)))
    return in_facets(facets) & in_range(SCORE, min_score, max_score)


def name_contains(text: str) -> Column:
    """Check whether the display name contains ``text`` as a literal substring, ignoring case."""
    return contains_text(col("person_name"), lit(text))


def filter_people(people: DataFrame, **filters: object) -> DataFrame:
    """Return the people who match the filters; see :func:`passes_filters`."""
    return people.filter(passes_filters(**filters))


def search_people(people: DataFrame, text: str) -> DataFrame:
    """Return the people whose display name contains ``text``."""
    return people.filter(name_contains(text))


def paginate(
    people: DataFrame,
    sort_by: str = SCORE,
    descending: bool = True,
    offset: int = 0,
    size: int = 100,
) -> DataFrame:
    """Return one page of people sorted by ``sort_by``, nulls last, with a ``position`` column.

    Ties are broken by rank, so consecutive pages neither overlap nor skip rows.
    """
    direction = desc_nulls_last if descending else asc_nulls_last
    return page(people, [direction(sort_by), *rank_order(people)], offset, size)


def top_of_gender(people: DataFrame, gender: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` people of one gender. Existing rank columns are not recomputed."""
    return top_k(filter_people(people, genders=[gender]), rank_order(people), k)


def compare_to_department(
    selected_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compare the selected people's scores with the mean and median of their whole department."""
    return compare_to_group(selected_df, population_df, ["department"], SCORE).select(
        "person_name",
        "department",
        SCORE,
        col("avg_in_group").alias("department_avg"),
        col("median_in_group").alias("department_median"),
        "diff_from_avg",
    )


def filter_totals(people: DataFrame) -> DataFrame:
    """Compute a cube of headcount and exact score statistics by the three facets; null means all.

    Rows are pre-aggregated by score, so only the counts are exploded into the eight grouping sets.
    """
    counts_df = value_counts(people, FACETS, SCORE)
    for facet in FACETS:
        counts_df = counts_df.withColumn(facet, explode(array(facet, lit(None))))
    return describe(counts_df, FACETS, SCORE).select(
        *FACETS,
        col("n_rows").alias("n_people"),
        ratio(col("total"), col("n_values")).alias("avg_score"),
        col("median").alias("median_score"),
        col("highest").alias("max_score"),
    )
