"""Dashboard queries: filters, search, pagination and saved views."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from castmart.operators.frames import decimals_as_doubles
from castmart.plans import dashboard
from castmart.plans.people import (
    SCORE,
    TIER,
    clean_people,
    stage,
    stage_for_scores,
    stage_where,
    with_tier,
)
from castmart.plans.saved_views import get_current_pages, view_scorecards
from castmart.queries.inputs import cleaned_people
from castmart.sources.tables import RAW_PEOPLE, SAVED_VIEWS


def dashboard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people with their career level and diversity flag."""
    return decimals_as_doubles(
        dashboard.with_calculated_fields(cleaned_people(spark, data_dir))
    )


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter people by department, gender, tier and score, preserving global surrogate keys."""
    condition = dashboard.passes_filters(
        departments=["Acting", "Directing", "Writing"],
        genders=["female", "non_binary"],
        tiers=["high", "low"],
        min_score=2,
        max_score=20,
    )
    filtered_df = stage_where(RAW_PEOPLE.read(spark, data_dir), condition)
    return decimals_as_doubles(
        filtered_df.select("person_sk", *dashboard.CARD_COLUMNS, TIER)
    )


def name_search(spark: SparkSession, data_dir: str, text: str = "VEL") -> DataFrame:
    """Return people whose name contains ``text`` (case-insensitive)."""
    matches_df = stage_where(
        RAW_PEOPLE.read(spark, data_dir), dashboard.name_contains(text)
    )
    return decimals_as_doubles(matches_df.select("person_sk", *dashboard.CARD_COLUMNS))


def filtered_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular women in Directing, with their department-wide rank."""
    directing_df = RAW_PEOPLE.read(spark, data_dir).filter(
        "known_for_department = 'Directing'"
    )
    get_top_women = partial(dashboard.top_of_gender, gender="female")
    top_women_df = get_top_women(
        stage_for_scores(directing_df, get_top_women(clean_people(directing_df)))
    )
    rank_expr = "person_sk AS popularity_rank_in_department"
    return decimals_as_doubles(
        top_women_df.selectExpr("position", "person_name", SCORE, rank_expr)
    )


def browse_sorted(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "person_name",
    descending: bool = False,
    offset: int = 200,
    size: int = 100,
) -> DataFrame:
    """Return one page of people, by default rows 201-300 sorted by name."""
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    if sort_by == "person_sk":
        staged_df = stage(raw_df)
    else:
        leading_rows_df = dashboard.paginate(
            clean_people(raw_df), sort_by, descending, 0, offset + size
        )
        staged_df = stage_for_scores(raw_df, leading_rows_df)
    page_df = dashboard.paginate(
        with_tier(staged_df), sort_by, descending, offset, size
    )
    return decimals_as_doubles(
        page_df.select("position", "person_sk", *dashboard.CARD_COLUMNS)
    )


def person_vs_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person's score with their department's mean and median."""
    people_df = cleaned_people(spark, data_dir)
    return decimals_as_doubles(dashboard.compare_to_department(people_df, people_df))


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard KPIs for each saved view."""
    views_df = SAVED_VIEWS.read(spark, data_dir)
    return decimals_as_doubles(
        view_scorecards(cleaned_people(spark, data_dir), views_df)
    )


def saved_view_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current page of each saved view."""
    views_df = SAVED_VIEWS.read(spark, data_dir)
    return decimals_as_doubles(
        get_current_pages(cleaned_people(spark, data_dir), views_df)
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of department, gender and tier filters."""
    return decimals_as_doubles(dashboard.filter_totals(cleaned_people(spark, data_dir)))
