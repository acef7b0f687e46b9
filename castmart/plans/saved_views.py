"""Scorecards and current pages for any number of saved dashboard views, computed in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    left,
    lit,
    lower,
    nullif,
    when,
    zeroifnull,
)

from castmart.functions.categories import TIERS, decode
from castmart.functions.numbers import ratio
from castmart.operators.distribution import COUNT_COL, value_counts
from castmart.operators.ranking import with_row_number
from castmart.operators.skew import LookupTable
from castmart.plans.dashboard import CARD_COLUMNS
from castmart.plans.marts import FACETS
from castmart.plans.people import GENDERS, SCORE, TIER, rank_keys, rank_order
from castmart.runtime.scratch import pin

_TEXT_COLUMNS = ("person_name", "department", "gender")
_SORT_BUCKET_COLUMNS = ("sort_by", "section_text", "section_score")


def view_scorecards(people: DataFrame, views: DataFrame) -> DataFrame:
    """Return the summary metrics for each view. Views with no matches get zeros and nulls."""

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col(COUNT_COL)))

    score = col(SCORE)
    matched = _weighted_matches(people, _with_defaults(views), col("text").isNotNull())
    scorecards = matched.groupBy("view_id").agg(
        F.sum(COUNT_COL).alias("n_people"),
        count_distinct("department").alias("n_departments"),
        weighted_count_if(col("gender") == "female").alias("n_female"),
        weighted_count_if(col(TIER) == "high").alias("n_high_tier"),
        ratio(
            F.sum(score * col(COUNT_COL)), weighted_count_if(score.isNotNull())
        ).alias("avg_score"),
        F.max(score).alias("max_score"),
    )
    count_cols = ["n_people", "n_departments", "n_female", "n_high_tier"]
    return (
        views.select("view_id")
        .join(scorecards, "view_id", "left")
        .fillna(0, count_cols)
    )


def get_current_pages(
    people: DataFrame, views: DataFrame, page_size: int = 25
) -> DataFrame:
    """Return the people on each view's current page, with their ``position`` among its matches.

    Sorting every view's matches would sort the same rows many times. Instead, matches are
    counted per bucket of the view's sort key. The cumulative counts identify exactly which
    buckets overlap the page, and only those are sorted.
    """
    page_end = col("page_no") * page_size
    resolved_views = _with_defaults(views).withColumns(
        {"first": page_end - page_size + 1, "last": page_end}
    )
    needs_names = col("text").isNotNull() | (col("sort_by") == "person_name")
    page_buckets = _sort_buckets_on_page(
        _weighted_matches(people, resolved_views, needs_names)
    )
    bucket_lookup = LookupTable(
        page_buckets.join(resolved_views, ["view_id", "sort_by"]), _SORT_BUCKET_COLUMNS
    )

    sort_options = explode(lit([*_TEXT_COLUMNS, SCORE]))
    bucketed = (
        _with_search_columns(people)
        .withColumn("sort_by", sort_options)
        .withColumns(_sort_bucket_keys())
    )
    candidates = bucket_lookup.attach(bucketed, "inner").filter(
        _matches_facets() & _matches_remaining_filters()
    )
    page_cols = ("view_id", "sort_by", "sort_desc", "first", "last", "n_skipped")
    candidates = pin(candidates.select(*page_cols, *CARD_COLUMNS, *rank_keys(people)))

    score_key = when(col("sort_by") == SCORE, col(SCORE))
    sort_order = [
        *_view_order(_sort_text(col("person_name")), score_key),
        *rank_order(people),
    ]
    return (
        with_row_number(candidates, sort_order, "position", by=["view_id"])
        .withColumn("position", col("position") + col("n_skipped"))
        .filter("position BETWEEN first AND last")
        .select("view_id", "position", *CARD_COLUMNS)
    )


def _with_defaults(views: DataFrame) -> DataFrame:
    """Fill in each view's default settings."""
    sort_by = col("sort_by")
    return views.select(
        "view_id",
        "departments",
        "genders",
        "tiers",
        "score_range.*",
        lower(nullif("name_text", lit(""))).alias("text"),
        when(sort_by.isin(*_TEXT_COLUMNS), sort_by).otherwise(SCORE).alias("sort_by"),
        coalesce("sort_desc", lit(True)).alias("sort_desc"),
        greatest("page_no", lit(1)).cast("long").alias("page_no"),
    )


def _weighted_matches(
    people: DataFrame, resolved_views: DataFrame, needs_names: Column
) -> DataFrame:
    """Return each view's matches as rows weighted by the headcount in ``COUNT_COL``.

    Views that don't need names treat people with the same department, gender and score alike,
    so they are matched against pre-aggregated counts. Each view is expanded to the genders and
    tiers it allows, which makes this an equi-join.
    """
    counts = value_counts(people, FACETS, SCORE).withColumn("by_name", lit(False))
    person_rows = people.select(*FACETS, SCORE, lit(1).alias(COUNT_COL), "person_name")
    weighted_rows = counts.unionByName(
        person_rows.withColumn("by_name", lit(True)), allowMissingColumns=True
    )
    view_filters = (
        resolved_views.withColumn("gender", explode(lit(list(GENDERS))))
        .withColumns({TIER: explode(lit(list(TIERS))), "by_name": needs_names})
        .filter(_matches_facets())
    )
    candidates = LookupTable(view_filters, ["gender", TIER, "by_name"]).attach(
        _with_search_columns(weighted_rows), "inner"
    )
    return candidates.filter(_matches_remaining_filters())


def _with_search_columns(people: DataFrame) -> DataFrame:
    return people.withColumns(
        {"lower_name": lower("person_name"), "slider": col(SCORE).cast("double")}
    )


def _matches_selection(selection_col: str, value_col: str) -> Column:
    return (zeroifnull(array_size(selection_col)) == 0) | array_contains(
        selection_col, col(value_col)
    )


def _matches_facets() -> Column:
    return _matches_selection("genders", "gender") & _matches_selection("tiers", TIER)


def _matches_remaining_filters() -> Column:
    return _matches_selection("departments", "department") & expr(
        """(min_score IS NULL OR slider >= min_score)
        AND (max_score IS NULL OR slider <= max_score)
        AND (text IS NULL OR contains(lower_name, text))"""
    )


def _sort_text(name_key: Column) -> Column:
    sort_keys = {
        "person_name": name_key,
        "department": col("department"),
        "gender": col("gender"),
    }
    return decode(col("sort_by"), sort_keys)


def _sort_bucket_keys() -> dict[str, Column]:
    """Bucket the sort key: names by their first two characters, scores in steps of 0.1."""
    return {
        "section_text": _sort_text(left("person_name", lit(2))),
        "section_score": when(
            col("sort_by") != "person_name", floor(col("slider") * 10)
        ),
    }


def _view_order(text_key: Column, score_key: Column) -> list[Column]:
    """Return one sort order for all views. Text ties sort by score descending, as in rank order."""
    is_descending = col("sort_desc")
    is_score_ascending = (col("sort_by") == SCORE) & ~is_descending
    return [
        when(~is_descending, text_key).asc_nulls_last(),
        when(is_descending, text_key).desc_nulls_last(),
        when(is_score_ascending, score_key).otherwise(-score_key).asc_nulls_last(),
    ]


def _sort_buckets_on_page(matched: DataFrame) -> DataFrame:
    """Return the buckets that overlap each view's page, and the match count before the first."""
    view_window = Window.partitionBy("view_id")
    ordered_window = view_window.orderBy(
        *_view_order(col("section_text"), col("section_score"))
    )
    return (
        matched.withColumns(_sort_bucket_keys())
        .groupBy("view_id", "sort_desc", "first", "last", *_SORT_BUCKET_COLUMNS)
        .agg(F.sum(COUNT_COL).alias("size"))
        .withColumn("n_before", F.sum("size").over(ordered_window) - col("size"))
        .filter("n_before < last AND n_before + size >= first")
        .select(
            "view_id",
            *_SORT_BUCKET_COLUMNS,
            F.min("n_before").over(view_window).alias("n_skipped"),
        )
    )
