"""Tests for the warehouse models against hand-computed results for eleven fictional people."""

import re

import pytest

from castmart.plans import analysis, dashboard, marts, reports
from castmart.plans.marts import SummaryInputs
from castmart.plans.people import STAGING_COLUMNS, clean_people, stage
from castmart.plans.standings import enrich_people
from castmart.queries import steps
from castmart.runtime.scratch import pin
from castmart.sources.tables import PERSON_SCHEMA, RAW_PEOPLE
from tests.support import assert_same_rows, get_physical_plan

RAW_ROWS = [
    ("Cy", 1, "Acting", "Cy", 10.0),
    ("Ada", 1, "Acting", "Ada", 20.0),
    ("Bo", 2, "Acting", "Bö", 10.0),
    (" Di ", 3, "Acting", "Di", 9.9999),
    ("Ed", 2, "Acting", "江戸", 3.0),
    ("Flo", 0, "Acting", "Flo", 2.9999),
    ("Hal", 2, "Directing", "Hal", 5.0),
    ("Gil", 1, "Directing", "Gil", 5.0),
    ("Ivo", 2, "Writing", 'Ivo, "Jr"', 1.5),
    ("Jo", 0, None, None, 0.0),
    ("Ada", 1, None, "Ada", 0.5),
]


@pytest.fixture(scope="module")
def raw(frame):
    return frame(PERSON_SCHEMA, RAW_ROWS)


@pytest.fixture(scope="module")
def enriched(raw):
    return pin(enrich_people(raw))


def test_enriched_people(enriched):
    excluded_cols = ("original_name", "gender", "gender_code", "popularity_score")
    assert_same_rows(
        enriched.drop(*excluded_cols),
        [
            (1, "Ada", "Acting", False, "high", 1, 1, 1, 1.0, 1.7066, True, 6, 4),
            (2, "Bo", "Acting", True, "high", 2, 2, 1, 0.8, 0.1067, False, 6, 4),
            (3, "Cy", "Acting", False, "high", 3, 3, 2, 0.8, 0.1067, False, 6, 4),
            (4, "Di", "Acting", True, "medium", 4, 4, 1, 0.7, 0.1067, False, 6, 1),
            (5, "Gil", "Directing", False, "medium", 5, 1, 3, 0.5, 0.0, False, 2, 4),
            (6, "Hal", "Directing", False, "medium", 6, 2, 2, 0.5, 0.0, False, 2, 4),
            (7, "Ed", "Acting", True, "medium", 7, 5, 3, 0.4, -1.0133, False, 6, 4),
            (8, "Flo", "Acting", False, "low", 8, 6, 1, 0.3, -1.0133, False, 6, 2),
            (9, "Ivo", "Writing", True, "low", 9, 1, 4, 0.2, 0.0, False, 1, 4),
            (10, "Ada", "Unknown", False, "low", 10, 1, 4, 0.1, 0.7071, False, 2, 4),
            (11, "Jo", "Unknown", None, "low", 11, 2, 2, 0.0, -0.7071, False, 2, 2),
        ],
    )


def test_scores_are_stored_as_decimals(enriched):
    dtypes = dict(marts.fact_people(enriched).dtypes)
    assert dtypes["popularity_score"] == "decimal(10,4)"
    assert dtypes["popularity_percentile"] == "decimal(5,4)"
    assert dtypes["popularity_zscore_in_department"] == "decimal(8,4)"


def test_staging_and_enrichment_assign_same_surrogate_keys(raw, enriched):
    assert_same_rows(stage(raw), enriched.select(*STAGING_COLUMNS))


def test_department_stats(enriched):
    stats_by_department = {
        "Acting": (
            6,
            2,
            2,
            1,
            1,
            9.333,
            10.0,
            20.0,
            3.0,
            6.25,
            56.0,
            3,
            2,
            1,
            33.33,
            "Ada",
            20.0,
        ),
        "Directing": (
            2,
            1,
            1,
            0,
            0,
            5.0,
            5.0,
            5.0,
            5.0,
            0.0,
            10.0,
            0,
            2,
            0,
            50.0,
            "Gil",
            5.0,
        ),
        "Unknown": (
            2,
            1,
            0,
            0,
            1,
            0.25,
            0.25,
            0.5,
            0.0,
            0.354,
            0.5,
            0,
            0,
            2,
            50.0,
            "Ada",
            0.5,
        ),
        "Writing": (
            1,
            0,
            1,
            0,
            0,
            1.5,
            1.5,
            1.5,
            1.5,
            None,
            1.5,
            0,
            0,
            1,
            0.0,
            "Ivo",
            1.5,
        ),
    }
    expected = [(department, *row) for department, row in stats_by_department.items()]
    assert_same_rows(marts.department_stats(SummaryInputs.of(enriched)), expected)


@pytest.mark.parametrize("mart", marts.SUMMARY_MARTS.values())
def test_summaries_are_the_same_with_and_without_ranks(raw, enriched, mart):
    assert_same_rows(
        mart(SummaryInputs.of(clean_people(raw))),
        mart(SummaryInputs.of_everyone(enriched)),
    )


REPORTS = {
    "top list": marts.top_people,
    "gender stats": lambda df: marts.gender_stats(SummaryInputs.of(df)),
    "top by department": reports.top_by_department,
    "standouts": lambda df: analysis.standouts(df, min_zscore=0.5),
    "page": lambda df: dashboard.paginate(df, "gender").select(
        "position", *dashboard.CARD_COLUMNS
    ),
}


@pytest.mark.parametrize("report", REPORTS)
def test_reports_recompute_ranks_on_filtered_fact_table(raw, enriched, report):
    expected_df, actual_df = (
        REPORTS[report](df.filter("popularity_score < 10"))
        for df in (clean_people(raw), enriched)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_omitted_filters_exclude_no_rows(enriched):
    assert dashboard.filter_people(enriched, genders=[]).count() == len(RAW_ROWS)
    assert dashboard.filter_people(enriched, max_score=0).count() == 1
    assert dashboard.filter_people(enriched, tiers=["medium"], min_score=5).count() == 3


def test_filters_are_pushed_down_to_table_scan(enriched):
    plan = get_physical_plan(
        dashboard.filter_people(enriched, genders=["male", "female"])
    )
    assert "PushedFilters: [In(gender, [female,male])]" in plan


def test_marts_prune_unused_columns(spark, sample_dir):
    summary_inputs = SummaryInputs.of(clean_people(RAW_PEOPLE.read(spark, sample_dir)))
    plan = get_physical_plan(marts.department_gender_matrix(summary_inputs))
    scanned_cols = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    assert scanned_cols == ["gender,known_for_department,popularity"]


def test_score_statistics_use_one_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(steps.department_score_stats(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Join" not in plan and "Window" not in plan
