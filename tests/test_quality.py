import pytest

from castmart.quality import checks
from castmart.quality.suite import Check, run_checks

SCHEMA = "rank long, size int, name string"
VALID_ROWS = [(1, 3, "a"), (2, 3, "b"), (3, 3, "")]
# Deliberately invalid: rank gaps, duplicate ranks and names, null names and a disallowed name.
INVALID_ROWS = [
    (1, 3, "a"),
    (1, 3, "a"),
    (4, 3, None),
    (9, 3, None),
    (9, 9, "z"),
    (9, 9, "z"),
]


@pytest.fixture
def suite(spark):
    return [
        Check.not_null("people", "name"),
        Check.unique("people", "rank"),
        Check.unique("people", "name"),
        Check.accepted_values("people", "name", ["a", "b", ""]),
        Check.row_count("people", 3),
        Check.rank_within_size("people", "rank", "size"),
        Check.ranks_contiguous("people", "rank"),
        Check("people", "small", "size", lambda df: df.filter("size > 5")),
    ]


def test_valid_rows_pass_every_check(spark, frame, suite):
    report = run_checks(spark, {"people": frame(SCHEMA, VALID_ROWS)}.get, suite)
    assert len(report.outcomes) == len(suite) and not report.failed


def test_invalid_rows_fail_every_check_with_expected_violation_counts(
    spark, frame, suite
):
    invalid_df = frame(SCHEMA, INVALID_ROWS)
    report = run_checks(spark, {"people": invalid_df}.get, suite)
    counts = {
        (outcome.check, outcome.column): outcome.n_failures for outcome in report.failed
    }
    ordered_counts = [counts[check.name, check.column] for check in suite]
    assert ordered_counts == [2, 2, 2, 1, 1, 2, 1, 2]
    assert ordered_counts == [check.violations(invalid_df).count() for check in suite]


def test_empty_table_fails_only_row_count_check(spark, frame, suite):
    report = run_checks(spark, {"people": frame(SCHEMA, [])}.get, suite)
    assert [str(outcome) for outcome in report.failed] == [
        "row_count on people.*: 1 failing"
    ]


def test_one_table_can_be_checked_without_reading_the_others(spark, frame, suite):
    all_checks = [*suite, Check.not_null("other", "name")]
    tables = {"other": frame(SCHEMA, INVALID_ROWS)}
    report = run_checks(spark, tables.get, all_checks, only="other")
    assert report.outcomes == [("other", "not_null", "name", 2)]
    with pytest.raises(ValueError, match="no checks for typo"):
        run_checks(spark, tables.get, all_checks, only="typo")


@pytest.mark.parametrize("repeated", [None, -(2**63), -1, 63, 64])
def test_detects_duplicate_integers_at_boundary_values(frame, repeated):
    distinct_keys = [-(2**63), *range(-130, 130), 2**63 - 1, None]
    df = frame("key long", [(key,) for key in [*distinct_keys, repeated]])
    assert checks.has_duplicate_integers(df, "key") == (repeated is not None)
