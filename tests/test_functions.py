import csv
import io
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, transform

from castmart.functions.categories import (
    categorize_score,
    decode,
    fill_null,
    membership_flag,
)
from castmart.functions.csv import is_well_quoted, split_fields, unquote
from castmart.functions.dates import week_of
from castmart.functions.names import name_key
from castmart.functions.numbers import (
    decimal_literal,
    top_row_count,
    rounded_ratio,
    to_score,
)
from castmart.functions.text import contains_text, label, trim_spaces
from castmart.plans.people import SCORE, Thresholds
from tests.support import round_half_up

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that evaluates a column expression over a list of values."""

    def evaluate_expression(expression, type_name, values):
        df = frame(f"x {type_name}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate_expression


def test_trim_removes_only_space_separators(evaluate):
    padded = [
        "  a b ",
        "\N{NO-BREAK SPACE} a b\N{IDEOGRAPHIC SPACE}",
        "\N{OGHAM SPACE MARK}a b",
    ]
    unchanged = ["\ta\n", "\N{ZERO WIDTH SPACE}a", "", None]
    assert (
        evaluate(trim_spaces, "string", padded + unchanged) == ["a b"] * 3 + unchanged
    )


def test_search_is_literal_and_ignores_only_case(evaluate):
    result = evaluate(
        lambda x: contains_text(x, lit("É%")), "string", ["é%", "e%", "éa", None]
    )
    assert result == [True, False, False, None]


def test_label_is_null_when_name_is_null(evaluate):
    assert evaluate(lambda x: label(x, lit("Art")), "string", ["Bo", None]) == [
        "Bo (Art)",
        None,
    ]


def test_scores_round_decimal_representation_half_away_from_zero(evaluate):
    scores = evaluate(to_score, "double", [0.00015, -0.00015, 2.99995, 2.99994, None])
    assert scores == [*map(Decimal, ("0.0002", "-0.0002", "3", "2.9999")), None]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("value", [999_999.99995, float("nan")])
def test_to_score_raises_on_overflow_or_nan(spark, evaluate, ansi, value):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException, match=r"does not fit decimal\(10,4\)"):
            evaluate(to_score, "double", [value])
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)), min_size=40
    )
)
@example([(1, 2000), (-1, 2000), (1005, 10_000), (499_999_999, 10**12)])
def test_rounded_ratio_matches_exact_arithmetic(frame, pairs):
    result = frame("a long, b long", pairs).select(rounded_ratio(col("a"), col("b"), 3))
    assert [row[0] for row in result.collect()] == [
        round_half_up(Fraction(a, b), 3) for a, b in pairs
    ]


def test_rounded_ratio_is_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(lambda x: rounded_ratio(lit(1), x, 2), "long", [0, None]) == [
        None,
        None,
    ]


def test_top_row_count_avoids_floating_point_error(evaluate):
    assert evaluate(
        lambda x: top_row_count(x, decimal_literal(0.07)), "long", [100, 101, 0]
    ) == [7, 8, 0]


def test_tier_thresholds_are_inclusive(evaluate):
    scores = [*map(Decimal, ("10", "9.9999", "3", "2.9999")), None]
    tiers = evaluate(categorize_score, "decimal(10,4)", scores)
    assert tiers == ["high", "medium", "medium", "low", "low"]


def test_tier_sql_matches_column_expression(frame):
    thresholds = Thresholds(100, "2.5")
    scores = [
        (None,),
        *((Decimal(text),) for text in ("100", "99.9999", "2.5", "2.4999")),
    ]
    tiers = frame(f"{SCORE} decimal(10,4)", scores).select(
        thresholds.tier(col(SCORE)), expr(thresholds.tier_sql())
    )
    assert all(column_tier == sql_tier for column_tier, sql_tier in tiers.collect())


def test_rejects_medium_threshold_above_high():
    with pytest.raises(ValueError, match="must not exceed"):
        Thresholds(high=2, medium=3)


def test_category_functions_handle_nulls(evaluate):
    assert evaluate(lambda x: decode(x, {1: "a"}, "z"), "int", [1, 9, None]) == [
        "a",
        "z",
        "z",
    ]
    assert evaluate(lambda x: fill_null(x, "z"), "string", ["", None]) == ["", "z"]
    assert evaluate(
        lambda x: membership_flag(x, ["a"]), "string", ["a", "b", None]
    ) == [1, 0, 0]


def test_weeks_start_on_monday_at_midnight(evaluate):
    timestamps = [datetime(2024, 1, 7, 23, 59, 59, 999_999), datetime(2024, 1, 8)]
    assert evaluate(week_of, "timestamp_ntz", timestamps) == [
        date(2024, 1, 1),
        date(2024, 1, 8),
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.text(' ,"\\aé\t\N{LINE SEPARATOR}'), min_size=2), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_standard_csv_writer_output(evaluate, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().split("\r\n")[:-1]
    fields = evaluate(lambda x: transform(split_fields(x), unquote), "string", lines)
    assert fields == [[field or None for field in record] for record in records]
    assert all(evaluate(is_well_quoted, "string", lines))


def test_name_key_matches_spelling_variants_but_not_distinct_names(evaluate):
    # All names are fictional.
    variants = [
        "Zoe d'Orsinn",
        "ZOË D’ØRSIN",
        "\tdOrsin,  Zoe\N{COMBINING DIAERESIS} ",
        'Zoe "Zo" Dorsin',
    ]
    distinct_names = ["Zoe Dorsin, Jr.", "Zoe Dorsen", "Зоя Дорсин"]
    assert len(set(evaluate(name_key, "string", variants))) == 1
    assert len(set(evaluate(name_key, "string", variants + distinct_names))) == 1 + len(
        distinct_names
    )
    assert evaluate(name_key, "string", ["", " - ", None]) == [None] * 3
