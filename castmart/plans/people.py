"""The person-level models: cleaned, staged and enriched people.

Every raw row is treated as one person, including duplicates. The models never drop rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct

from castmart.functions.categories import (
    band,
    categorize_score,
    decode,
    fill_null,
    membership_flag,
)
from castmart.functions.numbers import Number, to_score
from castmart.functions.reuse import built_once
from castmart.functions.text import differs, trim_spaces
from castmart.operators.ranking import (
    with_row_number,
    with_row_number_at,
    with_row_number_where,
)

SCORE = "popularity_score"
TIER = "popularity_tier"

# The source's gender codes and their labels.
GENDER_LABELS = {0: "not_specified", 1: "female", 2: "male", 3: "non_binary"}
# Gender labels in report display order.
GENDERS = ("female", "male", "non_binary", "not_specified")
UNDERREPRESENTED = ("female", "non_binary")
UNKNOWN_DEPARTMENT = "Unknown"
# Minimum score for each career level. The default is "Rising".
SENIORITY_THRESHOLDS = {"A-list": 20, "Star": 10, "Established": 3}

STAGING_COLUMNS = (
    "person_sk",
    "person_name",
    "original_name",
    "gender",
    "gender_code",
    "department",
    SCORE,
    "has_translated_name",
)
RANKING_COLUMNS = (
    "popularity_rank_overall",
    "popularity_rank_in_department",
    "popularity_rank_in_gender",
    "popularity_percentile",
    "popularity_zscore_in_department",
    "is_top_1_pct",
    "department_size",
    "gender_size",
)
ENRICHED_COLUMNS = (*STAGING_COLUMNS, TIER, *RANKING_COLUMNS)

_TIE_BREAKS = ("name", "gender", "known_for_department", "original_name")
_RANK_KEYS = tuple(f"rank_key_{field}" for field in ("popularity", *_TIE_BREAKS))


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for the high and medium tiers."""

    high: Number = 10
    medium: Number = 3

    def __post_init__(self) -> None:
        for field in ("high", "medium"):
            object.__setattr__(
                self, field, Decimal(str(getattr(self, field))).normalize()
            )
        if not (
            self.high.is_finite()
            and self.medium.is_finite()
            and self.medium <= self.high
        ):
            raise ValueError(
                "Thresholds must be finite, and medium must not exceed high"
            )

    def tier(self, score: Column) -> Column:
        return categorize_score(score, self.high, self.medium)

    def tier_sql(self) -> str:
        """Return the tier rule as a SQL expression for use in view definitions."""
        return (
            f"CASE WHEN {SCORE} >= {self.high:f} THEN 'high' "
            f"WHEN {SCORE} >= {self.medium:f} THEN 'medium' ELSE 'low' END"
        )


DEFAULT_THRESHOLDS = Thresholds()


@built_once
def person_name() -> Column:
    """Trim leading and trailing spaces from the raw display name."""
    return trim_spaces(col("name")).alias("person_name")


@built_once
def gender_label() -> Column:
    """Map the raw gender code to its label. Null and unknown codes map to ``not_specified``."""
    return decode(col("gender"), GENDER_LABELS, GENDER_LABELS[0]).alias("gender")


@built_once
def department() -> Column:
    """Return the raw department, replacing null with ``Unknown``."""
    return fill_null(col("known_for_department"), UNKNOWN_DEPARTMENT).alias(
        "department"
    )


@built_once
def score() -> Column:
    """From a raw row: the popularity as ``decimal(10,4)``."""
    return to_score(col("popularity")).alias(SCORE)


@built_once
def has_translated_name() -> Column:
    """Flag rows whose raw ``name`` and ``original_name`` differ before trimming."""
    return differs(col("name"), col("original_name")).alias("has_translated_name")


@built_once
def career_seniority() -> Column:
    """Map the cleaned score to a career level."""
    return band(col(SCORE), SENIORITY_THRESHOLDS, "Rising").alias("career_seniority")


@built_once
def is_underrepresented() -> Column:
    """Return 1 if the cleaned gender is female or non-binary, otherwise 0."""
    return membership_flag(col("gender"), UNDERREPRESENTED).alias("is_underrepresented")


def raw_rank_order() -> list[Column]:
    """Return the sort order for all rankings: popularity descending, then the other raw fields.

    Only identical rows tie, so the ranks are deterministic.
    """
    return [desc_nulls_last("popularity"), *map(asc_nulls_last, _TIE_BREAKS)]


def rank_keys(people: DataFrame) -> list[Column]:
    """Return the ascending sort keys that rank cleaned, staged or enriched people."""
    key_cols = ["person_sk"] if "person_sk" in people.columns else _RANK_KEYS
    return [col(name) for name in key_cols]


def rank_order(people: DataFrame) -> list[Column]:
    """Return the equivalent of :func:`raw_rank_order` for cleaned, staged or enriched people."""
    return [key.asc_nulls_last() for key in rank_keys(people)]


def clean_people(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean and cast the raw columns and add the tier, without a shuffle.

    The result has sort keys instead of a rank. These are enough for aggregates and top-k
    queries, which can then avoid a global sort.
    """
    return with_tier(raw.select(*cleaned_fields(), *_rank_key_fields()), thresholds)


def stage(raw: DataFrame) -> DataFrame:
    """Build the staging model: typed rows with a 1-based ``person_sk`` assigned in rank order."""
    ranked = with_row_number(raw, raw_rank_order(), "person_sk")
    return ranked.select("person_sk", *cleaned_fields())


def stage_for_scores(raw: DataFrame, target_scores: DataFrame) -> DataFrame:
    """Build a subset of the staging model that includes all rows with a score in ``target_scores``.

    This supports ad hoc lookups of a few surrogate keys without a global sort.
    """
    negated_scores = target_scores.select(-col(SCORE))
    ranked = with_row_number_at(
        raw, raw_rank_order(), "person_sk", -score(), negated_scores
    )
    return ranked.select("person_sk", *cleaned_fields())


def stage_where(raw: DataFrame, condition: Column) -> DataFrame:
    """Return people whose cleaned fields match ``condition``, with their tier and ``person_sk``."""
    # Sort only the raw fields and the match flag, then clean the few matching rows again.
    cleaned = with_tier(raw.select(struct("*").alias("raw"), *cleaned_fields()))
    flagged = cleaned.select("raw.*", condition.alias("is_chosen"))
    ranked = with_row_number_where(
        flagged, raw_rank_order(), "person_sk", col("is_chosen")
    )
    return with_tier(ranked.select("person_sk", *cleaned_fields()))


def with_tier(
    people: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the popularity tier, derived from the score column."""
    return people.withColumn(TIER, thresholds.tier(col(SCORE)))


@built_once
def cleaned_fields() -> tuple[Column, ...]:
    """Return expressions that derive every staging column except ``person_sk`` from a raw row."""
    return (
        person_name(),
        trim_spaces(col("original_name")).alias("original_name"),
        gender_label(),
        col("gender").alias("gender_code"),
        department(),
        score(),
        has_translated_name(),
    )


@built_once
def _rank_key_fields() -> tuple[Column, ...]:
    sort_keys = (-col("popularity"), *map(col, _TIE_BREAKS))
    return tuple(key.alias(name) for key, name in zip(sort_keys, _RANK_KEYS))
