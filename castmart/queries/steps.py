"""Individual model steps, for inspecting a single rule or metric without building a mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from castmart.operators import aggregates
from castmart.operators.distribution import moment_stats, with_percentile, with_zscore
from castmart.operators.filters import filter_by_min_size
from castmart.operators.frames import decimals_as_doubles
from castmart.operators.ranking import with_row_number, with_top_fraction
from castmart.plans import marts, people, reports
from castmart.plans.build import RAW, REJECTS, load
from castmart.plans.dashboard import CARD_COLUMNS
from castmart.plans.people import SCORE, TIER
from castmart.queries.inputs import (
    load_summary_inputs,
    cleaned_people,
    department_scores,
    aggregate_by_department,
)
from castmart.sources.deliveries import Delivery
from castmart.sources.tables import CSV_LINES, RAW_PEOPLE
from castmart.sources.warehouse import Warehouse, publish_temp_view


def raw_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full loads and return the raw table. The second load overwrites the first."""
    warehouse = Warehouse.in_scratch(spark)
    load(warehouse, Delivery.from_lines(CSV_LINES.read(spark, data_dir)))
    return load(warehouse, Delivery.from_records(RAW_PEOPLE.read(spark, data_dir)))


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``cleaned_people`` view and query it for headcounts by department and tier."""
    publish_temp_view(
        cleaned_people(spark, data_dir).select(*CARD_COLUMNS, TIER), "cleaned_people"
    )
    return spark.sql(
        f"SELECT department, {TIER}, count(*) AS n_people FROM cleaned_people GROUP BY ALL"
    )


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned people to a staging table and read it back by name."""
    cleaned_df = cleaned_people(spark, data_dir).select(*CARD_COLUMNS, TIER)
    stored_df = Warehouse.in_scratch(spark).store(
        "main_staging.cleaned_people", cleaned_df
    )
    return decimals_as_doubles(stored_df)


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and list the catalog's raw and rejects tables with their sizes."""
    warehouse = Warehouse.in_scratch(spark)
    load(warehouse, Delivery.from_lines(CSV_LINES.read(spark, data_dir)))
    return warehouse.inventory(name.partition(".")[0] for name in (RAW, REJECTS))


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's display and original names with whitespace trimmed."""
    return cleaned_people(spark, data_dir).select("person_name", "original_name")


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by gender code and its decoded label."""
    return _headcounts(cleaned_people(spark, data_dir), "gender_code", "gender")


def fill_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by raw department value and the cleaned department it maps to."""
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    return _headcounts(raw_df, "known_for_department", people.department())


def cast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw popularity value with its rounded score."""
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    return decimals_as_doubles(raw_df.select("popularity", people.score()))


def translated_name_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's raw display and original names with the translated-name flag."""
    raw_df = RAW_PEOPLE.read(spark, data_dir)
    return raw_df.select("name", "original_name", people.has_translated_name())


def popularity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's score and popularity tier."""
    return _select_person_columns(cleaned_people(spark, data_dir), SCORE, TIER)


def career_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's score and career seniority."""
    return _select_person_columns(
        cleaned_people(spark, data_dir), SCORE, people.career_seniority()
    )


def underrepresented_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's gender and underrepresented flag."""
    return _select_person_columns(
        cleaned_people(spark, data_dir), "gender", people.is_underrepresented()
    )


def display_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's department and chart label."""
    return _select_person_columns(
        cleaned_people(spark, data_dir), "department", reports.person_label()
    )


def parity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parity band and gap to parity for every department, regardless of size."""
    shares = aggregate_by_department(spark, data_dir, marts.pct_female())
    return decimals_as_doubles(reports.with_parity(shares))


def min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments with at least five people."""
    return filter_by_min_size(
        aggregate_by_department(spark, data_dir, marts.n_people()), "n_people", 5
    )


def department_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount, in total and by gender."""
    return aggregate_by_department(
        spark, data_dir, marts.n_people(), *marts.gender_counts()
    )


def department_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max, min, standard deviation and sum of scores per department."""
    people_df = cleaned_people(spark, data_dir)
    return decimals_as_doubles(
        moment_stats(people_df, ["department"], SCORE, "popularity")
    )


def department_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's exact median score."""
    stats = department_scores(spark, data_dir)
    return decimals_as_doubles(stats.select("department", "median_popularity"))


def department_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount by tier."""
    return aggregate_by_department(spark, data_dir, *marts.tier_counts())


def department_pct_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of women in each department."""
    return decimals_as_doubles(
        aggregate_by_department(spark, data_dir, marts.pct_female())
    )


def department_top_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top-ranked person and their score."""
    top_score = F.round(F.max(SCORE), 3).alias("top_person_popularity")
    leaders = marts.leaders(cleaned_people(spark, data_dir), "department")
    return decimals_as_doubles(
        leaders.join(aggregate_by_department(spark, data_dir, top_score), "department")
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's headcount and percentage of the total."""
    counts = _headcounts(cleaned_people(spark, data_dir), "gender")
    return decimals_as_doubles(
        counts.withColumn("pct_of_total", aggregates.share("n_people"))
    )


def share_within_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's headcount and share within each department."""
    matrix = marts.department_gender_matrix(load_summary_inputs(spark, data_dir))
    return decimals_as_doubles(matrix.drop("avg_popularity"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows unchanged, plus the surrogate key assigned in staging."""
    return with_row_number(
        RAW_PEOPLE.read(spark, data_dir), people.raw_rank_order(), "person_sk"
    )


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's overall popularity rank."""
    return _ranked(spark, data_dir, "popularity_rank_overall")


def rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's popularity rank within their department."""
    return _ranked(
        spark, data_dir, "popularity_rank_in_department", people.department()
    )


def rank_in_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's popularity rank within their gender."""
    return _ranked(spark, data_dir, "popularity_rank_in_gender", people.gender_label())


def score_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's score and its exact percentile."""
    output_col = "popularity_percentile"
    return _select_person_columns(
        with_percentile(cleaned_people(spark, data_dir), SCORE, output_col),
        SCORE,
        output_col,
    )


def zscore_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's score and its z-score within their department."""
    output_col = "popularity_zscore_in_department"
    scored_df = with_zscore(
        cleaned_people(spark, data_dir), ["department"], SCORE, output_col
    )
    return _select_person_columns(scored_df, "department", SCORE, output_col)


def top_percent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's overall rank and whether it is in the top 1%."""
    ranked_df = rank_overall(spark, data_dir)
    return with_top_fraction(ranked_df, "popularity_rank_overall", "is_top_1_pct")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with the headcounts for their department and their gender."""
    people_df = enriched_df = cleaned_people(spark, data_dir)
    for key in ("department", "gender"):
        enriched_df = aggregates.group_sizes(people_df, [key], f"{key}_size").attach(
            enriched_df
        )
    return _select_person_columns(
        enriched_df, "department", "gender", "department_size", "gender_size"
    )


def _select_person_columns(people_df: DataFrame, *columns: Column | str) -> DataFrame:
    return decimals_as_doubles(people_df.select("person_name", *columns))


def _headcounts(people_df: DataFrame, *group_by: Column | str) -> DataFrame:
    return people_df.groupBy(*group_by).agg(count("*").alias("n_people"))


def _ranked(
    spark: SparkSession, data_dir: str, rank_col: str, *partition_by: Column
) -> DataFrame:
    ranked_df = with_row_number(
        RAW_PEOPLE.read(spark, data_dir),
        people.raw_rank_order(),
        rank_col,
        partition_by,
    )
    return decimals_as_doubles(
        ranked_df.select(people.person_name(), *partition_by, people.score(), rank_col)
    )
