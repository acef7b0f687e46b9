"""Data series for the nine standard charts, as a single long-format table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, posexplode

from castmart.operators.distribution import histogram
from castmart.operators.frames import union_by_name
from castmart.operators.ranking import with_position
from castmart.plans import reports
from castmart.plans.people import GENDERS, SCORE, TIER
from castmart.runtime.threads import map_concurrently


def chart_series(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``chart`` and ``position``, with its ``label`` and ``value``.

    Only the marts are read, so the charts are always consistent with the exports.
    """

    def build_series(chart_id: int) -> DataFrame:
        mart, report_fn, label_col, value_col = _CHARTS[chart_id]
        return report_fn(marts[mart]).selectExpr(
            f"{chart_id} AS chart",
            "bigint(position) AS position",
            f"string({label_col}) AS label",
            f"double({value_col}) AS value",
        )

    return union_by_name(
        map_concurrently(
            marts["fct_people"].sparkSession, build_series, _CHARTS
        ).values()
    )


def _leaderboard_series(top_people: DataFrame) -> DataFrame:
    return reports.leaderboard(top_people).withColumnRenamed("rank", "position")


def _gender_series(genders: DataFrame) -> DataFrame:
    return with_position(genders, ["gender"])


def _histogram_series(people: DataFrame) -> DataFrame:
    return histogram(people, SCORE).withColumn("position", col("bin") + 1)


def _heatmap_series(matrix: DataFrame) -> DataFrame:
    cells_df = reports.department_gender_pivot(matrix).select(
        "position", "department", posexplode(array(*GENDERS)).alias("across", "n")
    )
    gender_index = col("across")
    return cells_df.select(
        ((col("position") - 1) * len(GENDERS) + gender_index + 1).alias("position"),
        concat("department", lit("|"), lit(list(GENDERS))[gender_index]).alias("cell"),
        "n",
    )


def _top_by_gender_series(people: DataFrame) -> DataFrame:
    top_ten_df = reports.top_by_gender(people.filter("popularity_rank_in_gender <= 10"))
    return with_position(top_ten_df, ["gender", "position"])


# Chart ID -> (source mart, report function, label column, value column).
_CHARTS = {
    1: ("mart_top_100", _leaderboard_series, "label", SCORE),
    2: ("dim_department_stats", reports.departments_by_size, "department", "n_people"),
    3: ("dim_gender_stats", _gender_series, "gender", "n_people"),
    4: (
        "dim_department_stats",
        reports.departments_by_avg,
        "department",
        "avg_popularity",
    ),
    5: ("dim_department_stats", reports.diversity_ranking, "department", "pct_female"),
    6: ("fct_people", _histogram_series, "bin", "n"),
    7: ("mart_department_gender_matrix", _heatmap_series, "cell", "n"),
    8: ("fct_people", reports.tier_summary, TIER, "n"),
    9: ("fct_people", _top_by_gender_series, "label", SCORE),
}
