"""Diff the marts of a candidate build against production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from castmart.operators.frames import union_by_name
from castmart.operators.inspection import diff_columns
from castmart.plans.build import read_marts
from castmart.sources.warehouse import Warehouse

# Join keys used to match each mart's rows across builds.
_ROW_KEYS = {
    "fct_people": ["person_name", "original_name", "gender_code", "department"],
    "dim_department_stats": ["department"],
    "dim_gender_stats": ["gender"],
    "mart_department_gender_matrix": ["department", "gender"],
    "mart_top_100": ["rank"],
    "mart_global_kpis": [],
}
# Rows with duplicate keys are matched in rank order.
_ROW_ORDER = {"fct_people": ["person_sk"]}


def compare_marts(production: Warehouse, candidate: Warehouse) -> DataFrame:
    """Report matched, removed and added rows, and changes in matched rows, per mart and column."""
    old_marts = read_marts(production)
    new_marts = read_marts(candidate)

    def diff_mart(mart: str) -> DataFrame:
        diff_df = diff_columns(
            old_marts[mart], new_marts[mart], _ROW_KEYS[mart], _ROW_ORDER.get(mart, ())
        )
        return diff_df.select(lit(mart).alias("table_name"), "*")

    return union_by_name(map(diff_mart, _ROW_KEYS))
