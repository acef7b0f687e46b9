"""Data dictionary for a built warehouse: each column's type, check count and value profile."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from castmart.functions.categories import decode
from castmart.operators.frames import union_by_name
from castmart.operators.inspection import profile_columns
from castmart.plans.build import LAYERS
from castmart.quality.people import standard_suite
from castmart.quality.suite import Check
from castmart.sources.warehouse import Warehouse


def build_data_dictionary(
    warehouse: Warehouse, extra_checks: Iterable[Check] = ()
) -> DataFrame:
    """Return one row per column of every table and view in the catalog. Read-only."""
    suite = [*standard_suite(), *extra_checks]

    def describe_table(layer: str, name: str, _kind: str) -> DataFrame:
        check_counts = Counter(check.column for check in suite if check.table == name)
        profile_df = profile_columns(warehouse.table(f"{layer}.{name}"))
        return profile_df.select(
            lit(name).alias("table_name"),
            *profile_df.columns[:2],
            decode(col("column_name"), check_counts, 0).alias("n_checks"),
            *profile_df.columns[2:],
        )

    objects = warehouse.objects(LAYERS)
    if not objects:
        raise FileNotFoundError(f"{warehouse.root.path} holds no warehouse")
    return union_by_name(describe_table(*entry) for entry in objects)
