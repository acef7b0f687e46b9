"""Export the marts as CSV for dashboard tools and compute control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castmart.operators.frames import union_by_name
from castmart.plans.build import read_marts
from castmart.plans.marts import MARTS
from castmart.runtime.folders import Folder
from castmart.runtime.threads import map_concurrently
from castmart.sources.csv_files import read_export
from castmart.sources.releases import Release
from castmart.sources.warehouse import Warehouse

# The row order that consumers of each export expect.
_EXPORT_SORT_ORDER = {
    "fct_people": ["person_sk"],
    "mart_top_100": ["rank"],
    "dim_department_stats": ["-n_people", "department"],
    "dim_gender_stats": ["-n_people", "gender"],
    "mart_department_gender_matrix": ["department", "gender"],
}
_SCORE_COLUMNS = (
    "popularity",
    "popularity_score",
    "avg_popularity",
    "avg_popularity_score",
)
_NAME_COLUMNS = ("person_name", "top_person_name")


def export_name(mart: str) -> str:
    """Return the name of a mart's export file, or of the part-file directory for the fact table."""
    return f"{mart}.csv"


def stage_marts(
    marts: Mapping[str, DataFrame], release: Release, single_file: bool = False
) -> dict[str, int]:
    """Stage marts in a release and return the row count of each.

    With ``single_file``, the fact table's per-task part files are merged into one.
    """

    def stage_mart(mart: str) -> int:
        sort_order = [expr(key) for key in _EXPORT_SORT_ORDER.get(mart, [])]
        if mart == "fct_people":
            return release.add_parts(
                export_name(mart), marts[mart], single_file, sort_order
            )
        return release.add_file(export_name(mart), marts[mart], sort_order)

    return map_concurrently(release.folder.spark, stage_mart, marts)


def export_marts(
    warehouse: Warehouse, export_dir: str, single_file: bool = False
) -> dict[str, int]:
    """Publish the stored marts without data quality checks and return the row count of each."""
    marts = read_marts(warehouse)
    release = Release(Folder(warehouse.spark, export_dir))
    row_counts = stage_marts(marts, release, single_file)
    release.publish()
    return row_counts


def read_exported_marts(warehouse: Warehouse, export_dir: str) -> dict[str, DataFrame]:
    """Read the exports using the schemas of the stored marts, skipping any that are missing."""
    locations = {
        mart: Folder(warehouse.spark, export_dir) / export_name(mart) for mart in MARTS
    }
    return {
        mart: read_export(warehouse.spark, locations[mart].path, df.schema)
        for mart, df in read_marts(warehouse).items()
        if locations[mart].exists()
    }


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each mart's row count, column count, score sum and total name length.

    The totals of a stored mart and its export match if no data was lost during the export.
    """

    def find_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
        return next((name for name in candidates if name in df.columns), "NULL")

    return union_by_name(
        df.selectExpr(
            f"'{mart}' AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            f"double(sum({find_column(df, _SCORE_COLUMNS)})) AS score_total",
            f"zeroifnull(sum(length({find_column(df, _NAME_COLUMNS)}))) AS name_chars",
        )
        for mart, df in tables.items()
    )
