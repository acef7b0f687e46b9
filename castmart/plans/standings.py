"""Per-person ranks, percentile, z-score, top 1% flag and group sizes.

This is the expensive part of enrichment, and none of it depends on the tier thresholds. Rows
are shuffled once and written once, as sorted range partitions (slices). Everything else is stored
in three small lookup tables that are joined at read time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from castmart.operators.distribution import (
    group_mean_stddev,
    roll_up_counts,
    percentiles,
    value_counts,
    zscore_sql,
)
from castmart.operators.ranking import RowNumberSpec, slice_offsets, with_slice_ids
from castmart.operators.skew import LookupTable
from castmart.operators.slices import SLICE, partition_by_range, choose_slice_count
from castmart.plans.people import (
    DEFAULT_THRESHOLDS,
    ENRICHED_COLUMNS,
    SCORE,
    STAGING_COLUMNS,
    TIER,
    Thresholds,
    cleaned_fields,
    department,
    raw_rank_order,
    score,
)
from castmart.runtime.scratch import pin
from castmart.runtime.threads import run_concurrently

SLICES = "people_slices"
OFFSETS = "slice_offsets"
PERCENTILES = "percentiles"
NORMS = "norms"
# Lookup tables and the keys that join each one to the slices.
LOOKUP_TABLES = {
    OFFSETS: (SLICE, "department", "gender"),
    PERCENTILES: (SCORE,),
    NORMS: ("department",),
}

_NUMBERINGS = (
    RowNumberSpec("person_sk", size="n_people"),
    RowNumberSpec("popularity_rank_in_department", ["department"], "department_size"),
    RowNumberSpec("popularity_rank_in_gender", ["gender"], "gender_size"),
)
_ROW_NUMBER_EXPRS = {name: f"{name} + _{name}_shift" for name, _, _ in _NUMBERINGS}
_ZSCORE_EXPR = zscore_sql(SCORE, 4)
_COLUMN_EXPRS = _ROW_NUMBER_EXPRS | {
    # Rounding preserves score order, so the surrogate key is also the overall rank.
    "popularity_rank_overall": _ROW_NUMBER_EXPRS["person_sk"],
    "popularity_zscore_in_department": (
        f"if(abs({_ZSCORE_EXPR}) >= 9999.99995, raise_error('A z-score does not fit decimal(8,4)'), "
        f"CAST({_ZSCORE_EXPR} AS decimal(8,4)))"
    ),
    "is_top_1_pct": f"{_ROW_NUMBER_EXPRS['person_sk']} <= ceil(n_people * 0.01)",
}


def rank_people(raw: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> None:
    """Compute the slices and the three lookup tables.

    ``store`` writes a DataFrame under the given name and returns the stored table.
    """
    spark = raw.sparkSession

    def compute_ranks() -> None:
        partitioned = partition_by_range(raw, raw_rank_order(), choose_slice_count(raw))
        people = with_slice_ids(
            partitioned.select(SLICE, *cleaned_fields()), _NUMBERINGS
        )
        store(OFFSETS, slice_offsets(store(SLICES, people), _NUMBERINGS))

    def compute_score_stats() -> None:
        counts = pin(
            value_counts(raw.select(department(), score()), ["department"], SCORE)
        )
        overall_counts = roll_up_counts(counts, [], SCORE)
        run_concurrently(
            spark,
            lambda: store(
                PERCENTILES, percentiles(overall_counts, SCORE, "popularity_percentile")
            ),
            lambda: store(NORMS, group_mean_stddev(counts, ["department"], SCORE)),
        )

    run_concurrently(spark, compute_ranks, compute_score_stats)


def enrich_people(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the intermediate model: staged people with their tier and ranking columns."""
    tables: dict[str, DataFrame | LookupTable] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        if name == SLICES:
            return tables.setdefault(name, pin(df))
        return tables.setdefault(name, LookupTable(df, LOOKUP_TABLES[name])).table

    rank_people(raw, store)
    people = tables[SLICES]
    for name in LOOKUP_TABLES:
        people = tables[name].attach(people)
    return people.selectExpr(*_select_list(ENRICHED_COLUMNS, thresholds))


def staging_sql(namespace: str, broadcast_tables: Collection[str]) -> str:
    """Return the staging model SQL over the stored tables, broadcasting ``broadcast_tables``."""
    return _joined_sql(
        _select_list(STAGING_COLUMNS), namespace, [OFFSETS], broadcast_tables
    )


def enriched_sql(
    namespace: str, broadcast_tables: Collection[str], thresholds: Thresholds
) -> str:
    """Return the enriched model SQL over the stored tables, broadcasting ``broadcast_tables``."""
    return _joined_sql(
        _select_list(ENRICHED_COLUMNS, thresholds),
        namespace,
        LOOKUP_TABLES,
        broadcast_tables,
    )


def _select_list(
    columns: Collection[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[str]:
    exprs = _COLUMN_EXPRS | {TIER: thresholds.tier_sql()}
    return [f"{exprs[name]} AS {name}" if name in exprs else name for name in columns]


def _joined_sql(
    select_exprs: list[str],
    namespace: str,
    lookup_tables: Collection[str],
    broadcast_tables: Collection[str],
) -> str:
    def build_join_clause(table: str) -> str:
        join_keys = LOOKUP_TABLES[table]
        aliased_keys = ", ".join(f"{key} AS {table}_{key}" for key in join_keys)
        join_condition = " AND ".join(f"{key} <=> {table}_{key}" for key in join_keys)
        subquery = f"SELECT {aliased_keys}, * EXCEPT ({', '.join(join_keys)}) FROM {namespace}.{table}"
        return f"LEFT JOIN ({subquery}) {table} ON {join_condition}"

    hints = "".join(
        f"/*+ BROADCAST({table}) */ "
        for table in lookup_tables
        if table in broadcast_tables
    )
    joins = "\n".join(map(build_join_clause, lookup_tables))
    return (
        f"SELECT {hints}{', '.join(select_exprs)}\nFROM {namespace}.{SLICES}\n{joins}"
    )
