"""Build current state and SCD Type 2 history from repeated observations of entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from castmart.operators.frames import union_by_name
from castmart.operators.slices import (
    RunningAggregate,
    WindowFrame,
    split_hot_groups,
    with_running_aggregates,
)
from castmart.runtime.scratch import pin


def latest_per_group(
    df: DataFrame, by: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row in each group, as ordered by ``version_cols``.

    Partial aggregation emits one row per group from each task, so hot keys do not cause skew.
    """
    other_cols = [name for name in df.columns if name not in (*by, *version_cols)]
    latest_rows = df.groupBy(*by).agg(
        F.max(struct(*version_cols, *other_cols)).alias("_last")
    )
    return latest_rows.select(*by, "_last.*").select(*df.columns)


def versions(
    observations: DataFrame,
    key_col: str,
    time_col: str,
    removed_col: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with one row per entity and period of unchanged attributes.

    ``observations`` has one row per key and time, and is read more than once. A version starts
    when an entity is first observed, changes or reappears after a removal. Each version has a
    ``version_no``, ``valid_from`` and ``valid_to``, which is null while the version is current.
    """
    # A null state means the entity is removed or not yet observed.
    state = when(~col(removed_col), struct(*attribute_cols)).alias("state")
    regular_rows, *hot_parts = split_hot_groups(
        observations.select(key_col, time_col, state), [key_col], [time_col]
    )
    # The next step reads sliced rows twice, so materialize their changes to avoid recomputation.
    change_dfs = [
        _changes(regular_rows, key_col, time_col),
        *(pin(_changes(part, key_col, time_col)) for part in hot_parts),
    ]
    return union_by_name(
        _build_validity_periods(part, key_col, time_col) for part in change_dfs
    )


def _changes(observations: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the observations whose state differs from the previous one for the same key."""
    return (
        with_running_aggregates(
            observations,
            [key_col],
            [time_col],
            {"previous": RunningAggregate(F.max, struct(time_col, "state"))},
        )
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .drop("previous")
    )


def _build_validity_periods(
    changes: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Turn each non-null state into a numbered version, valid until the next change or removal."""
    starts_version = col("state").isNotNull()
    running_aggs = {
        "n_earlier": RunningAggregate(F.sum, starts_version.cast("long")),
        "valid_to": RunningAggregate(F.min, col(time_col), WindowFrame.AFTER),
    }
    return (
        with_running_aggregates(changes, [key_col], [time_col], running_aggs)
        .filter(starts_version)
        .select(
            key_col,
            (zeroifnull("n_earlier") + 1).alias("version_no"),
            col(time_col).alias("valid_from"),
            "valid_to",
            "state.*",
        )
    )
