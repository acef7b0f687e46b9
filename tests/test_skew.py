import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from castmart.operators.frames import union_by_name
from castmart.operators.skew import LookupTable, find_hot_keys
from castmart.operators.slices import (
    SLICE,
    RunningAggregate,
    WindowFrame,
    split_hot_groups,
    with_running_aggregates,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    # Two hot keys each exceed one task's share of the rows (one eighth).
    keys = ["hot"] * 40 + [None] * 25 + [f"cold {i}" for i in range(60)]
    return [
        (rng.choice(keys), time, rng.choice([None, *range(50)])) for time in range(900)
    ]


@pytest.fixture
def events(frame, rows):
    return frame("key string, time int, amount int", rows)


def test_finds_hot_keys_including_null(events, as_if_large):
    assert_same_rows(find_hot_keys(events, ["key"]), [("hot",), (None,)])
    assert find_hot_keys(events, ["time"]) is None


def test_small_lookup_is_broadcast(frame, events):
    lookup = LookupTable(frame("key string, extra int", [("hot", 1)]), ["key"])
    assert lookup.is_small
    assert "BroadcastHashJoin" in get_physical_plan(lookup.attach(events))


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    df = spark.range(30_000).withColumn("name", lit("long " * 400))
    assert not LookupTable(df, ["id"]).is_small


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_uses_salted_join_without_losing_rows(
    frame, events, rows, how, as_if_large
):
    extras = {"hot": 1, None: 2, "cold 3": 3, "unused": 4}
    joined_df = LookupTable(
        frame("key string, extra int", extras.items()), ["key"]
    ).attach(events, how)
    assert "_salt" in get_physical_plan(joined_df)
    expected = [
        (*row, extras.get(row[0])) for row in rows if how == "left" or row[0] in extras
    ]
    assert_same_rows(joined_df, expected)


def test_large_lookup_prefilters_rows_before_shuffle(frame, events, rows, as_if_large):
    keys = ["hot", None, "cold 3", "unused"]
    lookup = LookupTable(frame("key string", [(key,) for key in keys]), ["key"])
    assert_same_rows(lookup._sifted(events)[0], [row for row in rows if row[0] in keys])
    assert_same_rows(lookup.matching(events), [row for row in rows if row[0] in keys])
    assert_same_rows(
        lookup.missing(events), [row for row in rows if row[0] not in keys]
    )
    assert (
        LookupTable(frame("time long", [(5,)]), ["time"]).matching(events).count() == 1
    )


def test_running_aggregates_over_slices_match_window_functions(events, as_if_large):
    amount = col("amount")
    cold_df, hot_df = split_hot_groups(events, ["key"], ["time"])
    assert hot_df.filter("key = 'hot'").select(SLICE).distinct().count() > 3
    aggregates = {
        "before": RunningAggregate(F.sum, amount),
        "after": RunningAggregate(F.min, amount, WindowFrame.AFTER),
        "whole": RunningAggregate(F.sum, amount, WindowFrame.GROUP),
    }
    window = Window.partitionBy("key").orderBy("time")
    expected_df = events.select(
        "*",
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(amount).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    result_dfs = (
        with_running_aggregates(df, ["key"], ["time"], aggregates)
        for df in (cold_df, hot_df)
    )
    actual_df = union_by_name(df.drop(SLICE) for df in result_dfs)
    assert_same_rows(actual_df.select(*events.columns, *aggregates), expected_df)
