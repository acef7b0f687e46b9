"""Natural breaks classification of a numeric column, using one-dimensional k-means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from castmart.functions.numbers import WIDE_INTEGER, to_unscaled
from castmart.operators.distribution import COUNT_COL, value_counts
from castmart.operators.frames import get_column_scale
from castmart.runtime.scratch import pin, scratch_scope

# A block spans 2**17 possible values, so a decimal(10,4) column has at most about 150,000 blocks.
_BLOCK_BITS = 17


@dataclass(frozen=True)
class ValueClass:
    """A class covering values from ``floor`` (None for the lowest class) up to the next class."""

    floor: Decimal | None
    size: int
    mean: float | None


def find_natural_breaks(
    df: DataFrame, column: str, initial_bounds: Sequence[Decimal], max_steps: int = 200
) -> list[ValueClass]:
    """Find natural breaks by running one-dimensional k-means in exact arithmetic.

    Each iteration moves every boundary to the midpoint of the adjacent class means, rounded
    half up to the column's scale. Iteration stops on convergence, on an empty class or after
    ``max_steps``. Both ``initial_bounds`` and the result are in ascending order.
    """
    unit = Decimal(1).scaleb(-get_column_scale(df, column))
    bounds = [ceil(bound / unit) for bound in initial_bounds]
    with scratch_scope():
        range_totals = _RangeTotals(df, column)
        class_totals = range_totals.between(bounds)
        for _ in range(max_steps):
            if any(size == 0 for size, _ in class_totals):
                break
            means = [Fraction(total, size) for size, total in class_totals]
            new_bounds = [
                _round_half_up((lower + upper) / 2) for lower, upper in pairwise(means)
            ]
            if new_bounds == bounds:
                break
            bounds, class_totals = new_bounds, range_totals.between(new_bounds)
    lower_bounds = [None, *(bound * unit for bound in bounds)]
    return [
        ValueClass(
            lower_bound, size, float(total * Fraction(unit) / size) if size else None
        )
        for lower_bound, (size, total) in zip(lower_bounds, class_totals)
    ]


class _RangeTotals:
    """Exact count and sum queries over value ranges, without a Spark job per query.

    Value counts are computed once. The driver holds one subtotal per block of adjacent values
    and lazily collects a block's individual values when a boundary first falls into it.
    The size of both is bounded by the column's type rather than the row count.
    """

    def __init__(self, df: DataFrame, column: str):
        unscaled = to_unscaled(col(column), get_column_scale(df, column))
        counts = value_counts(df, [], column).filter(col(column).isNotNull())
        self._counts = pin(
            counts.select(
                shiftright(unscaled, _BLOCK_BITS).alias("block"),
                unscaled.alias("units"),
                COUNT_COL,
                (unscaled.cast(WIDE_INTEGER) * col(COUNT_COL)).alias("total"),
            )
        )
        self._blocks = _PrefixSums(
            self._counts.groupBy("block").agg(F.sum(COUNT_COL), F.sum("total"))
        )
        self._opened: dict[int, _PrefixSums] = {}

    def between(self, bounds: Sequence[int]) -> list[tuple[int, int]]:
        """Return the count and sum of each class defined by the ascending ``bounds``."""
        cumulative = [
            np.zeros(2, object),
            *map(self._below, bounds),
            self._blocks.overall,
        ]
        return [tuple(upper - lower) for lower, upper in pairwise(cumulative)]

    def _below(self, bound: int) -> np.ndarray:
        block = bound >> _BLOCK_BITS
        if block not in self._opened:
            block_counts = self._counts.filter(col("block") == block).select(
                "units", COUNT_COL, "total"
            )
            self._opened[block] = _PrefixSums(block_counts)
        return self._blocks.below(block) + self._opened[block].below(bound)


class _PrefixSums:
    """Prefix sums over a small ``key, count, sum`` DataFrame, as arbitrary-precision integers."""

    def __init__(self, subtotals: DataFrame):
        table = subtotals.toArrow().sort_by(subtotals.columns[0])
        self._keys = table[0].to_numpy()
        counts_and_sums = [[0, *map(int, table[index].to_pylist())] for index in (1, 2)]
        self._running = np.array(counts_and_sums, object).cumsum(axis=1).T
        self.overall = self._running[-1]

    def below(self, key: int) -> np.ndarray:
        return self._running[np.searchsorted(self._keys, key)]


def _round_half_up(value: Fraction) -> int:
    magnitude = floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude
