"""Row filters for the dashboard controls."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from castmart.functions.numbers import Number, decimal_literal


def in_facets(facets: Mapping[str, Collection[object] | None]) -> Column:
    """Build a predicate requiring a selected value in every facet, ignoring empty selections."""
    predicates = [
        col(column).isin(list(selected))
        for column, selected in facets.items()
        if selected
    ]
    return reduce(and_, predicates, lit(True))


def in_range(
    column: str, low: Number | None = None, high: Number | None = None
) -> Column:
    """Build an inclusive range predicate. None means unbounded; nulls fail any given bound."""
    meets_lower_bound = (
        lit(True) if low is None else col(column) >= decimal_literal(low)
    )
    return (
        meets_lower_bound
        if high is None
        else meets_lower_bound & (col(column) <= decimal_literal(high))
    )


def filter_by_min_size(groups: DataFrame, size_col: str, min_size: int) -> DataFrame:
    """Drop aggregated groups smaller than ``min_size``, whose statistics are not meaningful."""
    return groups.filter(col(size_col) >= min_size)
