"""Caching for functions that build column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions that a function builds from hashable arguments.

    Each expression node costs a JVM call, which adds up in jobs with many small queries.
    Columns reference JVM objects, so the cache is also keyed by SparkContext.
    """

    @lru_cache(maxsize=32)
    def build_cached(_context: SparkContext, *args: object) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
