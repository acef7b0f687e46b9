"""Registry of predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "jobs",
    "models",
    "audits",
    "reports",
    "dashboard",
    "analysis",
    "history",
    "streams",
    "estimates",
    "steps",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{module_name}")
            for module_name in _QUERY_MODULES
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
