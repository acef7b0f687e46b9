"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several hundred classes, but the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session, or create one.

    The library works in any session. Sizing (master, memory, shuffle partitions) is left to
    ``spark-submit`` unless it is passed here.
    """
    builder = SparkSession.builder.appName("castmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()
