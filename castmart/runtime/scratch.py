"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on an executor, so a job that reads it survives the loss of any of them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from castmart.runtime.folders import Folder, ManagedFolder

_local_root_lock = Lock()
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_active_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a unique folder in shared scratch space. ``label`` only makes its name readable."""
    folder = ManagedFolder.claim(
        _shared_root(spark) / f"castmart-{label}-{uuid.uuid4().hex}"
    )
    scoped_folders = _active_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def pin(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch space and read it back.

    This truncates the lineage, and downstream reads still get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "pin")).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    Use it around work that stores its results elsewhere, such as a build or a micro-batch.
    """
    scoped_folders: list[ManagedFolder] = []
    token = _active_scope.set(scoped_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if root := spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return Folder(spark, root)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    with _local_root_lock:
        return Folder(spark, f"file://{_local_root().name}")


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="castmart-")
