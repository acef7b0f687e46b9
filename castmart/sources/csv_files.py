"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from castmart.runtime.folders import Folder
from castmart.runtime.scratch import create_scratch_folder, scratch_scope

_DIALECT = {"header": True, "escape": '"'}
# Spark's CSV writer trims whitespace by default.
_VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# With the default null marker, the reader also parses quoted empty strings as null. This marker
# consists of Unicode non-characters, so only unquoted empty fields are read as null.
_NULL_MARKER = chr(0xFFFE) + chr(0xFFFF)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files.

    Without a schema, types are inferred, which takes an extra pass. ``options`` are passed to
    Spark's reader, for example ``sep=";"`` or ``multiLine=True``.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"CSV source is missing: {path}")
    reader = spark.read.options(**{**_DIALECT, **options})
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    order: Sequence[Column | str] = (),
) -> int:
    """Overwrite the export at ``path`` and return the number of rows written.

    The output folder has one file per task or, with ``single_file``, one file sorted by ``order``.
    Strings are written verbatim, nulls as empty fields and empty strings as ``""``.
    """
    Folder(df.sparkSession, path).ensure_replaceable()
    if single_file:
        df = (
            df.repartition(1).sortWithinPartitions(*order)
            if order
            else df.repartition(1)
        )
    return _write_parts(df, path)


def write_concatenated_csv(
    df: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> int:
    """Write a single file like :func:`write_csv`, for a table that is too large for one task.

    Rows are sorted and written in parallel, then the part files are concatenated.
    """
    export_dir = Folder(df.sparkSession, path)
    export_dir.ensure_replaceable()
    with scratch_scope():
        parts_dir = create_scratch_folder(df.sparkSession, "csv")
        n_rows = _write_parts(
            df.orderBy(*order) if order else df, parts_dir.path, header=False
        )
        parts = sorted(
            parts_dir.children("part-*"), key=lambda name: int(name.split("-")[1])
        )
        write_csv(df.limit(0), path, single_file=True)
        (header_file,) = export_dir.children("part-*")
        temp_file = export_dir / "_joined"
        temp_file.write_joined(
            [export_dir / header_file, *(parts_dir / part for part in parts)]
        )
        temp_file.replace(export_dir / header_file)
    return n_rows


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`write_csv` output losslessly. Without a schema, all columns are strings."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Export is missing: {path}")
    reader = spark.read.options(
        **_DIALECT, **_VERBATIM_OPTIONS, multiLine=True, nullValue=_NULL_MARKER
    )
    return reader.csv(path, schema=schema, mode="FAILFAST", enforceSchema=False)


def _write_parts(df: DataFrame, path: str, header: bool = True) -> int:
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(**_DIALECT, **_VERBATIM_OPTIONS).csv(
        path, mode="overwrite", header=header
    )
    return observation.get["rows"]
