"""Helpers that apply vectorised functions to a column in slices to limit executor memory use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

# Approximate amount of text a task processes at a time. A single larger value is never split.
SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTOR_BLOCK_SIZE = 32


def annotate(
    df: DataFrame,
    column: str,
    compute: Callable[..., Sequence],
    schema: str,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``column``.

    Columns in ``beside`` are passed as extra arguments. No others are sent to the Python worker.
    Existing columns with the same names as the outputs are replaced.
    """
    _set_default_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            arrays = values.flatten() if beside else [values]
            for start, stop in _slice_bounds(arrays[0]):
                outputs = compute(*(array[start:stop] for array in arrays))
                yield to_record_batch(outputs, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    compute_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    new_columns = {name: col(result_column)[name] for name in spark_schema.names}
    udf_input = (
        struct(to_arrow_safe(df, column), *beside)
        if beside
        else to_arrow_safe(df, column)
    )
    return (
        df.withColumn(result_column, compute_udf(udf_input))
        .withColumns(new_columns)
        .drop(result_column)
    )


def filter_by_annotation(
    docs: DataFrame, annotator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate ``text`` with ``annotator`` and return the rows that satisfy ``condition``.

    The result has exactly the input columns, unchanged even if an annotation shares their name.
    """
    row_column = temp_column_name()
    annotated_df = annotator(docs.select("text", struct("*").alias(row_column)))
    return annotated_df.where(condition).select(f"{row_column}.*")


def map_slices(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows. Slices are sized by ``column``."""
    _set_default_batch_size(df)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches):
        return (
            to_record_batch(compute(batch), arrow_schema)
            for batch in slice_batches(batches, column)
        )

    return df.withColumn(column, to_arrow_safe(df, column)).mapInArrow(
        process_batches, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to zero or more rows. The caller must ensure group sizes are bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group):
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([to_record_batch(compute(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def sum_vectors(
    df: DataFrame,
    column: str,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``compute`` builds from each partition's slices.

    Executors aggregate the vectors in blocks, so only the total is collected to the driver.
    """
    _set_default_batch_size(df)
    value_columns = [f"n{i}" for i in range(_VECTOR_BLOCK_SIZE)]
    schema = ", ".join(["block int", *(f"{name} double" for name in value_columns)])
    arrow_schema = ddl_to_arrow_schema(schema)
    total = np.zeros((-(-length // _VECTOR_BLOCK_SIZE), _VECTOR_BLOCK_SIZE))

    def compute_blocks(batches):
        vector = compute(slice_batches(batches, column)).astype(np.float64)
        blocks = np.pad(vector, (0, -length % _VECTOR_BLOCK_SIZE)).reshape(
            -1, _VECTOR_BLOCK_SIZE
        )
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        yield to_record_batch([nonzero_ids, *blocks[nonzero_ids].T], arrow_schema)

    partial_sums = df.withColumn(column, to_arrow_safe(df, column)).mapInArrow(
        compute_blocks, schema
    )
    block_ids, *sums = (
        partial_sums.groupBy("block").sum(*value_columns).toArrow().columns
    )
    total[block_ids.to_numpy()] = np.column_stack(sums)
    return total.ravel()[:length]


def to_arrow_safe(df: DataFrame, column: str) -> Column:
    """Return an Arrow-compatible column, replacing invalid UTF-8 in strings with U+FFFD."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return make_valid_utf8(column) if is_string else col(column)


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into slices sized by ``column``."""
    return (
        batch[start:stop]
        for batch in batches
        for start, stop in _slice_bounds(batch[column])
    )


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges that each hold about ``SLICE_BYTES`` string bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def _set_default_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    At Spark's default of 64 MB, in-flight batches dominate a worker's memory usage.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
