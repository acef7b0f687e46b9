"""Small helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*null_cols).where(lit(False))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, avoiding a join."""
    return df.agg(aggregate).scalar()


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply this after all rounding."""

    def to_output_field(field: StructField) -> StructField:
        is_decimal = isinstance(field.dataType, DecimalType)
        return StructField(field.name, DoubleType()) if is_decimal else field

    return df.to(StructType([to_output_field(field) for field in df.schema]))


def get_column_scale(df: DataFrame, column: str) -> int:
    """Return the scale of a decimal column, or 0 for an integer column."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, DecimalType):
        return data_type.scale
    if isinstance(data_type, IntegralType):
        return 0
    raise TypeError(
        f"{column} is {data_type.simpleString()}, but exact statistics need a decimal or an "
        "integer column; convert it with to_score"
    )
