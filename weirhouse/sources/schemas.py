"""Helpers for schemas declared as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

Schema = Mapping[str, str]


def strings(*names: str) -> dict[str, str]:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def get_schema(df: DataFrame) -> dict[str, str]:
    """Return a DataFrame's schema as a mapping from column name to type."""
    return {field.name: _format_data_type(field.dataType) for field in df.schema}


def _format_data_type(dtype: DataType) -> str:
    """Format a type like ``simpleString``, but with nested field names quoted."""
    if isinstance(dtype, StructType):
        return f"struct<{to_ddl({field.name: _format_data_type(field.dataType) for field in dtype})}>"
    return (
        f"array<{_format_data_type(dtype.elementType)}>"
        if isinstance(dtype, ArrayType)
        else dtype.simpleString()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame of literal values that is inlined in the plan and needs no Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
