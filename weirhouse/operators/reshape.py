"""Reshape DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters or projections.

    The optimizer inlines a regular column's expression into every filter that it pushes down. It
    does not inline generators, so a single-element ``explode`` is evaluated once per row.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def to_cells(
    df: DataFrame,
    key: str,
    version: str,
    families: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into wide-column cells, as mapped by ``{family: {qualifier: column}}``."""
    cells = [
        F.struct(
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            F.col(version).alias("version"),
            F.col(column).cast("string").alias("cell_value"),
        )
        for family, qualifiers in families.items()
        for qualifier, column in qualifiers.items()
    ]
    return df.select(F.col(key).alias("row_key"), F.inline(F.array(*cells)))


def to_chart_points(df: DataFrame, series: Column) -> DataFrame:
    """Flatten a nested map ``{x: {z: y}}`` into ``x, y, z`` rows for charting."""
    per_x = df.select(F.explode(series).alias("x", "values"))
    return per_x.select("x", F.explode("values").alias("z", "y")).select("x", "y", "z")
