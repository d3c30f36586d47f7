"""Gapless row numbering for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Number the rows from ``start`` in global sort order, without moving them to a single partition.

    Rows are range-partitioned, sorted and tagged with their position within the partition.
    Materializing them keeps those positions stable across retries. The cumulative row counts, one
    per shuffle partition, then give each partition's starting offset.
    """
    ordered = df.orderBy(*order_by).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    materialized = materialize(ordered, "numbered")
    partition_id = f"int(shiftright(_position, {POSITION_BITS}))"
    row_counts = dict(materialized.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = F.expr(
        f"{partition_offset} + (_position & {(1 << POSITION_BITS) - 1})"
    )
    return materialized.withColumn(output_col, row_number).drop("_position")


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1
