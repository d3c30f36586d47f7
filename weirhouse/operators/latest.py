"""Deduplicate rows by keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row for each key, according to the ``order_by`` columns.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Like a
    partial aggregate, this reduces a hot key to one row per task before the shuffle; unlike
    ``max_by`` over a struct, it still allows unused columns to be pruned.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter("_age = 1").drop("_age")
