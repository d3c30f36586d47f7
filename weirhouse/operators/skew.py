"""Salted joins between rows and per-key data that stay parallel under key skew.

Every row gets a salt. The side with one row per key collects the salts used by that key and is
replicated only for those. Replication is therefore bounded by the group's row count, hot keys are
distributed across many tasks, and no separate pass is needed to detect skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.session import get_shuffle_partitions

MAX_SALTS = 1024


def with_group_values(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **values: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a whole group to one task.

    Only the rows of groups whose aggregates satisfy ``having`` are returned. Keys must not be null.
    ``df`` is scanned twice. The salt is derived from ``spread_by``, which should vary within a group.
    """
    salted = _add_salt(df, spread_by)
    aggregates = (value.alias(name) for name, value in values.items())
    groups = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return _join_salted(salted, groups.filter(having), keys, "inner")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, using salted keys. ``df`` is scanned twice."""
    salted = _add_salt(df, spread_by)
    salts_per_key = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    return _join_salted(salted, salts_per_key.join(lookup_df, list(keys)), keys, how)


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("short")
    )


def _join_salted(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
