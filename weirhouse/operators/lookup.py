"""Lookup joins against a single dimension or a declarative tree of tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.session import estimate_size_bytes, get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
# Limits on the number of hot keys per column and on how often each one's lookup row is replicated.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 512
HOT_KEY_SAMPLE_FRACTION = 0.1


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and a narrow, materialized table is within the size and row limits."""
    return _is_small(df) and df.count() <= MAX_BROADCAST_ROWS


def _is_small(df: DataFrame) -> bool:
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits, to avoid a costly shuffle of the other join side."""
    return F.broadcast(df) if fits_broadcast(df) else df


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list[int]]:
    """Return, per column, the hashes of values that may be frequent enough to fill a shuffle partition.

    This takes one pass without a shuffle. ``df`` only needs the same key distribution as the data
    joined later, and false positives do not affect join results. Inputs small enough for a single
    task are not scanned.
    """
    if _is_small(df):
        return {name: [] for name in columns}
    hashed = df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        *(F.xxhash64(name).alias(name) for name in columns)
    )
    capacity = min(4 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    return dict(zip(columns, hashed.freqItems(list(columns), 1 / capacity).first()))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    hot_keys: Collection[int] = (),
) -> DataFrame:
    """Join to a lookup table that has at most one row per key. Null keys never match.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts the table while
    it is under the session's threshold and shuffles both sides otherwise. To handle skew in that
    case, a salt is added to the join key. Rows are salted by their ``spread_by`` value if any key
    column is null, or if the hash of the first key column is in ``hot_keys``. A hot key's lookup row
    is replicated for every salt. The salt also gives both sides their own shuffle, which lets
    adaptive query execution split any remaining hot keys.
    """
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in on)
    salt_hash = f"xxhash64(`{spread_by}`)" if spread_by else "1L"
    left_salt = f"if({has_null_key}, {salt_hash}, 0L)"
    right_salt = f"if({has_null_key}, 1L, 0L)"
    if hot_keys:
        num_salts = min(2 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
        is_hot = f"xxhash64(`{on[0]}`) IN ({', '.join(f'{key}L' for key in hot_keys)})"
        left_salt = f"CASE WHEN {has_null_key} THEN {salt_hash} WHEN {is_hot} THEN pmod({salt_hash}, {num_salts}) ELSE 0L END"
        right_salt = f"explode(sequence(0L, if({is_hot}, {num_salts - 1}L, 0L)))"
    left = df.withColumn("_salt", F.expr(left_salt))
    right = lookup_df.withColumn("_salt", F.expr(right_salt))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df`` (or, with ``how="anti"``, does not).

    Keys are compared with null-safe equality.
    """
    distinct_keys = keys_df.selectExpr(
        *(f"`{name}` AS `_wanted_{name}`" for name in on)
    ).distinct()
    join_condition = " AND ".join(f"`{name}` <=> `_wanted_{name}`" for name in on)
    return df.join(distinct_keys, F.expr(join_condition), how)


@dataclass(frozen=True)
class TableTree:
    """A table and its child dimensions, keyed by role name."""

    rows: DataFrame
    branches: Mapping[str, TableTree | DataFrame] = field(default_factory=dict)


def join_tree(
    tree: TableTree,
    spread_by: str | None = None,
    hot_keys: Mapping[str, Collection[int]] | None = None,
) -> DataFrame:
    """Denormalize the root table by left-joining all its branches, without adding or dropping rows.

    At every level, a branch's columns are prefixed with ``<role>_``, and all column names it then
    shares with its parent become join keys. This supports role-playing dimensions without explicit
    join conditions. Branches must be unique on their join keys. ``hot_keys`` is the result of
    :func:`find_hot_keys` for the root table.
    """
    joined, hot_keys = tree.rows, hot_keys or {}
    for role, branch in tree.branches.items():
        lookup_df = join_tree(branch) if isinstance(branch, TableTree) else branch
        lookup_df = lookup_df.toDF(*(f"{role}_{name}" for name in lookup_df.columns))
        join_keys = [name for name in lookup_df.columns if name in tree.rows.columns]
        if not join_keys:
            raise ValueError(f"branch {role!r} shares no column name with its parent")
        join_keys.sort(key=lambda name: name not in hot_keys)
        joined = lookup(
            joined,
            lookup_df,
            join_keys,
            "left",
            spread_by or tree.rows.columns[0],
            hot_keys.get(join_keys[0], ()),
        )
    return joined
