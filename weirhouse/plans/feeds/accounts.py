"""Change data capture (CDC) for the account database: row changes, version history and replica drift."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.dates import iso_seconds
from weirhouse.functions.text import bit_positions
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import lookup
from weirhouse.operators.ordered import (
    KeyOrder,
    lead_struct,
    forward_fill,
    lag_struct,
    running_sum,
)
from weirhouse.sources.schemas import Schema, union_all
from weirhouse.sources.scratch import materialize
from weirhouse.sources.tables import ACCOUNT_ROW_SCHEMA, read_table

ACCOUNT_TABLE = "WxAccountTable"
ACCOUNT_KEY = ("openid",)
# Pseudo-type for integer bitmask columns; all other columns are declared with a Spark type.
BITS_TYPE = "bits"
ACCOUNT_COLUMNS = {**ACCOUNT_ROW_SCHEMA, "active_bits": BITS_TYPE}
VALUE_COLUMNS = list(ACCOUNT_COLUMNS)

# The target database cannot distinguish null from '', so both are written as this sentinel.
NIL = "nil"

# Within an event, deletes precede inserts, which matches the alphabetical order of ``op``.
CHANGE_ORDER = ["log_pos", "op", "image_no"]

TABLE_MAP = "TABLE_MAP"
ROW_EVENTS = ("WRITE_ROWS", "UPDATE_ROWS", "DELETE_ROWS")
# Maximum number of table ids to push down as a scan filter; pushdown does not affect the result.
MAX_PUSHED_IDS = 10_000
_TEXT_FORMATTERS = {
    "timestamp_ntz": iso_seconds,
    "timestamp": iso_seconds,
    BITS_TYPE: bit_positions,
}


def format_image_columns(columns: Schema) -> list[Column]:
    """Format the declared columns of a change's ``image`` as strings for the target database."""

    def format_column(name: str, dtype: str) -> Column:
        value = F.col("image")[name]
        formatted = (
            _TEXT_FORMATTERS[dtype](value)
            if dtype in _TEXT_FORMATTERS
            else F.nullif(value.cast("string"), F.lit(""))
        )
        return F.coalesce(formatted, F.lit(NIL)).alias(name)

    return [format_column(name, dtype) for name, dtype in columns.items()]


def extract_table_changes(events: DataFrame, table_names: Collection[str]) -> DataFrame:
    """Extract the given tables' deletes and inserts with their row ``image``; an update yields one of each.

    Row events carry only a table id, and ids are reused, so the table name comes from the latest
    preceding TABLE_MAP event for that id. The log is usually skewed towards one id, hence the
    sliced ordering, which also makes duplicate events adjacent for deduplication.
    """
    is_table_map = F.col("event_type") == TABLE_MAP
    events = events.filter(
        F.isnotnull("table_id") & F.col("event_type").isin(TABLE_MAP, *ROW_EVENTS)
    )
    mapped_ids = (
        events.filter(is_table_map & F.col("table_name").isin(*table_names))
        .select("table_id")
        .distinct()
    )
    if len(ids := mapped_ids.head(MAX_PUSHED_IDS + 1)) <= MAX_PUSHED_IDS:
        events = events.filter(F.col("table_id").isin([table_id for table_id, in ids]))
    order = KeyOrder.sliced(events, ["table_id"], ["log_pos"])
    qualified_name = F.when(is_table_map, F.struct("db_name", "table_name"))
    unpivot_expr = """stack(2,
        'delete', if(event_type != 'WRITE_ROWS', pair.old_row, NULL),
        'insert', if(event_type != 'DELETE_ROWS', pair.new_row, NULL)) AS (op, image)"""
    return (
        order.scan(
            events, mapped=forward_fill(qualified_name), before=lag_struct("log_pos")
        )
        .filter(
            F.col("mapped.table_name").isin(*table_names)
            & ~is_table_map
            & F.expr("before.log_pos != log_pos")
        )
        .selectExpr(
            "log_pos",
            "event_type",
            "mapped.*",
            "posexplode(images) AS (position, pair)",
        )
        .selectExpr(
            "log_pos", "position + 1 AS image_no", "db_name", "table_name", unpivot_expr
        )
        .filter("image IS NOT NULL")
    )


def extract_row_changes(
    events: DataFrame,
    table_name: str = ACCOUNT_TABLE,
    columns: Schema = ACCOUNT_COLUMNS,
) -> DataFrame:
    """Extract one table's deletes and inserts, with its declared columns formatted as strings."""
    return extract_table_changes(events, [table_name]).select(
        "log_pos", "image_no", "op", "db_name", *format_image_columns(columns)
    )


def apply_whole_row_changes(
    changes: DataFrame,
    previous_state: DataFrame | None = None,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Apply changes by whole-row matching, counting each distinct row's inserts since its last delete.

    ``previous_state`` holds the ``copies`` from before the changes. Deleted rows are returned with 0 copies.
    """
    deletes = (
        changes.filter("op = 'delete'")
        .groupBy(*columns)
        .agg(F.max("log_pos").alias("deleted_at"))
    )
    increments = changes.selectExpr(
        *columns, "log_pos", "if(op = 'insert', 1L, 0L) AS copies"
    )
    if previous_state is not None:
        increments = union_all([increments, previous_state])
    copies_expr = (
        "sum(if(deleted_at IS NULL OR log_pos >= deleted_at, copies, 0)) AS copies"
    )
    return (
        lookup(increments, deletes, columns).groupBy(*columns).agg(F.expr(copies_expr))
    )


def drop_null_keys(changes: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Drop rows where any key column is null or the ``NIL`` sentinel."""
    return changes.filter(" AND ".join(f"{key} != '{NIL}'" for key in keys))


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Return the latest change per key; the key has a current row if that change is an insert."""
    return get_latest_per_key(drop_null_keys(changes, keys), keys, *CHANGE_ORDER)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build one version per insert, valid until the account's next change; ``changes`` should be materialized."""
    changes = drop_null_keys(changes)
    order = KeyOrder.sliced(changes, ACCOUNT_KEY, CHANGE_ORDER)
    return (
        order.scan(
            changes,
            version_no=running_sum(F.expr("int(op = 'insert')")),
            next=lead_struct("log_pos"),
        )
        .filter("op = 'insert'")
        .selectExpr(
            *ACCOUNT_KEY,
            "version_no",
            *(name for name in VALUE_COLUMNS if name not in ACCOUNT_KEY),
            "log_pos AS valid_from_pos",
            "next.log_pos AS valid_to_pos",
        )
    )


def find_replica_drift(replica: DataFrame, current: DataFrame) -> DataFrame:
    """Find accounts with missing, stale or duplicate rows in a whole-row replica, relative to ``current``."""
    row_counts = (
        union_all(
            [
                drop_null_keys(replica),
                current.selectExpr(*VALUE_COLUMNS, "1L AS is_current"),
            ]
        )
        .groupBy(*VALUE_COLUMNS)
        .agg(
            F.expr("zeroifnull(sum(copies)) AS copies"),
            F.count("is_current").alias("is_current"),
        )
    )
    return (
        row_counts.groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("copies").alias("replica_rows"),
            F.sum("is_current").alias("keyed_rows"),
            F.expr("sum(copies * is_current) AS matching_rows"),
        )
        .filter("replica_rows != keyed_rows OR keyed_rows != matching_rows")
        .withColumn("stale_rows", F.expr("replica_rows - matching_rows"))
    )


def account_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account table's change log as row-level deletes and inserts."""
    return extract_row_changes(read_table(spark, data_dir, "binlog_events"))


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's SCD Type 2 history, with validity ranges given as log positions."""
    return build_version_history(
        materialize(account_row_changes(spark, data_dir), "changes")
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts left stale or duplicated in a keyless replica by gaps in the log."""
    changes = materialize(account_row_changes(spark, data_dir), "changes")
    return find_replica_drift(
        apply_whole_row_changes(changes),
        get_latest_changes(changes).filter("op = 'insert'"),
    )
