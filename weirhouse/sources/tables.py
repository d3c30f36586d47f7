"""Source tables, stored as ``<table>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import estimate_bytes_per_core
from weirhouse.sources.schemas import Schema, to_ddl, strings

# Below this size per core, a table usually has fewer row groups than there are cores.
SMALL_SCAN_BYTES_PER_CORE = 3 << 20

ACCOUNT_ROW_SCHEMA = {
    "openid": "string",
    "state": "int",
    "nickname": "string",
    "city": "string",
    "subscribe_time": "timestamp_ntz",
    "scan_num": "int",
    "coupon_date": "date",
    "active_bits": "bigint",
}

# Timestamps are in UTC and read as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS: dict[str, Schema] = {
    "stg_order": {
        "line_seq": "bigint",
        "load_dt": "date",
        **strings(
            "pay_dt",
            "user_id",
            "order_id",
            "barcode",
            "quantity",
            "price",
            "warehouse_id",
        ),
        **strings(
            "show_id", "preview_show_id", "replay_show_id", "coupon_id", "event_id"
        ),
        **strings("copon_discount_amount", "system_discount_amount"),
        **strings("tax_amount", "logistics_amount"),
    },
    "stg_product": {
        "line_seq": "bigint",
        "load_ts": "timestamp_ntz",
        **strings("barcode", "product_name", "category_1", "category_2"),
    },
    "stg_show": {
        "line_seq": "bigint",
        "load_ts": "timestamp_ntz",
        **strings("show_id", "show_name", "begin_ts", "end_ts"),
    },
    "stg_event": {
        "line_seq": "bigint",
        **strings("event_id", "type_name", "event_name", "create_dt"),
    },
    "stg_inventory": {
        "line_seq": "bigint",
        **strings("snapshot_dt", "warehouse_id", "barcode", "stock"),
    },
    "stg_dau": strings("rn", "dt", "dau"),
    "read_log": {
        **strings("host", "file_name"),
        "byte_offset": "bigint",
        "line": "string",
    },
    "apm_topic": {
        "msg_offset": "bigint",
        "partition_no": "int",
        "msg_ts": "timestamp_ntz",
        "payload": "string",
    },
    "packed_topic": {
        "msg_offset": "bigint",
        "msg_ts": "timestamp_ntz",
        "payload": "string",
    },
    "binlog_events": {
        "log_pos": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "table_id": "bigint",
        **strings("db_name", "table_name"),
        "images": "array<struct<old_row struct<{0}>, new_row struct<{0}>>>".format(
            to_ddl(ACCOUNT_ROW_SCHEMA)
        ),
    },
    "landed_files": {
        "upload_no": "bigint",
        "file_path": "string",
        "updated_ts": "timestamp_ntz",
        "content": "binary",
    },
    "shop_responses": {
        "shop_id": "bigint",
        "attempt": "int",
        "status": "int",
        "body": "string",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "conversations": {"conv_id": "bigint", "turn": "bigint", "text": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

STAGED_TABLES = tuple(name for name in SCHEMAS if name.startswith("stg_"))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before an expensive transformation.

    Larger inputs already have enough parallelism and are returned unchanged to avoid a shuffle.
    """
    if estimate_bytes_per_core(df) >= SMALL_SCAN_BYTES_PER_CORE:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
