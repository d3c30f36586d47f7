"""Change data capture (CDC) jobs that replicate database tables from their change log."""

from __future__ import annotations

import zlib
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.latest import get_latest_per_key
from weirhouse.plans.feeds.accounts import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    ACCOUNT_TABLE,
    BITS_TYPE,
    CHANGE_ORDER,
    TABLE_MAP,
    format_image_columns,
    get_latest_changes,
    apply_whole_row_changes,
    extract_table_changes,
)
from weirhouse.sources.folders import Folder
from weirhouse.sources.schemas import Schema, to_ddl, strings, union_all
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.tables import SCHEMAS
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.replay import replay_tables
from weirhouse.streaming.stores import KeyedStore, ProgressStore, Snapshot

TABLE_MAP_SCHEMA = {
    "table_id": "bigint",
    "log_pos": "bigint",
    **strings("event_type", "db_name", "table_name"),
}

# Maps each replicated table's name to its schema.
TableSchemas = Mapping[str, Schema]

ACCOUNT_SCHEMAS: TableSchemas = {ACCOUNT_TABLE: ACCOUNT_COLUMNS}
ALL_ACCOUNT_SCHEMAS: TableSchemas = {
    **ACCOUNT_SCHEMAS,
    "WxAccountTable_old": {
        name: ACCOUNT_COLUMNS[name] for name in ("openid", "city", "coupon_date")
    },
    "wxaccounttable": {
        name: ACCOUNT_COLUMNS[name]
        for name in ("scan_num", "openid", "subscribe_time", "state", "active_bits")
    },
}


def build_change_log_schema(tables: TableSchemas) -> Schema:
    """Build the change log's read schema, with row images limited to the declared columns."""
    columns = {
        name: "bigint" if dtype == BITS_TYPE else dtype
        for schema in tables.values()
        for name, dtype in schema.items()
    }
    row_type = f"struct<{to_ddl(columns)}>"
    return {
        **SCHEMAS["binlog_events"],
        "images": f"array<struct<old_row {row_type}, new_row {row_type}>>",
    }


class ChangeLogJob(StreamJob):
    """Base class for replicating the declared tables from a change log with ordered, at-least-once delivery.

    Tracks the latest name for each table ID and the last processed log position. The position is a
    high-water mark that filters out redelivered events without having to store them.
    """

    inputs = ("binlog_events",)

    def __init__(self, folder: Folder, tables: TableSchemas):
        super().__init__(folder)
        self.tables = tables
        self.names = Snapshot(folder / "table-names", TABLE_MAP_SCHEMA)
        self.progress = ProgressStore(folder / "progress")

    @abstractmethod
    def apply_changes(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of row changes to the job's stores."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_log_pos = self.progress.read(batch_id).get("log_pos")
        unprocessed_df = (
            batch_df
            if last_log_pos is None
            else batch_df.filter(F.col("log_pos") > last_log_pos)
        )
        with materialized(unprocessed_df) as new_events_df:
            events_df = union_all([new_events_df, self.names.read(batch_id)])
            table_maps_df = events_df.filter(F.col("event_type") == TABLE_MAP).select(
                *TABLE_MAP_SCHEMA
            )
            max_log_pos, *_ = self.together(
                lambda: new_events_df.agg(F.max("log_pos")).first()[0],
                lambda: self.names.write(
                    batch_id, get_latest_per_key(table_maps_df, ["table_id"], "log_pos")
                ),
                lambda: self.apply_changes(
                    extract_table_changes(events_df, self.tables), batch_id
                ),
            )
        self.progress.write(
            batch_id, log_pos=last_log_pos if max_log_pos is None else max_log_pos
        )


class WholeRowReplicas(ChangeLogJob):
    """Replicates tables without a primary key. A delete removes the rows that match on every declared column."""

    def __init__(self, folder: Folder, tables: TableSchemas = ACCOUNT_SCHEMAS):
        super().__init__(folder, tables)
        # The checksum prevents names that differ only in case from colliding on case-insensitive file systems.
        self.replicas = {
            name: KeyedStore(
                folder
                / "replicas"
                / f"{zlib.crc32(name.encode()):08x}-{quote(name, safe='')}",
                {"row": f"struct<{to_ddl(strings(*columns))}>", "copies": "bigint"},
                keys=["row"],
                alive="copies > 0",
            )
            for name, columns in tables.items()
        }

    def apply_changes(self, changes_df: DataFrame, batch_id: int) -> None:
        with materialized(changes_df) as changes_df:
            self.together(
                *(
                    partial(self._update, name, changes_df, batch_id)
                    for name in self.tables
                )
            )

    def _update(self, name: str, changes_df: DataFrame, batch_id: int) -> None:
        row_col = F.struct(*format_image_columns(self.tables[name])).alias("row")
        replica = self.replicas[name]
        table_changes_df = changes_df.filter(F.col("table_name") == name).select(
            "log_pos", "op", row_col
        )
        replica.upsert(
            batch_id,
            apply_whole_row_changes(
                table_changes_df,
                replica.read(batch_id, like=table_changes_df),
                replica.keys,
            ),
        )

    def table(self, name: str) -> DataFrame:
        """Read one replica's declared columns, with each row's occurrence count in ``copies``."""
        return self.replicas[name].read().select("row.*", "copies")

    def result(self) -> DataFrame:
        return union_all(
            replica.read().select(
                F.lit(name).alias("table_name"),
                F.array("row.*").alias("row_values"),
                "copies",
            )
            for name, replica in self.replicas.items()
        )


class KeyedReplica(ChangeLogJob):
    """Replicates a single table by applying the latest change for each key."""

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = ACCOUNT_KEY,
        tables: TableSchemas = ACCOUNT_SCHEMAS,
    ):
        super().__init__(folder, tables)
        if len(tables) != 1:
            raise ValueError("a keyed replica follows exactly one table")
        (self.columns,) = tables.values()
        schema = {**strings(*self.columns), "last_pos": "bigint", "op": "string"}
        self.table = KeyedStore(
            folder / "table", schema, keys=keys, alive="op = 'insert'"
        )

    def apply_changes(self, changes_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_changes(
            changes_df.select(*CHANGE_ORDER, *format_image_columns(self.columns)),
            self.table.keys,
        )
        self.table.upsert(batch_id, latest_df.withColumnRenamed("log_pos", "last_pos"))

    def result(self) -> DataFrame:
        return self.table.read().drop("op")


def account_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the account table to a target without a primary key."""
    job = WholeRowReplicas(create_scratch_folder(spark, "replica"))
    replay_tables(job, data_dir)
    return job.table(ACCOUNT_TABLE)


def declared_tables_replica_stream(
    spark: SparkSession, data_dir: str, tables: TableSchemas = ALL_ACCOUNT_SCHEMAS
) -> DataFrame:
    """Replicate several tables, each with its own schema, in a single pass over the change log."""
    return replay_tables(
        WholeRowReplicas(create_scratch_folder(spark, "replicas"), tables), data_dir
    )


def account_upsert_stream(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Maintain the current row for each account, with the log position of its latest change."""
    job = KeyedReplica(create_scratch_folder(spark, "accounts"), keys)
    return replay_tables(job, data_dir)
