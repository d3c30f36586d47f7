"""Warehouse table definitions and storage layout: ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.staged import AMOUNT
from weirhouse.operators.dimension import AUDIT_COLUMNS, DICTIONARY_SCHEMA
from weirhouse.plans.warehouse import rules
from weirhouse.sources.exports import CORRUPT_RECORD_COLUMN
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import PARQUET, WAREHOUSE_TEXT, FileFormat
from weirhouse.sources.schemas import Schema, strings
from weirhouse.sources.scratch import create_scratch_folder
from weirhouse.sources.stored import StoredTable
from weirhouse.sources.tables import SCHEMAS

DAILY_PARTITIONS = {"p_dw_dt": "dw_dt"}
SHOW_ROLES = ("show", "preview_show", "replay_show")
CATEGORY_LEVELS = ("category_1", "category_2")


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table, named ``<layer>.<table>``."""

    name: str
    schema: Schema
    format: FileFormat = WAREHOUSE_TEXT
    partitions: Mapping[str, str] = field(default_factory=dict)

    def in_layer(self, layer: str) -> Table:
        """Return a copy of this table definition in another layer."""
        return replace(self, name=f"{layer}.{self.name.partition('.')[2]}")


@dataclass(frozen=True)
class Warehouse:
    """A warehouse under a root folder; ``warehouse[ODS_ORDER]`` returns its stored order table."""

    root: Folder

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that exists for the lifetime of the application."""
        return cls(create_scratch_folder(spark, "warehouse"))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def __getitem__(self, table: Table) -> StoredTable:
        folder = self.root / table.name.replace(".", "/")
        return StoredTable(folder, table.schema, table.format, table.partitions)

    def read(self, table: Table) -> DataFrame:
        """Read a table that an upstream step must already have written."""
        return self[table].required().read()


def get_quarantine_table(export: rules.Export, load_name: str = "full") -> Table:
    """Return the table definition for a load's rejected records: the staged values plus the reason."""
    schema = {**SCHEMAS[export.table], **strings(CORRUPT_RECORD_COLUMN, "reason")}
    return Table(f"quarantine.{export.table}.{load_name}", schema, PARQUET)


def _build_role_key_schema(*roles: str) -> dict[str, str]:
    key_types = {"dw_id": "bigint", "dw_src_id": "string"}
    return {
        f"{role}_{name}": data_type
        for role in roles
        for name, data_type in key_types.items()
    }


ODS_ORDER = Table("ods.order", rules.ORDERS.schema, partitions=DAILY_PARTITIONS)
ODS_DAU = Table("ods.dau", rules.ACTIVE_USERS.schema, partitions=DAILY_PARTITIONS)
ODS_EVENT = Table("ods.event", rules.PROMOTIONS.schema, partitions=DAILY_PARTITIONS)
ODS_INVENTORY = Table(
    "ods.inventory", rules.INVENTORY.schema, partitions=DAILY_PARTITIONS
)
ODS_SHOW = Table("ods.show", rules.SHOWS.dimension.schema)
ODS_PRODUCT = Table("ods.product", rules.PRODUCTS.dimension.schema)

MODEL_DAU = ODS_DAU.in_layer("model")
MODEL_EVENT = ODS_EVENT.in_layer("model")
MODEL_INVENTORY = ODS_INVENTORY.in_layer("model")
MODEL_SHOW = ODS_SHOW.in_layer("model")
MODEL_KEYWORD = Table("model.keyword", DICTIONARY_SCHEMA)
MODEL_PRODUCT = Table(
    "model.product",
    {
        **AUDIT_COLUMNS,
        **_build_role_key_schema(*CATEGORY_LEVELS),
        **strings("barcode", "product_name"),
    },
)
MODEL_ORDER = Table(
    "model.order",
    {
        "line_seq": "bigint",
        "dw_dt": "date",
        **strings("dw_ts", "dw_src_id"),
        **_build_role_key_schema("product", *SHOW_ROLES),
        "pay_dt": "date",
        **strings("user_id", "order_id"),
        "quantity": "int",
        "price": AMOUNT.sql_type,
        **strings("warehouse_id", "coupon_id", "event_id"),
        **dict.fromkeys(rules.ORDER_AMOUNTS, AMOUNT.sql_type),
    },
    partitions=DAILY_PARTITIONS,
)
PREPARED_ORDER = Table("prepared.order", MODEL_ORDER.schema, PARQUET)
