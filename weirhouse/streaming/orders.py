"""Streaming order aggregations: runs per user, revenue per category, and sales joined with stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.totals import totals
from weirhouse.operators.lookup import lookup
from weirhouse.operators.ordered import KeyOrder, lead_struct, number_runs
from weirhouse.plans.purchases.items import (
    AMOUNTS,
    ITEM_KEY,
    MONEY_TYPE,
    deduplicate_order_lines,
)
from weirhouse.plans.warehouse.conformed import with_role_keys
from weirhouse.plans.warehouse.rules import INVENTORY, ORDERS
from weirhouse.plans.warehouse.staged import StagedModel
from weirhouse.session import run_concurrently
from weirhouse.sources.folders import Folder
from weirhouse.sources.schemas import strings, union_all
from weirhouse.sources.scratch import materialize, materialized, create_scratch_folder
from weirhouse.streaming.job import ClosingJob, StreamJob
from weirhouse.streaming.replay import Archive, replay, replay_tables
from weirhouse.streaming.stores import AppendLog, KeyedStore, ProgressStore

RUN_SCHEMA = {
    "user_id": "string",
    "run_no": "bigint",
    "pay_dt": "date",
    **dict.fromkeys(("first_seq", "last_seq", "line_count", "quantity"), "bigint"),
}
CATEGORY_DAY_SCHEMA = {
    "dw_dt": "date",
    "category_1_dw_id": "bigint",
    "category_1": "string",
}
CONTRIBUTION_SCHEMA = {
    "item_cnt": "bigint",
    "quantity": "bigint",
    "revenue": MONEY_TYPE,
}
INVENTORY_DAY_SCHEMA = {"dw_dt": "date", **strings("warehouse_id", "barcode")}
SALES_AND_STOCK_SCHEMA = {
    **INVENTORY_DAY_SCHEMA,
    "order_lines": "bigint",
    "stock": "int",
    "stock_seq": "bigint",
}


class RunTotals(ClosingJob):
    """Emits totals for a user's consecutive order lines with the same payment date when that date changes."""

    inputs = ("stg_order",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.closed = AppendLog(folder / "runs", RUN_SCHEMA)
        self.open = KeyedStore(folder / "open", RUN_SCHEMA, keys=["user_id"])

    def transform(self, order_lines: DataFrame) -> DataFrame:
        run_exprs = [
            "line_seq AS first_seq",
            "line_seq AS last_seq",
            "1 AS line_count",
            "quantity",
        ]
        return ORDERS.accepted(order_lines).selectExpr("user_id", "pay_dt", *run_exprs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as order_lines, materialized(
            self._runs(order_lines, batch_id)
        ) as runs:
            self.together(
                lambda: self.closed.write(batch_id, runs.filter("NOT is_open")),
                lambda: self.open.upsert(batch_id, runs.filter("is_open")),
            )

    def _runs(self, order_lines: DataFrame, batch_id: int) -> DataFrame:
        # A user's open run sorts before their new lines, so numbering continues from its run_no.
        partial_runs = union_all(
            [order_lines, self.open.read(batch_id, like=order_lines)]
        )
        key_order = KeyOrder.sliced(order_lines, ["user_id"], ["first_seq"])
        return (
            number_runs(
                partial_runs,
                key_order,
                "pay_dt",
                F.coalesce("run_no", F.lit(1)),
                next=lead_struct("first_seq"),
            )
            .groupBy("user_id", "run_no", "pay_dt")
            .agg(
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                *totals(["line_count", "quantity"]),
                F.bool_or(F.isnull("next")).alias("is_open"),
            )
        )

    def release(self, batch_name: str) -> None:
        self.closed.write(batch_name, self.open.read())

    def result(self) -> DataFrame:
        return self.closed.read()


class CategoryRevenue(StreamJob):
    """Maintains totals per day and top-level category, with corrected lines replacing earlier versions.

    The latest line for each item is stored so that a correction can retract its contribution.
    """

    inputs = ("stg_order",)

    def __init__(self, folder: Folder, products: DataFrame):
        super().__init__(folder)
        self.categories = products.selectExpr(
            "dw_src_id AS product_dw_src_id",
            "category_1_dw_id",
            "category_1_dw_src_id AS category_1",
        )
        item_schema = {
            **strings(*ITEM_KEY),
            **CATEGORY_DAY_SCHEMA,
            "line_seq": "bigint",
            **CONTRIBUTION_SCHEMA,
        }
        self.items = KeyedStore(
            folder / "items", item_schema, keys=ITEM_KEY, day="dw_dt"
        )
        self.totals = KeyedStore(
            folder / "totals",
            CATEGORY_DAY_SCHEMA | CONTRIBUTION_SCHEMA,
            keys=list(CATEGORY_DAY_SCHEMA),
            day="dw_dt",
        )

    def transform(self, order_lines: DataFrame) -> DataFrame:
        measure_exprs = [
            "1 AS item_cnt",
            "quantity",
            f"{AMOUNTS['revenue']} AS revenue",
        ]
        return with_role_keys(ORDERS.audited(order_lines)).selectExpr(
            *ITEM_KEY, "line_seq", *measure_exprs
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        categorized = lookup(
            deduplicate_order_lines(batch),
            self.categories,
            ["product_dw_src_id"],
            "inner",
        )
        with materialized(categorized) as incoming, materialized(
            self._winners(incoming, batch_id)
        ) as upserts:
            replaced = upserts.filter("old IS NOT NULL").select("old.*")
            retractions = replaced.withColumns(
                {name: -F.col(name) for name in CONTRIBUTION_SCHEMA}
            )
            self.together(
                lambda: self.items.upsert(batch_id, upserts),
                lambda: self.totals.add(
                    batch_id, upserts.drop("old").unionByName(retractions)
                ),
            )

    def _winners(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return lines that are new or supersede a stored line, with any previous version in ``old``."""
        stored = self.items.read(batch_id, like=incoming).select(
            *ITEM_KEY, F.struct("*").alias("old")
        )
        return incoming.join(stored, ITEM_KEY, "left").filter(
            "old IS NULL OR line_seq > old.line_seq"
        )

    def result(self) -> DataFrame:
        return self.totals.read().filter("item_cnt > 0")


class SalesAndStock(StreamJob):
    """Full outer joins order lines and stock counts, publishing a day once both streams have reached it.

    The join is updated incrementally by aggregating the union of both streams and the matching stored
    rows. The table is the only state: one row per key, whereas a stream-stream join would buffer
    every line. Days after the low watermark stay in the table but are excluded from :meth:`result`.
    """

    inputs = ("stg_order", "stg_inventory")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = KeyedStore(
            folder / "table",
            SALES_AND_STOCK_SCHEMA,
            keys=list(INVENTORY_DAY_SCHEMA),
            day="dw_dt",
        )
        self.progress = ProgressStore(folder / "progress")

    def transform(self, order_lines: DataFrame, stock_lines: DataFrame) -> DataFrame:
        sales = ORDERS.audited(order_lines).filter("warehouse_id IS NOT NULL")
        stock_counts = INVENTORY.audited(stock_lines).selectExpr(
            *INVENTORY_DAY_SCHEMA, "stock", "line_seq AS stock_seq"
        )
        return union_all(
            [sales.selectExpr(*INVENTORY_DAY_SCHEMA, "1L AS order_lines"), stock_counts]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as batch:
            max_dates = batch.selectExpr(
                "string(max(dw_dt) FILTER (WHERE order_lines IS NOT NULL)) AS orders",
                "string(max(dw_dt) FILTER (WHERE stock_seq IS NOT NULL)) AS stock",
            ).first()
            previous_watermarks = self.progress.read(batch_id)
            watermarks = {
                side: max(day or "", previous_watermarks.get(side, ""))
                for side, day in max_dates.asDict().items()
            }
            self.progress.write(batch_id, **watermarks)
            merged = (
                batch.unionByName(self.table.read(batch_id, like=batch))
                .groupBy(*INVENTORY_DAY_SCHEMA)
                .agg(
                    F.sum("order_lines").alias("order_lines"),
                    F.max_by("stock", "stock_seq").alias("stock"),
                    F.max("stock_seq").alias("stock_seq"),
                )
            )
            self.table.upsert(batch_id, merged)

    def result(self) -> DataFrame:
        batch_count = self.table.batch_count()
        low_watermark = F.lit(
            min(self.progress.read(batch_count).values(), default="")
        ).try_cast("date")
        return self.table.read(batch_count).filter(F.col("dw_dt") <= low_watermark)


def run_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's consecutive order lines with the same payment date, in arrival order."""
    return replay_tables(RunTotals(create_scratch_folder(spark, "runs")), data_dir)


def category_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily revenue per category, consistent with the batch purchase history."""
    staged = StagedModel(spark, data_dir)
    products, order_archive = run_concurrently(
        spark,
        [
            lambda: materialize(staged.catalogue(product_ids=False), "products"),
            lambda: Archive.of(spark, data_dir, "stg_order"),
        ],
    )
    return replay(
        CategoryRevenue(create_scratch_folder(spark, "category-revenue"), products),
        order_archive,
    )


def sales_stock_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order line counts with stock levels by day, warehouse and product."""
    return replay_tables(
        SalesAndStock(create_scratch_folder(spark, "sales-stock")), data_dir
    )
