"""Stock reports.

Window functions here run over one row per warehouse, product and day, so partition size is bounded
by the number of days, regardless of how many snapshots or sales a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.operators.frontier import get_low_watermark, collect_feed_values
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.ordered import KeyOrder, lead_struct, number_runs
from weirhouse.plans.purchases.items import build_staged_items
from weirhouse.plans.warehouse.rules import INVENTORY
from weirhouse.plans.warehouse.staged import StagedModel

INVENTORY_KEY = ["warehouse_id", "barcode"]


def get_latest_stock_counts(inventory: DataFrame) -> DataFrame:
    """Return the latest stock count for each warehouse, product and day."""
    snapshots = inventory.select("snapshot_dt", *INVENTORY_KEY, "stock", "line_seq")
    return get_latest_per_key(
        snapshots, ["snapshot_dt", *INVENTORY_KEY], "line_seq"
    ).drop("line_seq")


def compute_days_of_cover(
    inventory: DataFrame, items: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute days of cover per snapshot from sales in the ``window_days`` days ending on its date.

    Snapshots and sales are unioned into one timeline, so a rolling sum replaces a range join.
    """
    sales = items.filter("warehouse_id IS NOT NULL").selectExpr(
        "dw_dt AS snapshot_dt",
        "warehouse_id",
        "product_dw_src_id AS barcode",
        "quantity",
    )
    timeline = (
        inventory.unionByName(sales, allowMissingColumns=True)
        .groupBy("snapshot_dt", *INVENTORY_KEY)
        .agg(
            F.max_by("stock", "line_seq").alias("stock"),
            F.count("line_seq").alias("counts"),
            F.sum("quantity").alias("quantity"),
        )
    )
    trailing_window = (
        Window.partitionBy(*INVENTORY_KEY)
        .orderBy(F.unix_date("snapshot_dt"))
        .rangeBetween(1 - window_days, 0)
    )
    cover_expr = f"if(sold > 0, {window_days}L * stock / sold, NULL) AS cover_days"
    return (
        timeline.withColumn(
            "sold", F.zeroifnull(F.sum("quantity").over(trailing_window))
        )
        .filter("counts > 0")
        .selectExpr("snapshot_dt", *INVENTORY_KEY, "stock", "sold", cover_expr)
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots with stock at or below zero, each with its restock date."""
    snapshots = (
        get_latest_stock_counts(inventory)
        .filter("stock IS NOT NULL")
        .withColumn("out", F.expr("stock <= 0"))
    )
    return (
        number_runs(
            snapshots,
            KeyOrder(INVENTORY_KEY, ["snapshot_dt"]),
            "out",
            next=lead_struct("snapshot_dt"),
        )
        .filter("out")
        .groupBy(*INVENTORY_KEY, "run_no")
        .agg(
            F.min("snapshot_dt").alias("first_dt"),
            F.max("snapshot_dt").alias("last_dt"),
            F.count("*").alias("snapshot_count"),
            F.max_by("next.snapshot_dt", "snapshot_dt").alias("restocked_dt"),
        )
        .drop("run_no")
    )


def collect_stock_across_warehouses(inventory: DataFrame) -> DataFrame:
    """Collect stock counts per day and product, up to the low watermark across all warehouses."""
    low_watermark = F.lit(
        get_low_watermark(inventory, "warehouse_id", "snapshot_dt")
    ).cast("date")
    snapshots = get_latest_stock_counts(
        inventory.filter(F.col("snapshot_dt") <= low_watermark)
    )
    merged = collect_feed_values(
        snapshots, ["snapshot_dt", "barcode"], "warehouse_id", ["stock"], "stocks"
    )
    return merged.withColumn("frontier_dt", low_watermark)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of cover per stock snapshot, based on the warehouse's trailing seven-day sales."""
    staged = StagedModel(spark, data_dir)
    return compute_days_of_cover(staged.facts(INVENTORY), build_staged_items(staged))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stockout periods and restock dates per warehouse and product."""
    return find_stockout_periods(StagedModel(spark, data_dir).facts(INVENTORY))


def stock_frontier_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock across warehouses, up to the latest date that every warehouse's feed has reached."""
    return collect_stock_across_warehouses(
        StagedModel(spark, data_dir).facts(INVENTORY)
    )
