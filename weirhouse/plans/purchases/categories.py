"""Product category history and point-in-time category lookups for sold items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.operators.lookup import find_hot_keys, lookup
from weirhouse.operators.ordered import KeyOrder, forward_fill, lag_struct
from weirhouse.plans.purchases.items import AMOUNTS, MONEY_TYPE, deduplicate_order_lines
from weirhouse.plans.warehouse.conformed import with_role_keys
from weirhouse.plans.warehouse.layout import CATEGORY_LEVELS
from weirhouse.plans.warehouse.rules import ORDERS, PRODUCTS
from weirhouse.plans.warehouse.staged import StagedModel


def build_category_versions(deltas: DataFrame) -> DataFrame:
    """Build one version per product and load that set or changed its categories, forward-filling nulls.

    A product has at most one delta per load, which bounds the size of its window partition.
    """
    order = KeyOrder(["barcode"], ["load_ts"])
    filled = order.scan(
        deltas, **{level: forward_fill(F.col(level)) for level in CATEGORY_LEVELS}
    )
    with_previous = order.scan(filled, before=lag_struct(*CATEGORY_LEVELS))
    return with_previous.filter(
        ~F.col("before").eqNullSafe(F.struct(*CATEGORY_LEVELS))
    ).select(
        "barcode",
        F.row_number()
        .over(Window.partitionBy("barcode").orderBy("load_ts"))
        .alias("version_no"),
        F.col("load_ts").cast("date").alias("valid_from_dt"),
        *CATEGORY_LEVELS,
    )


def join_categories_as_of_sale(
    order_lines: DataFrame, products: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each item to its categories as of the payment date, flagging any that differ from the current ones.

    Each product's versions are collected into one array, so the as-of lookup is an equi-join.
    """
    version = F.struct("version_no", "valid_from_dt", *CATEGORY_LEVELS)
    versions_by_barcode = versions.groupBy("barcode").agg(
        F.sort_array(F.collect_list(version), asc=False).alias("versions")
    )
    product_versions = products.join(versions_by_barcode, "barcode").selectExpr(
        "barcode AS product_dw_src_id", "dw_id AS product_dw_id", "versions"
    )
    join_keys = ["product_dw_src_id"]
    items = lookup(
        deduplicate_order_lines(order_lines),
        product_versions,
        join_keys,
        "inner",
        "line_seq",
        find_hot_keys(order_lines, join_keys)[join_keys[0]],
    )
    unchanged_expr = " AND ".join(
        f"sold.{level} = versions[0].{level}" for level in CATEGORY_LEVELS
    )
    return items.withColumn(
        "sold", F.expr("get(filter(versions, v -> v.valid_from_dt <= dw_dt), 0)")
    ).selectExpr(
        *("user_id", "dw_dt", "product_dw_id", "order_id"),
        f"cast({AMOUNTS['revenue']} AS {MONEY_TYPE}) AS revenue",
        "sold.*",
        f"({unchanged_expr}) IS NOT TRUE AS restated",
    )


def item_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its product's categories as of the payment date."""
    staged = StagedModel(spark, data_dir)
    versions = build_category_versions(PRODUCTS.deltas(staged.lines(PRODUCTS)))
    return join_categories_as_of_sale(
        with_role_keys(staged.facts(ORDERS)),
        staged.catalogue(category_ids=False),
        versions,
    )
