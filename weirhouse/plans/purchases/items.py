"""Purchase items: what a user bought, with duplicate and corrected order lines counted once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.dates import DateRange
from weirhouse.functions.totals import totals
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import lookup
from weirhouse.plans.warehouse.conformed import (
    find_hot_order_keys,
    enrich_orders,
    with_role_keys,
)
from weirhouse.plans.warehouse.rules import ORDERS, PROMOTIONS
from weirhouse.plans.warehouse.staged import StagedModel

ITEM_KEY = ["user_id", "dw_dt", "product_dw_src_id", "order_id"]
MONEY_TYPE = "decimal(38,4)"

# The store's promotion type names for "topic page" and "campaign".
TOPIC_PAGE, CAMPAIGN = "专题", "活动"

# Business rule: the discount includes the logistics amount but not the coupon amount.
AMOUNTS = {
    "revenue": "quantity * price",
    "base_revenue": "quantity * price + tax_amount + logistics_amount",
    "discount_amount": "system_discount_amount + logistics_amount",
}
FLAGS = {
    "coupon_cnt": "coupon_id IS NOT NULL",
    "topic_cnt": f"event_type_name = '{TOPIC_PAGE}'",
    "campaign_cnt": f"event_type_name = '{CAMPAIGN}'",
}


def deduplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Return the latest order line for each user, day, product and order."""
    return get_latest_per_key(order_lines, ITEM_KEY, "line_seq")


def build_purchase_items(
    order_lines: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    shows: DataFrame | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one enriched row per item of a known product, with its ``AMOUNTS`` and ``FLAGS``.

    If the lines are materialized and the items must be partitioned by user, day or ``product_dw_id``,
    pass that shuffle as ``repartition_fn``. Deduplication then reuses it instead of shuffling again.
    """
    hot_keys = find_hot_order_keys(order_lines, shows is not None)
    if repartition_fn:
        enriched = repartition_fn(
            enrich_orders(
                order_lines, products, promotions, shows, hot_keys, stored=True
            )
        )
        items = get_latest_per_key(enriched, [*ITEM_KEY, "product_dw_id"], "line_seq")
    else:
        items = enrich_orders(
            deduplicate_order_lines(order_lines), products, promotions, shows, hot_keys
        )
    return items.selectExpr(
        "*",
        *(
            f"cast({formula} AS {MONEY_TYPE}) AS {name}"
            for name, formula in AMOUNTS.items()
        ),
        *(f"if({condition}, 1, 0) AS {name}" for name, condition in FLAGS.items()),
    )


def build_staged_items(
    staged: StagedModel,
    product_ids: bool = False,
    category_ids: bool = False,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Build purchase items from staged orders, with optional surrogate keys and date filtering."""
    products = staged.catalogue(product_ids, category_ids)
    return build_purchase_items(
        with_role_keys(staged.facts(ORDERS, date_range)),
        products,
        staged.facts(PROMOTIONS),
    )


def build_staged_purchases(
    staged: StagedModel, date_range: DateRange | None = None
) -> DataFrame:
    """Return the ``ITEM_KEY`` and category keywords of every item, without deduplicating.

    This avoids the deduplication shuffle for callers that are unaffected by duplicates.
    """
    order_lines = with_role_keys(staged.facts(ORDERS, date_range))
    enriched = enrich_orders(
        order_lines,
        staged.catalogue(product_ids=False, category_ids=False),
        staged.facts(PROMOTIONS),
    )
    return enriched.select(*ITEM_KEY, "category_1_dw_src_id", "category_2_dw_src_id")


def reconcile_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count staged lines per load date, each as exactly one of quarantined, unmatched, superseded or kept."""
    product_keys = products.selectExpr(
        "dw_src_id AS product_dw_src_id", "true AS known"
    )
    barcode = F.when(ORDERS.passes(order_lines), F.col("barcode")).alias(
        "product_dw_src_id"
    )
    load_counts = lookup(
        order_lines.groupBy("load_dt", barcode).count(),
        product_keys,
        ["product_dw_src_id"],
    )
    load_counts = load_counts.selectExpr(
        "load_dt",
        "count AS staged_lines",
        "if(product_dw_src_id IS NULL, count, 0) AS quarantined_lines",
        "if(known, count, 0) AS matched_lines",
    )
    valid_lines = with_role_keys(ORDERS.audited(order_lines, "load_dt"))
    hot_keys = find_hot_order_keys(valid_lines, shows=False)["product_dw_src_id"]
    kept_lines = lookup(
        deduplicate_order_lines(valid_lines),
        product_keys,
        ["product_dw_src_id"],
        "inner",
        "line_seq",
        hot_keys,
    )
    return (
        load_counts.unionByName(
            kept_lines.selectExpr("load_dt", "1 AS kept_lines"), True
        )
        .groupBy("load_dt")
        .agg(
            *totals(
                ["staged_lines", "quarantined_lines", "matched_lines", "kept_lines"]
            )
        )
        .selectExpr(
            "load_dt",
            "staged_lines",
            "quarantined_lines",
            "staged_lines - quarantined_lines - matched_lines AS unmatched_lines",
            "matched_lines - kept_lines AS superseded_lines",
            "kept_lines",
        )
    )


def history_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat purchase history: one row per user, day, product and order, with its metrics."""
    items = build_staged_items(
        StagedModel(spark, data_dir), product_ids=True, category_ids=True
    )
    return items.selectExpr(
        *(
            "user_id",
            "dw_dt",
            "product_dw_id",
            "order_id",
            "line_seq",
            "category_1_dw_id",
        ),
        *("quantity", "price", *AMOUNTS, *FLAGS),
    )


def order_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged order lines against the purchase history, per load date."""
    staged = StagedModel(spark, data_dir)
    return reconcile_order_lines(
        staged.lines(ORDERS), staged.catalogue(product_ids=False, category_ids=False)
    )
