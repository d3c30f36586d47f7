"""Sales reports over the purchase items.

Each report aggregates the items before joining a dimension, so a show or promotion with a large
share of sales is reduced to a single row and cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.totals import totals
from weirhouse.plans.purchases.items import (
    AMOUNTS,
    FLAGS,
    build_staged_items,
    build_staged_purchases,
)
from weirhouse.plans.warehouse.conformed import get_latest_promotions
from weirhouse.plans.warehouse.rules import ACTIVE_USERS, PROMOTIONS
from weirhouse.plans.warehouse.staged import StagedModel

ROLE_NAMES = {"show": "live", "preview_show": "preview", "replay_show": "replay"}


def summarise_users(items: DataFrame) -> DataFrame:
    """Aggregate first and last purchase dates, counts and totals per user."""
    return items.groupBy("user_id").agg(
        F.min("dw_dt").alias("first_dt"),
        F.max("dw_dt").alias("last_dt"),
        F.count_distinct("dw_dt").alias("active_days"),
        F.count_distinct("order_id").alias("order_cnt"),
        F.count_distinct("product_dw_src_id").alias("product_cnt"),
        F.count("*").alias("item_cnt"),
        *totals(["quantity", *AMOUNTS, *FLAGS]),
    )


def collect_category_sets(items: DataFrame) -> DataFrame:
    """Collect each user's sorted set of category keywords; its size is bounded by the dictionary."""
    keyword = F.explode(F.array("category_1_dw_src_id", "category_2_dw_src_id")).alias(
        "word"
    )
    return (
        items.select("user_id", keyword)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("word")).alias("keywords"))
        .withColumn("keyword_count", F.size("keywords"))
    )


def compute_revenue_by_show_role(items: DataFrame, shows: DataFrame) -> DataFrame:
    """Aggregate sales per known show and role, attributing an item in full to each of its roles."""
    stack_args = ", ".join(
        f"'{name}', {role}_dw_src_id" for role, name in ROLE_NAMES.items()
    )
    sales = (
        items.selectExpr(
            "*", f"stack({len(ROLE_NAMES)}, {stack_args}) AS (show_role, show_id)"
        )
        .filter("show_id IS NOT NULL")
        .groupBy("show_id", "show_role")
        .agg(
            F.count("*").alias("item_cnt"),
            F.count_distinct("order_id").alias("order_cnt"),
            F.count_distinct("user_id").alias("buyer_cnt"),
            *totals(["revenue"]),
        )
    )
    return sales.join(shows, "show_id").selectExpr(
        *("dw_id AS show_dw_id", "show_role", "show_id", "show_name"),
        *("item_cnt", "order_cnt", "buyer_cnt", "revenue"),
    )


def compute_revenue_by_promotion(items: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate sales per promotion, with zeros for promotions that have no sales."""
    sales = items.groupBy("event_id").agg(
        F.count("*").alias("item_cnt"),
        F.count_distinct("user_id").alias("buyer_cnt"),
        *totals(["revenue", "discount_amount", "coupon_cnt"]),
    )
    return get_latest_promotions(promotions).join(sales, "event_id", "left").fillna(0)


def compute_daily_conversion(items: DataFrame, active_users: DataFrame) -> DataFrame:
    """Compute daily conversion as buyers divided by the day's highest reported active user count."""
    sales = items.groupBy("dw_dt").agg(
        F.count_distinct("user_id").alias("buyer_cnt"),
        F.count_distinct("order_id").alias("order_cnt"),
        *totals(["revenue"]),
    )
    max_dau = active_users.groupBy("dw_dt").agg(F.max("dau").alias("dau"))
    return (
        sales.join(max_dau, "dw_dt", "full")
        .fillna(0, ["buyer_cnt", "order_cnt", "revenue"])
        .withColumn("conversion", F.expr("if(dau > 0, buyer_cnt / dau, NULL)"))
    )


def user_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase dates, spend and promotion usage in one row per buyer."""
    return summarise_users(build_staged_items(StagedModel(spark, data_dir)))


def user_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories and subcategories that each buyer has purchased from."""
    return collect_category_sets(build_staged_purchases(StagedModel(spark, data_dir)))


def show_role_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each show's live, preview and replay sales."""
    staged = StagedModel(spark, data_dir)
    return compute_revenue_by_show_role(build_staged_items(staged), staged.shows)


def promotion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and discounts per promotion, including promotions with no sales."""
    staged = StagedModel(spark, data_dir)
    return compute_revenue_by_promotion(
        build_staged_items(staged), staged.facts(PROMOTIONS)
    )


def daily_buyer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily buyers, orders, revenue, active users and conversion rate."""
    staged = StagedModel(spark, data_dir)
    return compute_daily_conversion(
        build_staged_items(staged), staged.facts(ACTIVE_USERS)
    )
