"""Retention analysis for buyer cohorts, grouped by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.totals import totals
from weirhouse.operators.skew import with_group_values
from weirhouse.plans.purchases.items import build_staged_items
from weirhouse.plans.warehouse.staged import StagedModel
from weirhouse.sources.scratch import materialize


def compute_cohort_retention(items: DataFrame) -> DataFrame:
    """Compute retention per cohort and month, including inactive months, through the last month in ``items``."""
    monthly_items = items.select(
        "user_id", "order_id", "revenue", F.trunc("dw_dt", "month").alias("month")
    )
    cohort_items = with_group_values(
        materialize(monthly_items, "items"),
        ["user_id"],
        "order_id",
        cohort_month=F.min("month"),
    )
    activity = cohort_items.groupBy("cohort_month", "month").agg(
        F.count_distinct("user_id").alias("buyer_cnt"),
        F.count_distinct("order_id").alias("order_cnt"),
        *totals(["revenue"]),
    )
    activity = materialize(activity, "cohorts")
    last_month = F.lit(activity.agg(F.max("month")).first()[0]).cast("date")
    months = F.posexplode(
        F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("month_no", "month")
    month_spine = activity.filter("month = cohort_month").select(
        "cohort_month", F.expr("buyer_cnt AS cohort_size"), months
    )
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .fillna(0)
        .select(
            "cohort_month",
            "month_no",
            "cohort_size",
            "buyer_cnt",
            "order_cnt",
            "revenue",
        )
        .withColumn("retention", F.expr("buyer_cnt / cohort_size"))
        .withColumn(
            "revenue_to_date",
            F.sum("revenue").over(
                Window.partitionBy("cohort_month").orderBy("month_no")
            ),
        )
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each cohort of first-time buyers."""
    return compute_cohort_retention(build_staged_items(StagedModel(spark, data_dir)))
