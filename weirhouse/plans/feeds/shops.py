"""Transient error retries and response parsing for the shop lookup service."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.documents import follow, member, with_json_object
from weirhouse.operators.lookup import filter_by_keys
from weirhouse.operators.ordered import KeyOrder, lead_struct, row_number, running_sum
from weirhouse.sources.tables import read_table, repartition_if_small

# HTTP status codes for success, an unknown shop, and retryable transient errors.
FOUND, NOT_FOUND = 200, 404
RETRYABLE_STATUS_CODES = (500, 502)

OUTCOMES = ("stored", "dropped", "retrying", "exhausted", "failed")

# Takes distinct ``shop_id`` rows and returns each with its final ``status`` and ``body`` and the
# number of ``requests`` made.
Lookup = Callable[[DataFrame], DataFrame]


def simulate_requests(responses: DataFrame) -> DataFrame:
    """Return the recorded responses a retrying client would receive, with ``request_no`` and ``outcome``.

    A shop's k-th request belongs to the k-th round, so all rounds are computed in a single pass.
    """
    order = KeyOrder.sliced(responses, ["shop_id"], ["attempt"])
    is_terminal = F.expr(f"int(status NOT IN {RETRYABLE_STATUS_CODES})")
    attempts = order.scan(
        responses,
        request_no=row_number(),
        decisions=running_sum(is_terminal),
        next=lead_struct("attempt"),
    )
    outcome_expr = f"""CASE
        WHEN status = {FOUND} THEN 'stored'
        WHEN status = {NOT_FOUND} THEN 'dropped'
        WHEN decisions = 1 THEN 'failed'
        WHEN next IS NULL THEN 'exhausted'
        ELSE 'retrying' END AS outcome"""
    received = attempts.where(F.col("decisions") == is_terminal)
    return received.selectExpr(
        "shop_id", "int(request_no)", "status", "body", outcome_expr
    )


def make_recorded_lookup(responses: DataFrame) -> Lookup:
    """Create a lookup that replays recorded responses; ids with no response get a null status."""

    def lookup_shops(ids: DataFrame) -> DataFrame:
        final_responses = simulate_requests(
            filter_by_keys(responses, ids, ["shop_id"])
        ).where("outcome != 'retrying'")
        results = ids.join(final_responses, "shop_id", "left")
        return results.selectExpr(
            "shop_id", "status", "body", "zeroifnull(request_no) AS requests"
        )

    return lookup_shops


def make_client_lookup(
    fetch: Callable[[int], tuple[int, str | None] | None],
    backoff_seconds: float = 0.5,
    max_backoff_seconds: float = 30,
) -> Lookup:
    """Create a lookup that calls ``fetch(shop_id)`` on the executors to get a status and body.

    Ids that hit a transient error are retried in rounds, with capped linear backoff and no retry
    limit. ``fetch`` can return None to stop retrying an id, in which case its last response is kept.
    """

    def fetch_with_retries(shop_ids: list[int]) -> list[tuple]:
        results = {shop_id: (shop_id, None, None, 0) for shop_id in shop_ids}
        round_no = 0
        while shop_ids:
            time.sleep(min(backoff_seconds * round_no, max_backoff_seconds))
            round_no += 1
            responses = {
                shop_id: response
                for shop_id in shop_ids
                if (response := fetch(shop_id))
            }
            results |= {
                shop_id: (shop_id, *response, round_no)
                for shop_id, response in responses.items()
            }
            shop_ids = [
                shop_id
                for shop_id, (status, _) in responses.items()
                if status in RETRYABLE_STATUS_CODES
            ]
        return list(results.values())

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = fetch_with_retries(batch["shop_id"].tolist())
            yield pd.DataFrame(
                results, columns=["shop_id", "status", "body", "requests"], dtype=object
            )

    return lambda ids: ids.mapInPandas(
        fetch_batches, "shop_id bigint, status int, body string, requests int"
    )


def explode_dishes(responses: DataFrame) -> DataFrame:
    """Return one row per dish in each successful response; menus and dishes may be arrays or single objects."""
    shops = with_json_object(
        responses.where(F.col("status") == FOUND), "shop", F.col("body")
    )
    menus = follow(shops, "shop", "menus", "menu_no", "menu")
    menus = menus.withColumn("menu_title", member("menu", "title"))
    return follow(menus, "menu", "dishes", "dish_no", "dish").select(
        *("shop_id", "attempt", "menu_no", "dish_no", "menu_title"),
        member("dish", "name").alias("dish_name"),
        member("dish", "price", "double").alias("price"),
    )


def fetch_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shops requested in each retry round, in total and by outcome."""
    requests = simulate_requests(read_table(spark, data_dir, "shop_responses"))
    return requests.groupBy(F.col("request_no").alias("round_no")).agg(
        F.count("*").alias("requested"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS `{outcome}`")
            for outcome in OUTCOMES
        ),
    )


def shop_dish_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every dish and its price from the menus returned by the service."""
    return explode_dishes(
        repartition_if_small(read_table(spark, data_dir, "shop_responses"))
    )
