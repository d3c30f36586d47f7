"""Streaming enrichment of shop IDs using the lookup service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import build_store_key
from weirhouse.plans.feeds.shops import FOUND, NOT_FOUND, Lookup, make_recorded_lookup
from weirhouse.sources.folders import Folder
from weirhouse.sources.schemas import strings
from weirhouse.sources.scratch import create_scratch_folder
from weirhouse.sources.tables import read_table
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.replay import Archive, replay
from weirhouse.streaming.stores import AppendLog, KeyedStore, Snapshot

FAILURE_SCHEMA = {"shop_id": "bigint", "status": "int", "requests": "int"}
STORED_SHOP_SCHEMA = {
    "shop_id": "bigint",
    **strings("store_key", "store_value"),
    "requests": "int",
}


class ShopEnrichment(StreamJob):
    """Upserts the response for each shop ID, drops unknown IDs and records failed lookups."""

    inputs = ("shop_responses",)

    def __init__(self, folder: Folder, lookup: Lookup):
        super().__init__(folder)
        self.lookup = lookup
        self.answers = Snapshot(
            folder / "answers", {**FAILURE_SCHEMA, "body": "string"}
        )
        self.shops = KeyedStore(folder / "shops", STORED_SHOP_SCHEMA, keys=["shop_id"])
        self.failures = AppendLog(folder / "failures", FAILURE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The service may respond differently on a retry, so persist its responses before using them.
        if not self.answers.has(batch_id):
            self.answers.write(
                batch_id, self.lookup(batch.select("shop_id").distinct())
            )
        responses = self.answers.read(before=batch_id + 1)
        found_shops = responses.filter(F.col("status") == FOUND).withColumns(
            {
                "store_key": build_store_key(":", "shop", F.col("shop_id"), "json"),
                "store_value": F.coalesce("body", F.lit("")),
            }
        )
        failed_lookups = responses.filter(
            f"status IS NULL OR status NOT IN ({FOUND}, {NOT_FOUND})"
        )
        self.together(
            lambda: self.shops.upsert(batch_id, found_shops),
            lambda: self.failures.write(batch_id, failed_lookups),
        )

    def result(self) -> DataFrame:
        return self.shops.read()


def shop_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the shop store from recorded service responses, retrying transient failures."""
    responses = read_table(spark, data_dir, "shop_responses")
    job = ShopEnrichment(
        create_scratch_folder(spark, "shops"), make_recorded_lookup(responses)
    )
    return replay(job, Archive(responses.select("shop_id").distinct(), "shop_id"))
