"""Upsert show and product loads into dimension tables.

Each table records its last merged load and next available id in metadata that is committed together
with the rows. A restarted job resumes from the next load and never reassigns surrogate keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.dimension import extend_dictionary
from weirhouse.operators.numbering import get_next_id
from weirhouse.plans.warehouse.layout import (
    CATEGORY_LEVELS,
    MODEL_KEYWORD,
    ODS_PRODUCT,
    ODS_SHOW,
    Table,
    Warehouse,
    get_quarantine_table,
)
from weirhouse.plans.warehouse.rules import PRODUCTS, SHOWS, DimensionExport
from weirhouse.session import run_concurrently
from weirhouse.sources.exports import read_export, restore_exports
from weirhouse.sources.formats import PARQUET
from weirhouse.sources.schemas import union_all
from weirhouse.sources.tables import SCHEMAS, read_table

# A load is named by the digits of its timestamp, to microseconds, so names sort chronologically.
LOAD_NAME_EXPR = "rpad(regexp_replace(string(load_ts), '[^0-9]', ''), 20, '0')"


def get_delta_table(export: DimensionExport) -> Table:
    """Return an export's delta table definition: one partition per load, with the latest record per key."""
    schema = {**SCHEMAS[export.table], "load": "string"}
    return Table(f"delta.{export.table}", schema, PARQUET, {"p_load": "load"})


def merge_loads(
    staged_df: DataFrame,
    export: DimensionExport,
    warehouse: Warehouse,
    table: Table,
    at_once: bool,
    run_name: str,
) -> Iterator[str]:
    """Merge pending loads into the dimension, yielding the latest load name after each merge.

    Args:
        at_once: merge all loads in a single batch instead of one at a time. The rows and ids are
            the same; the dimension is rewritten only once, but an interruption loses all progress.
        run_name: identifies the quarantine table for rejected records.
    """
    dimension = warehouse[table]
    deltas = warehouse[get_delta_table(export)]
    pending = export.deltas(staged_df).withColumn("load", F.expr(LOAD_NAME_EXPR))
    pending = pending.filter(F.col("load") > dimension.note().get("load", ""))
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse[get_quarantine_table(export, run_name)].replace(
                export.rejected(staged_df)
            ),
            lambda: deltas.replace(pending),
        ],
    )
    loads = deltas.folder_values()
    for batch in [loads] if at_once and loads else [[load] for load in loads]:
        current_rows = dimension.read()
        first_id = dimension.note().get("next_id") or get_next_id(current_rows, "dw_id")
        existing_rows, new_rows = export.dimension.changes(
            deltas.read_folders(batch), current_rows, first_id
        )
        dimension.replace(
            existing_rows.unionByName(new_rows),
            load=batch[-1],
            next_id=first_id + new_rows.count(),
        )
        yield batch[-1]
    if not dimension.exists():
        dimension.replace(dimension.read())


def merge_shows(
    staged_df: DataFrame,
    warehouse: Warehouse,
    at_once: bool = False,
    run_name: str = "full",
) -> list[str]:
    """Update the show dimension and return the latest load name of each merge."""
    return list(merge_loads(staged_df, SHOWS, warehouse, ODS_SHOW, at_once, run_name))


def merge_products(
    staged_df: DataFrame,
    warehouse: Warehouse,
    at_once: bool = False,
    run_name: str = "full",
) -> list[str]:
    """Update only the product dimension and return the latest load name of each merge."""
    return list(
        merge_loads(staged_df, PRODUCTS, warehouse, ODS_PRODUCT, at_once, run_name)
    )


def merge_catalogue(
    staged_df: DataFrame,
    warehouse: Warehouse,
    at_once: bool = False,
    run_name: str = "full",
) -> None:
    """Update the product dimension and the category dictionary, keeping them in sync.

    The initial dictionary update recovers from a previous run that stopped between the two writes.
    """
    update_dictionary(warehouse)
    for _ in merge_loads(
        staged_df, PRODUCTS, warehouse, ODS_PRODUCT, at_once, run_name
    ):
        update_dictionary(warehouse)


def unpivot_categories(products: DataFrame, *columns: str) -> DataFrame:
    """Unpivot both category levels into a single ``dw_keyword`` column."""
    return products.selectExpr(
        *columns, f"explode(array({', '.join(CATEGORY_LEVELS)})) AS dw_keyword"
    )


def update_dictionary(warehouse: Warehouse) -> None:
    """Assign ids to the stored products' category keywords that are missing from the dictionary.

    A keyword added by one load and removed by the next still gets an id. If the product dimension
    is several loads ahead, keywords from the intermediate loads are therefore read from their deltas.
    """
    products = warehouse[ODS_PRODUCT]
    dictionary = warehouse[MODEL_KEYWORD]
    product_load = products.note().get("load", "")
    dictionary_load = dictionary.note().get("load", "")
    if dictionary.exists() and dictionary_load == product_load:
        return
    keywords = dictionary.read()
    if products.exists():
        deltas = warehouse[get_delta_table(PRODUCTS)]
        skipped_deltas = deltas.read_folders(
            load
            for load in deltas.folder_values()
            if dictionary_load < load < product_load
        )
        current_products = products.read().withColumn("load", F.lit(product_load))
        keywords = extend_dictionary(
            unpivot_categories(union_all([skipped_deltas, current_products]), "load"),
            keywords,
            "load",
        )
    dictionary.replace(keywords, load=product_load)


def _read_archived_export(
    spark: SparkSession, data_dir: str, export: DimensionExport
) -> DataFrame:
    return read_export(restore_exports(spark, data_dir, export.table), export.table)


def ods_show_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the show loads; a show's audit timestamp is its first known begin time."""
    warehouse = Warehouse.temporary(spark)
    merge_shows(_read_archived_export(spark, data_dir, SHOWS), warehouse)
    return warehouse[ODS_SHOW].read()


def ods_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue loads; a missing attribute keeps its existing value."""
    warehouse = Warehouse.temporary(spark)
    merge_products(_read_archived_export(spark, data_dir, PRODUCTS), warehouse)
    return warehouse[ODS_PRODUCT].read()


def keyword_dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category keyword a stable id that is shared across category levels."""
    warehouse = Warehouse.temporary(spark)
    merge_catalogue(_read_archived_export(spark, data_dir, PRODUCTS), warehouse)
    return warehouse[MODEL_KEYWORD].read()


def product_last_seen_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue with a last-seen timestamp, to identify products no longer in the feed."""
    dimension = replace(PRODUCTS.dimension, advance_latest=True)
    merged = dimension.merge(
        PRODUCTS.deltas(read_table(spark, data_dir, PRODUCTS.table))
    )
    audit_columns = [
        "dw_id",
        "dw_src_id",
        "dw_first_ts",
        "dw_latest_ts",
        "dw_latest_dt",
    ]
    return merged.select(*audit_columns, *dimension.attributes)
