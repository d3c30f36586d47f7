"""Inspect the staged tables: ad hoc SQL, data quality profiling and wide-column cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.staged import is_null_token, is_present
from weirhouse.operators.reshape import to_cells
from weirhouse.plans.warehouse.rules import EXPORTS, Export
from weirhouse.sources.schemas import union_all
from weirhouse.sources.tables import STAGED_TABLES, read_table

PRODUCT_FAMILIES = {
    "cf1": {"date": "load_dt", "code": "category_1"},
    "cf2": {"name": "product_name"},
}


def register_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = STAGED_TABLES
) -> None:
    """Register source tables as temporary views."""
    for table in tables:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    tables: Iterable[str] = STAGED_TABLES,
) -> DataFrame:
    """Register the given tables as temporary views and run a SQL query."""
    register_tables(spark, data_dir, tables)
    return spark.sql(query)


def audit_fields(staged_df: DataFrame, export: Export) -> DataFrame:
    """Count null, null-token, valid and malformed values for all typed fields in a single pass."""
    field_exprs = [
        f"""struct(
            '{export.table}' AS table_name,
            '{name}' AS field_name,
            '{field_type.name}' AS field_type,
            count_if({name} IS NULL) AS null_count,
            count_if({is_null_token(name)}) AS token_count,
            count_if({field_type.fits(name)}) AS valid_count,
            count({name}) AS text_count)""" for name, field_type in export.typed.items()
    ]
    counts = staged_df.selectExpr(
        f"array({', '.join(field_exprs)}) AS fields"
    ).selectExpr("inline(fields)")
    malformed_count = F.expr("text_count - token_count - valid_count")
    return counts.withColumn("malformed_count", malformed_count).drop("text_count")


def catalog_sql_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each staged table by querying its temporary view with SQL."""
    counts = [
        run_sql(spark, data_dir, f"select count(*) from {table} limit 10", [table])
        .selectExpr(f"'{table}'", "*")
        .toDF("table_name", "row_count")
        for table in STAGED_TABLES
    ]
    return union_all(counts)


def staged_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each typed field are null, null tokens, valid or malformed."""
    typed_exports = [export for export in EXPORTS if export.typed]
    return union_all(
        audit_fields(read_table(spark, data_dir, export.table), export)
        for export in typed_exports
    )


def staged_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be quarantined, by export and reason, without loading them."""

    def get_reject_reasons(export: Export) -> DataFrame:
        rejected = export.rejected(read_table(spark, data_dir, export.table))
        return rejected.select(F.lit(export.table).alias("table_name"), "reason")

    by_reason = union_all(map(get_reject_reasons, EXPORTS)).groupBy(
        "table_name", "reason"
    )
    return by_reason.agg(F.count("*").alias("line_count"))


def wide_column_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert catalogue records to versioned cells for bulk loading into a wide-column store."""
    products = read_table(spark, data_dir, "stg_product").filter(is_present("barcode"))
    with_load_date = products.withColumn("load_dt", F.col("load_ts").cast("date"))
    return to_cells(
        with_load_date, key="barcode", version="line_seq", families=PRODUCT_FAMILIES
    )
