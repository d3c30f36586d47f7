"""Partition raw exports without casting or validating their fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.codecs import csv_records
from weirhouse.sources.bucket import get_latest_uploads
from weirhouse.sources.exports import read_export, restore_exports
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import RAW_TEXT, TEXT_LINES
from weirhouse.sources.schemas import Schema, strings
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.tables import SCHEMAS, read_table, repartition_if_small
from weirhouse.sources.text_folders import folder_value, write_partitioned_text

PartitionLevels = Sequence[tuple[str, int]]

SEPARATOR = "\x01"
# Reserved characters in the fields of schemaless records, and their escape sequences.
ESCAPES = (("%", "%25"), (SEPARATOR, "%01"), ("\n", "%0A"), ("\r", "%0D"))


def partition_export(
    exports: Folder, table: str, levels: PartitionLevels, target: Folder
) -> None:
    """Write an export with one partition level per ``(name, field position)``.

    Positions are zero-based indexes into the export's source fields. Each record starts with
    ``prt_path``, its unescaped partition path. A rerun overwrites only partitions that receive records.
    """
    fields = [
        name for name, data_type in SCHEMAS[table].items() if data_type == "string"
    ]
    if not levels or not all(0 <= position < len(fields) for _, position in levels):
        raise ValueError(
            f"{table} needs levels with field positions from 0 to {len(fields) - 1}"
        )
    partition_columns = {name: F.col(fields[position]) for name, position in levels}
    write_partitioned_text(
        read_export(exports, table),
        [_build_partition_path(partition_columns), *_get_record_schema(table)],
        partition_columns,
        RAW_TEXT,
        target,
    )


def read_partitioned(
    target: Folder, table: str, level_names: Sequence[str] = ()
) -> DataFrame:
    """Read the records written by :func:`partition_export`, with the requested partition columns."""
    schema = {"prt_path": "string", **_get_record_schema(table)}
    records = RAW_TEXT.using(recursiveFileLookup=True).read(
        target.spark, target.path, schema
    )
    return records.select(*schema, *map(folder_value, level_names))


def partition_files(
    files: DataFrame, encoding: str, levels: PartitionLevels, target: Folder
) -> None:
    """Partition a bucket's ``.csv`` files like :func:`partition_export`, without requiring a schema.

    Each record keeps all its fields, prefixed with ``prt_path``, its file path and its row number in
    that file. If a record is too short to have a partition field, that field is treated as empty.
    """
    if not levels or any(position < 0 for _, position in levels):
        raise ValueError("the files need levels with field positions from 0")
    csv_files = repartition_if_small(
        get_latest_uploads(files.filter(F.col("file_path").endswith(".csv")))
    )
    parsed = F.posexplode(csv_records(F.col("content"), None, encoding)).alias(
        "position", "fields"
    )
    partition_columns = {name: F.get("fields", position) for name, position in levels}
    fields = F.concat(
        F.array(
            _build_partition_path(partition_columns),
            "file_path",
            F.expr("string(position + 1)"),
        ),
        "fields",
    )
    line = F.array_join(
        F.transform(fields, lambda text: _replace_all(text, ESCAPES)), SEPARATOR, ""
    )
    with materialized(csv_files.select("file_path", parsed)) as records:
        write_partitioned_text(
            records, [line.alias("record")], partition_columns, TEXT_LINES, target
        )


def read_partitioned_files(
    target: Folder, level_names: Sequence[str] = ()
) -> DataFrame:
    """Read the records written by :func:`partition_files`, with the requested partition columns."""
    unescapes = [(code, character) for character, code in reversed(ESCAPES)]
    fields = F.transform(
        F.split("record", SEPARATOR),
        lambda text: F.when(text != "", _replace_all(text, unescapes)),
    )
    lines = TEXT_LINES.using(recursiveFileLookup=True).read(
        target.spark, target.path, strings("record")
    )
    return lines.select(
        fields.alias("record"), *map(folder_value, level_names)
    ).selectExpr(
        "record[0] AS prt_path",
        "record[1] AS file_path",
        "int(record[2]) AS row_no",
        "slice(record, 4, size(record)) AS fields",
        *level_names,
    )


def _build_partition_path(partition_columns: Mapping[str, Column]) -> Column:
    segments = (
        F.concat_ws("", F.lit(f"{name}="), value)
        for name, value in partition_columns.items()
    )
    return F.concat_ws("/", *segments).alias("prt_path")


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _get_record_schema(table: str) -> Schema:
    """Return the table's schema without the load time columns."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if not name.startswith("load_")
    }


def _partition_and_read_export(
    spark: SparkSession, data_dir: str, table: str, levels: PartitionLevels
) -> DataFrame:
    target = create_scratch_folder(spark, "raw")
    partition_export(restore_exports(spark, data_dir, table), table, levels, target)
    return read_partitioned(target, table)


def raw_order_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw order lines, partitioned by the unparsed pay date string."""
    return _partition_and_read_export(spark, data_dir, "stg_order", [("p_date", 0)])


def raw_multilevel_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw inventory records, partitioned by snapshot date and then by warehouse."""
    return _partition_and_read_export(
        spark, data_dir, "stg_inventory", [("p_date", 0), ("p_warehouse", 1)]
    )


def schemaless_export_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records of all landed CSV files without a schema, partitioned by their first field."""
    target = create_scratch_folder(spark, "raw")
    partition_files(
        read_table(spark, data_dir, "landed_files"),
        "utf-16-le",
        [("p_date", 0)],
        target,
    )
    return read_partitioned_files(target)
