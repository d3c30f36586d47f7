"""Dataset descriptions, uploaded to a bucket as XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.codecs import xml_attributes
from weirhouse.sources.bucket import get_latest_uploads
from weirhouse.sources.folders import Folder
from weirhouse.sources.scratch import materialize, create_scratch_folder
from weirhouse.sources.stored import StoredTable
from weirhouse.sources.tables import read_table

FIELD_PATH = ("analytic", "dataset", "fielda")
FIELD_ATTRIBUTES = ("flow", "type")


def get_malformed_documents_table(folder: Folder) -> StoredTable:
    """Return the quarantine table for empty or malformed uploads."""
    return StoredTable(
        folder / "malformed", {"file_path": "string", "upload_no": "bigint"}
    )


def extract_fields(files: DataFrame, malformed_table: StoredTable) -> DataFrame:
    """Return one row per dataset field in each document's latest upload, quarantining malformed uploads."""
    documents = get_latest_uploads(files.filter(F.col("file_path").endswith(".xml")))
    fields = xml_attributes(F.col("content"), FIELD_PATH, FIELD_ATTRIBUTES)
    parsed = materialize(
        documents.select("file_path", "upload_no", fields.alias("fields")), "xml"
    )
    malformed_table.replace(parsed.filter("fields IS NULL"))
    return parsed.selectExpr(
        "file_path", "posexplode(fields) AS (position, field)"
    ).selectExpr(
        "file_path",
        "position + 1 AS field_no",
        "field[0] AS flow",
        "field[1] AS field_type",
    )


def xml_field_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow direction and type of every field declared in the dataset descriptions."""
    malformed_table = get_malformed_documents_table(
        create_scratch_folder(spark, "descriptions")
    )
    return extract_fields(read_table(spark, data_dir, "landed_files"), malformed_table)
