"""Staged exports: CSV files with a header, discovered recursively under ``<folder>/<table>``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import run_concurrently
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import STAGED_EXPORT
from weirhouse.sources.schemas import empty
from weirhouse.sources.scratch import create_scratch_folder
from weirhouse.sources.tables import SCHEMAS, read_table, repartition_if_small

# Holds the raw text of a record that does not match the declared schema; null otherwise.
CORRUPT_RECORD_COLUMN = "broken_record"
# Session setting: "true" makes files splittable across tasks. Only safe if no field contains a newline.
SINGLE_LINE_SETTING = "spark.weirhouse.exports.singleLine"


def read_export(
    exports_dir: Folder, table: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read an export with its declared schema plus ``CORRUPT_RECORD_COLUMN``.

    ``files`` restricts the read to the given paths, relative to ``exports_dir``.
    """
    spark = exports_dir.spark
    schema = {**SCHEMAS[table], CORRUPT_RECORD_COLUMN: "string"}
    if files is not None and not files:
        return empty(spark, schema)
    multi_line = spark.conf.get(SINGLE_LINE_SETTING, "false") != "true"
    reader = STAGED_EXPORT.using(
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, multiLine=multi_line
    )
    glob_escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in files or [table]
    ]
    return reader.read(
        spark, [(exports_dir / name).path for name in glob_escaped_paths], schema
    )


@dataclass(frozen=True)
class IngestionLedger:
    """Tracks ingested export files, with one entry per run.

    Delivered files must be immutable because each is ingested only once.
    """

    folder: Folder

    def size(self) -> int:
        """Return the number of entries."""
        return sum(name.endswith(".json") for name in self.folder.names())

    def entry(self, run_id: int) -> list[str]:
        """Return the file paths for a run, relative to the exports root."""
        return self.folder.read_json(f"{run_id}.json")

    def add(self, files: Sequence[str]) -> int:
        """Record a run's files and return its run ID."""
        run_id = self.size()
        self.folder.write_json(f"{run_id}.json", files)
        return run_id

    def unseen(self, exports_dir: Folder, *tables: str) -> list[str]:
        """Return the export files for the given tables that are not yet in the ledger."""
        root = f"{unquote(urlsplit(quote(exports_dir.uri, safe=':/')).path)}/"
        listings = [
            read_export(exports_dir, table).inputFiles()
            for table in tables
            if (exports_dir / table).exists()
        ]
        relative_paths = {
            unquote(urlsplit(file).path).removeprefix(root)
            for files in listings
            for file in files
        }
        return sorted(relative_paths.difference(*map(self.entry, range(self.size()))))


def restore_exports(spark: SparkSession, data_dir: str, *tables: str) -> Folder:
    """Recreate export files from archived source tables, preserving every row."""
    exports_dir = create_scratch_folder(spark, "exports")

    def restore_table(table: str) -> None:
        df = repartition_if_small(read_table(spark, data_dir, table))
        STAGED_EXPORT.write(df, (exports_dir / table / "restored").path)

    run_concurrently(spark, [partial(restore_table, table) for table in tables])
    return exports_dir
