"""Directory-backed tables with staged overwrites, so readers never see a partial write."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import PARQUET, FileFormat
from weirhouse.sources.schemas import Schema, conform_to_schema, empty

METADATA_FILE = "_note.json"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """A directory-backed table with a declared schema. Supports one writer at a time.

    ``partitions`` maps each partition column to its source column, as in
    ``{"p_dw_dt": "dw_dt"}``. If the names differ, the source column is also kept in the data files.
    """

    folder: Folder
    schema: Schema
    format: FileFormat = PARQUET
    partitions: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been written, completing an interrupted swap first."""
        self._finish_folder_swap()
        return self.folder.exists() or self._finish_swap()

    def required(self) -> StoredTable:
        """Return the table, or raise if it is missing so that a job cannot mistake it for empty input."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self

    def read(self) -> DataFrame:
        """Read the declared columns. Return an empty DataFrame if the table does not exist yet."""
        return self.read_with_partitions().selectExpr(*self.schema)

    def read_with_partitions(self) -> DataFrame:
        """Read the declared columns, followed by the partition columns."""
        partition_schema = {
            name: self.schema[source_col]
            for name, source_col in self.partitions.items()
        }
        schema = {**self.schema, **partition_schema}
        if not self.exists():
            return empty(self.folder.spark, schema)
        return self.format.read(self.folder.spark, self.folder.path, schema)

    def folder_values(self) -> list[str]:
        """Return the top-level partition values as sorted strings."""
        names = self.folder.names() if self.exists() else []
        return [name.partition("=")[2] for name in names if "=" in name]

    def read_folders(self, values: Iterable[object]) -> DataFrame:
        """Read the given top-level partitions without listing the files of any others."""
        partition_col = next(iter(self.partitions))
        existing_values = sorted(
            {str(value) for value in values} & set(self.folder_values())
        )
        if not existing_values:
            return empty(self.folder.spark, self.schema)
        paths = [
            (self.folder / f"{partition_col}={value}").path for value in existing_values
        ]
        file_format = self.format.using(basePath=self.folder.path)
        return file_format.read(self.folder.spark, paths, self.schema).selectExpr(
            *self.schema
        )

    def note(self) -> dict[str, Any]:
        """Return the metadata recorded by the last full overwrite."""
        return (self.exists() and self.folder.read_json(METADATA_FILE)) or {}

    def replace(
        self,
        df: DataFrame,
        *,
        gather: bool = True,
        quarantine: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the table by staging the data and metadata, then swapping them in together.

        ``df`` may be derived from the table itself. A failure at any point leaves either the
        previous version or the new one. The previous version is kept under ``_retired``. For
        ``gather``, see :meth:`FileFormat.write`. If ``quarantine`` is given, rows whose first
        partition column is null are passed to it before the swap and excluded from the table.
        """
        staging_dir = self._beside("_staging") / str(time.time_ns())
        self._write(df, staging_dir, "errorifexists", gather)
        if quarantine:
            self._take_out_null_folder(staging_dir, quarantine)
        staging_dir.write_json(METADATA_FILE, metadata)
        self._finish_swap()
        staging_dir.move_to(self._ready)
        self._finish_swap()

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions without modifying existing files."""
        self._finish_swap()
        self._write(df, self.folder, "append")

    def replace_folder(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition of a table with a single partition column. An empty ``df`` clears it."""
        (partition_col,) = self.partitions
        data_schema = {
            name: dtype for name, dtype in self.schema.items() if name != partition_col
        }
        self._finish_swap()
        StoredTable(
            self.folder / f"{partition_col}={value}", data_schema, self.format
        ).replace(df)

    def replace_folders(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite only the top-level partitions present in ``df`` (dynamic partition overwrite).

        ``df`` may be derived from the table itself. It is fully staged before the first
        partition is swapped, and an interrupted swap is completed before the next read.
        For ``gather``, see :meth:`FileFormat.write`.
        """
        staging_dir = self._beside("_staging") / str(time.time_ns())
        self._write(df, staging_dir, "errorifexists", gather)
        self._finish_swap()
        staging_dir.move_to(self._ready_folders)
        self._finish_folder_swap()

    @property
    def _ready_folders(self) -> Folder:
        return self._beside("_staging") / "ready-folders"

    @property
    def _ready(self) -> Folder:
        return self._beside("_staging") / "ready"

    def _beside(self, dir_name: str) -> Folder:
        return self.folder.parent / dir_name / self.folder.name

    def _finish_swap(self) -> bool:
        """Commit a fully staged table, and return whether there was one."""
        self._finish_folder_swap()
        ready_dir = self._ready
        if not ready_dir.exists():
            return False
        if self.folder.exists():
            self.folder.move_to(self._beside("_retired") / str(time.time_ns()))
        ready_dir.move_to(self.folder)
        return True

    def _finish_folder_swap(self) -> None:
        """Commit any fully staged partitions."""
        ready_dir = self._ready_folders
        if not ready_dir.exists():
            return
        archive_dir = self._beside("_retired") / str(time.time_ns())
        existing_names = set(self.folder.create().names())
        for name in (name for name in ready_dir.names() if "=" in name):
            if name in existing_names:
                (self.folder / name).move_to(archive_dir / name)
            (ready_dir / name).move_to(self.folder / name)
        ready_dir.move_to(archive_dir / "_staged")

    def _take_out_null_folder(
        self, staging_dir: Folder, quarantine: Callable[[DataFrame], None]
    ) -> None:
        null_partition_dir = (
            staging_dir / f"{next(iter(self.partitions))}={NULL_PARTITION_VALUE}"
        )
        with staging_dir.parent.temporary("aside") as temp_dir:
            if null_partition_dir.exists():
                null_partition_dir.move_to(temp_dir / "rows")
            quarantine(StoredTable(temp_dir / "rows", self.schema, self.format).read())

    def _write(
        self, df: DataFrame, target: Folder, mode: str, gather: bool = True
    ) -> None:
        partition_cols = {
            name: F.col(source_col) for name, source_col in self.partitions.items()
        }
        output_df = conform_to_schema(df, self.schema).withColumns(partition_cols)
        self.format.write(output_df, target.path, list(partition_cols), mode, gather)
