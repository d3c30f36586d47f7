"""Monthly app install reports, uploaded to a bucket as UTF-16 CSV files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.codecs import csv_records
from weirhouse.functions.dates import DateRange
from weirhouse.functions.staged import DATE, INTEGER
from weirhouse.functions.totals import totals
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.sources.bucket import get_latest_uploads
from weirhouse.sources.folders import Folder, Bookmark
from weirhouse.sources.formats import REPORT_TEXT
from weirhouse.sources.schemas import strings
from weirhouse.sources.scratch import create_scratch_folder
from weirhouse.sources.stored import StoredTable
from weirhouse.sources.tables import read_table

# Path pattern, encoding and columns of the app store's monthly report for a package.
REPORT_PATH_PATTERN = (
    r"\Astats/installs/installs_([^/]+)_([0-9]{4})(0[1-9]|1[0-2])_overview\.csv\z"
)
REPORT_ENCODING = "utf-16-le"
REPORT_COLUMNS = {
    "report_date": "Date",
    "package_name": "Package Name",
    "current_device_installs": "Current Device Installs",
    "daily_device_installs": "Daily Device Installs",
    "daily_device_uninstalls": "Daily Device Uninstalls",
    "daily_device_upgrades": "Daily Device Upgrades",
    "current_user_installs": "Current User Installs",
    "total_user_installs": "Total User Installs",
    "daily_user_installs": "Daily User Installs",
    "daily_user_uninstalls": "Daily User Uninstalls",
}
MONTHLY_PARTITIONS = {"p_file_dt": "file_dt"}


def filter_report_files(files: DataFrame) -> DataFrame:
    """Keep uploads matching the report path pattern, adding ``package`` and ``file_dt`` from the path."""
    package, year, month = (
        F.regexp_extract("file_path", REPORT_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    file_dt = F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
    reports = files.filter(F.col("file_path").rlike(REPORT_PATH_PATTERN))
    return reports.withColumns({"package": package, "file_dt": file_dt})


@dataclass(frozen=True)
class ReportFeed:
    """An incremental feed that defines which reports to ingest and which columns to export.

    Attributes:
        days: a report is ingested if its month starts within this range.
        chunk_days: number of days processed between bookmark updates.
        offset_days: bookmark offset; -1 reprocesses the latest month, which may be incomplete.
        columns: maps each output column to its CSV header.
        literals: maps each constant output column to its value.
    """

    days: DateRange = DateRange(date(2015, 8, 1), date(2016, 10, 1))
    chunk_days: int = 30
    offset_days: int = -1
    columns: Mapping[str, str] = field(default_factory=REPORT_COLUMNS.copy)
    literals: Mapping[str, str] = field(default_factory=lambda: {"account": "main"})

    def records(self, files: DataFrame) -> DataFrame:
        """Parse the records from the latest upload of every report in the date range."""
        return self._parsed(self._current(files, self.days))

    def exported(self, folder: Folder) -> StoredTable:
        """Return the export table that :meth:`ingest` writes under ``folder``."""
        lineage_schema = {"file_path": "string", "row_no": "int", "file_dt": "date"}
        schema = lineage_schema | strings(*self.literals, *self.columns)
        return StoredTable(folder / "reports", schema, REPORT_TEXT, MONTHLY_PARTITIONS)

    def ingest(self, files: DataFrame, folder: Folder) -> Iterator[DateRange]:
        """Export reports from the bookmarked date onward, yielding each chunk after any bookmark update.

        Available months come from the file listing; a report is parsed only when its chunk is processed.
        """
        bookmark = Bookmark(folder / "mark")
        export_table = self.exported(folder)
        resume_date = bookmark.read().get("next_start", self.days.start.isoformat())
        pending_range = DateRange(
            max(date.fromisoformat(resume_date), self.days.start), self.days.end
        )
        reports = self._current(files, pending_range)
        months = [month for month, in reports.select("file_dt").distinct().collect()]
        for chunk in pending_range.chunks(self.chunk_days):
            chunk_months = [
                month for month in months if chunk.start <= month <= chunk.end
            ]
            for month in chunk_months:
                export_table.replace_folder(
                    month, self._parsed(reports.filter(F.col("file_dt") == month))
                )
            if chunk_months or not bookmark.read():
                high_watermark = max(chunk_months, default=self._day_before)
                bookmark.write(
                    next_start=str(
                        high_watermark + timedelta(days=1 + self.offset_days)
                    )
                )
            yield chunk

    def plan(self, files: DataFrame) -> DataFrame:
        """Return the report count and next bookmark per package and chunk, without reading file contents."""
        start, end = (F.lit(day) for day in self.days)
        month_in_range = F.when(F.col("file_dt").between(start, end), F.col("file_dt"))
        chunk_starts = F.sequence(
            start, end, F.make_dt_interval(F.lit(self.chunk_days))
        )
        chunks = (
            filter_report_files(files)
            .groupBy(F.col("package").alias("package_name"))
            .agg(F.collect_set(month_in_range).alias("months"))
            .withColumn("chunk_start", F.explode(chunk_starts))
            .withColumn(
                "chunk_end",
                F.least(F.date_add("chunk_start", self.chunk_days - 1), end),
            )
            .withColumn(
                "due",
                F.expr(
                    "filter(months, month -> month BETWEEN chunk_start AND chunk_end)"
                ),
            )
        )
        cumulative_window = Window.partitionBy("package_name").orderBy("chunk_start")
        high_watermark = F.coalesce(
            F.max(F.array_max("due")).over(cumulative_window), F.lit(self._day_before)
        )
        return chunks.select(
            "package_name",
            "chunk_start",
            "chunk_end",
            F.size("due").cast("bigint").alias("file_count"),
            F.date_add(high_watermark, 1 + self.offset_days).alias("next_start"),
        )

    @property
    def _day_before(self) -> date:
        return self.days.start - timedelta(days=1)

    def _current(self, files: DataFrame, date_range: DateRange) -> DataFrame:
        return get_latest_uploads(
            filter_report_files(files).filter(F.col("file_dt").between(*date_range))
        )

    def _parsed(self, reports: DataFrame) -> DataFrame:
        records = csv_records(
            F.col("content"), list(self.columns.values()), REPORT_ENCODING
        )
        return reports.select(
            "file_path", "file_dt", F.posexplode(records).alias("position", "fields")
        ).select(
            "file_path",
            F.expr("position + 1 AS row_no"),
            "file_dt",
            *(F.lit(value).alias(name) for name, value in self.literals.items()),
            *(
                F.expr(f"fields[{n}] AS `{name}`")
                for n, name in enumerate(self.columns)
            ),
        )


DEFAULT_FEED = ReportFeed()


def compute_monthly_totals(records: DataFrame) -> DataFrame:
    """Compute totals per app and month, deduplicating each day by the highest file path and row number."""
    daily_records = records.selectExpr(
        "file_path",
        "row_no",
        "package_name",
        f"{DATE.parse('report_date')} AS day",
        f"{INTEGER.parse('daily_user_installs')} AS user_installs",
        f"{INTEGER.parse('daily_user_uninstalls')} AS user_uninstalls",
        f"bigint({INTEGER.parse('current_user_installs')}) AS installed",
    ).dropna(subset=["package_name", "day"])
    return (
        get_latest_per_key(
            daily_records, ["package_name", "day"], "file_path", "row_no"
        )
        .groupBy("package_name", F.trunc("day", "month").alias("month_dt"))
        .agg(
            F.count("*").alias("day_count"),
            *totals(["user_installs", "user_uninstalls"]),
            F.expr(
                "max_by(installed, day) FILTER (WHERE installed IS NOT NULL) AS closing_user_installs"
            ),
        )
    )


def install_report_feed(
    spark: SparkSession, data_dir: str, feed: ReportFeed = DEFAULT_FEED
) -> DataFrame:
    """Ingest the install reports in chunks and export their daily metrics, partitioned by month."""
    folder = create_scratch_folder(spark, "installs")
    list(feed.ingest(read_table(spark, data_dir, "landed_files"), folder))
    return feed.exported(folder).read()


def report_chunk_plan(
    spark: SparkSession, data_dir: str, feed: ReportFeed = DEFAULT_FEED
) -> DataFrame:
    """Preview the report count and resume date per app and chunk, without ingesting anything."""
    return feed.plan(read_table(spark, data_dir, "landed_files"))


def install_monthly_totals(
    spark: SparkSession, data_dir: str, feed: ReportFeed = DEFAULT_FEED
) -> DataFrame:
    """Return each app's monthly installs, uninstalls and month-end installed base."""
    return compute_monthly_totals(
        feed.records(read_table(spark, data_dir, "landed_files"))
    )
