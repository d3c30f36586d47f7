"""Reading-time logs: hourly files of ``<clock>|reader|<query string>`` lines on several hosts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.dates import epoch_millis_to_date
from weirhouse.functions.sketches import build_distinct_sketch, estimate_distinct_count
from weirhouse.functions.staged import INTEGER
from weirhouse.functions.templates import RollingFiles
from weirhouse.functions.text import parse_query_params, get_query_param
from weirhouse.functions.totals import totals
from weirhouse.operators.lookup import lookup
from weirhouse.operators.reshape import with_column_once
from weirhouse.sources.scratch import materialize
from weirhouse.sources.tables import read_table

# Deduplication key: identifies a log line, which may be delivered more than once.
LINE_KEY = ["host", "file_name", "byte_offset"]
LOG_FILES = RollingFiles(
    "readtime_{year}{month}{day}{hour}.log", start=datetime(2016, 6, 1)
)
CHECKED_FILES = replace(LOG_FILES, end=datetime(2016, 6, 5))
READER_UTC_OFFSET_HOURS = 8


def _extract_query_string() -> Column:
    return F.get(F.split("line", r"\|", 4), 2)


def parameters(lines: DataFrame) -> DataFrame:
    """Return one row per log line and query parameter name."""
    params = lines.select(
        *LINE_KEY, F.inline(parse_query_params(_extract_query_string()))
    )
    return params.selectExpr(*LINE_KEY, "name AS param_name", "value AS param_value")


def parse_reading_events(lines: DataFrame) -> DataFrame:
    """Add the reader's local date, ``user_id`` and ``read_time``, plus a rejection ``reason`` if any is invalid."""
    query = _extract_query_string()
    column_to_param = {
        "millis": "readingTime",
        "user_id": "userId",
        "seconds": "logTime",
    }
    event_time_ms = F.expr(r"if(millis RLIKE r'\A[0-9]{1,13}\z', bigint(millis), NULL)")
    reason_expr = """CASE
        WHEN dt IS NULL THEN 'bad readingTime'
        WHEN user_id IS NULL OR user_id = '' THEN 'no userId'
        WHEN read_time IS NULL THEN 'bad logTime' END"""
    param_values = F.struct(
        *(
            get_query_param(query, param).alias(name)
            for name, param in column_to_param.items()
        )
    )
    return (
        with_column_once(lines, "sent", param_values)
        .select(*lines.columns, "sent.*")
        .withColumn("dt", epoch_millis_to_date(event_time_ms, READER_UTC_OFFSET_HOURS))
        .withColumn("read_time", F.expr(INTEGER.parse("seconds")))
        .withColumn("reason", F.expr(reason_expr))
        .drop("millis", "seconds")
    )


def compute_file_coverage(lines: DataFrame, files: RollingFiles) -> DataFrame:
    """Compute the distinct line count and resume offset for every host and expected file."""
    file_stats = (
        lines.filter(files.moment_of(F.col("file_name")).isNotNull())
        .groupBy(*LINE_KEY)
        .agg(F.max(F.octet_length("line")).alias("bytes"))
        .groupBy("host", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("max_by(byte_offset + bytes + 1, byte_offset) AS resume_offset"),
        )
    )
    host_timestamps = (
        lines.select("host").distinct().withColumn("moment", F.explode(files.moments()))
    )
    expected_files = host_timestamps.select(
        "host", files.name_at(F.col("moment")).alias("file_name")
    )
    return expected_files.join(file_stats, ["host", "file_name"], "left").fillna(0)


def estimate_active_readers(lines: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct readers per day and over a trailing window, using one sketch per day."""
    valid_events = (
        parse_reading_events(lines)
        .filter("reason IS NULL")
        .select(*LINE_KEY, "dt", "user_id")
        .distinct()
    )
    daily_sketches = valid_events.groupBy(F.col("dt").alias("read_on")).agg(
        F.count("*").alias("lines"), build_distinct_sketch("user_id").alias("sketch")
    )
    is_same_day = F.col("dt") == F.col("read_on")
    return (
        daily_sketches.withColumn(
            "dt",
            F.explode(F.sequence("read_on", F.date_add("read_on", trailing_days - 1))),
        )
        .groupBy("dt")
        .agg(
            F.sum(F.when(is_same_day, F.col("lines"))).alias("line_count"),
            estimate_distinct_count(F.when(is_same_day, F.col("sketch"))).alias(
                "readers"
            ),
            estimate_distinct_count("sketch").alias(f"readers_{trailing_days}d"),
        )
        .filter("line_count IS NOT NULL")
    )


def sessionize(
    lines: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each reader's deduplicated events into sessions at gaps of at least ``session_gap``.

    Events in the same time bucket of width ``session_gap`` always share a session. They are therefore
    pre-aggregated per bucket, so the time range bounds the sort size even for the most active reader.
    """
    gap_ms = session_gap // timedelta(milliseconds=1)
    if gap_ms < 1:
        raise ValueError("the pause must be at least a millisecond")
    event_time_ms = get_query_param(_extract_query_string(), "readingTime").try_cast(
        "bigint"
    )
    event_columns = {
        "start_ms": event_time_ms,
        "end_ms": event_time_ms,
        "book": get_query_param(_extract_query_string(), "bookId"),
    }
    events = (
        parse_reading_events(lines)
        .filter("reason IS NULL")
        .withColumns(event_columns)
        .select(*LINE_KEY, "user_id", "read_time", *event_columns)
    )
    time_bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    grouped = events.distinct().groupBy(
        "user_id", F.expr(f"start_ms div {gap_ms}").alias("stretch"), "book"
    )
    book_totals = materialize(
        grouped.agg(
            *time_bounds, F.count("*").alias("line_count"), *totals(["read_time"])
        ),
        "stretches",
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch")
    session_numbers = (
        book_totals.groupBy("user_id", "stretch")
        .agg(*time_bounds)
        .withColumn(
            "paused", F.col("start_ms") - F.lag("end_ms").over(user_window) >= gap_ms
        )
        .select(
            "user_id",
            "stretch",
            F.count_if("paused").over(user_window).alias("session_no"),
        )
    )
    book_count = F.count_distinct(F.nullif("book", F.lit(""))).alias("book_cnt")
    return (
        lookup(book_totals, session_numbers, ["user_id", "stretch"], "inner")
        .groupBy("user_id", "session_no")
        .agg(*time_bounds, *totals(["line_count", "read_time"]), book_count)
        .drop("session_no")
    )


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's sessions across hosts and days, with start, end, reading time and book count."""
    return sessionize(read_table(spark, data_dir, "read_log"))


def read_log_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line's query parameters in long format, for exploring what clients send."""
    return parameters(read_table(spark, data_dir, "read_log").distinct())


def log_file_coverage(
    spark: SparkSession, data_dir: str, files: RollingFiles = CHECKED_FILES
) -> DataFrame:
    """Report which hourly files each host has delivered and the offsets where log shipping would resume."""
    return compute_file_coverage(read_table(spark, data_dir, "read_log"), files)


def daily_readers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active readers."""
    return estimate_active_readers(read_table(spark, data_dir, "read_log"))
