"""App monitoring messages: reports of interface calls, wrapped in two layers of JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.documents import with_json_record
from weirhouse.operators.lookup import lookup
from weirhouse.operators.reshape import to_chart_points
from weirhouse.sources.schemas import to_ddl, strings
from weirhouse.sources.scratch import materialize
from weirhouse.sources.tables import read_table, repartition_if_small

REPORT_LOGGER = "APMInfoDev"
BASIC_INFO_FIELDS = {
    "app_id": "appID",
    "app_version": "appVersion",
    "device_model": "model",
    "mobile_os": "mobileOS",
    "os_version": "mobileOSVersion",
}

# Schemas for a message's three nesting levels. Leaves are read as strings to accept any JSON type.
ENVELOPE_SCHEMA = strings("message")
LOG_ENTRY_SCHEMA = strings("logger_name", "message")
REPORT_SCHEMA = {
    "basicInfo": f"struct<{to_ddl(strings(*BASIC_INFO_FIELDS.values()))}>",
    "interfaceInfos": f"array<struct<{to_ddl(strings('interfaceID', 'state', 'timeDuration'))}>>",
}

POSITION_COLUMNS = ("msg_ts", "partition_no", "msg_offset")
CALL_STATES = ("ok", "error", "timeout")

COUNTER_KEY = ["dt", "kind", "id"]
# Dashboard record fields: every call counts as a success, and the total duration is hard-coded.
COUNTER_VALUES = [
    "all_kind_num",
    "400 AS total_ts",
    "total_num",
    "total_num AS success_num",
]

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def parse_reports(messages: DataFrame, logger_name: str = REPORT_LOGGER) -> DataFrame:
    """Parse a logger's messages into reports with ``calls``, keeping those valid at all three JSON levels."""
    parsed = with_json_record(messages, "envelope", F.col("payload"), ENVELOPE_SCHEMA)
    parsed = with_json_record(
        parsed, "entry", F.col("envelope.message"), LOG_ENTRY_SCHEMA
    )
    parsed = parsed.filter(F.col("entry.logger_name") == logger_name)
    return with_json_record(
        parsed, "report", F.col("entry.message"), REPORT_SCHEMA
    ).select(
        *POSITION_COLUMNS,
        F.col("msg_ts").cast("date").alias("dt"),
        *(
            F.col(f"report.basicInfo.{key}").alias(name)
            for name, key in BASIC_INFO_FIELDS.items()
        ),
        F.coalesce("report.interfaceInfos", F.array()).alias("calls"),
    )


def explode_calls(reports: DataFrame) -> DataFrame:
    """Return one row per interface call, numbered within its message."""
    return reports.selectExpr("*", "posexplode(calls) AS (position, entry)").selectExpr(
        *("msg_offset", "position + 1 AS call_no", "msg_ts", "dt", *BASIC_INFO_FIELDS),
        "entry.interfaceID AS interface_id",
        "entry.state AS state",
        "try_cast(entry.timeDuration AS double) AS time_duration",
    )


def explode_counter_rows(reports: DataFrame) -> DataFrame:
    """Explode each message into counter increments: row 0 for its app, then one row per call."""
    ids_expr = "posexplode(concat(array(app_id), calls.interfaceID)) AS (row_no, id)"
    kind_expr = "if(row_no = 0, 'app', 'interface') AS kind"
    return reports.selectExpr(*POSITION_COLUMNS, "dt", ids_expr).selectExpr(
        *POSITION_COLUMNS, "row_no", "dt", kind_expr, "id"
    )


def compute_daily_counters(reports: DataFrame) -> DataFrame:
    """Compute the end-of-day value of every app and interface counter."""
    counts = (
        explode_counter_rows(reports)
        .groupBy(*COUNTER_KEY)
        .agg(F.count("*").alias("total_num"))
    )
    counts = materialize(counts, "counters")
    totals_by_kind = counts.groupBy("dt", "kind").agg(
        F.sum("total_num").alias("all_kind_num")
    )
    return lookup(counts, totals_by_kind, ["dt", "kind"]).selectExpr(
        *COUNTER_KEY, *COUNTER_VALUES
    )


def aggregate_call_outcomes(calls: DataFrame) -> DataFrame:
    """Aggregate call counts by state, total duration and success rate per day, app and interface."""
    return (
        calls.groupBy("dt", "app_id", "interface_id")
        .agg(
            F.count("*").alias("call_count"),
            *(
                F.count_if(F.col("state") == state).alias(f"{state}_count")
                for state in CALL_STATES
            ),
            F.zeroifnull(F.sum("time_duration")).alias("total_ms"),
        )
        .withColumn("success_rate", F.expr("ok_count / call_count"))
    )


def count_visits_by_hour(calls: DataFrame) -> DataFrame:
    """Count total and timed-out calls by hour of day, returned as chart points."""
    hourly_counts = calls.groupBy(F.hour("msg_ts").alias("hour")).agg(
        F.expr(
            "map('visit', count(*), 'timeout-visit', count_if(state = 'timeout')) AS series"
        )
    )
    return to_chart_points(
        hourly_counts, F.expr("map(format_string('%02d:00', hour), series)")
    )


def compute_latency_quantiles(calls: DataFrame) -> DataFrame:
    """Compute approximate latency quantiles per day and interface using mergeable sketches."""
    quantiles = F.percentile_approx(
        "time_duration", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = [
        f"quantiles[{position}] AS {name}"
        for position, name in enumerate(LATENCY_QUANTILES)
    ]
    return (
        calls.filter("time_duration IS NOT NULL")
        .groupBy("dt", "interface_id")
        .agg(
            F.count("*").alias("call_count"),
            quantiles.alias("quantiles"),
            F.max("time_duration").alias("max_ms"),
        )
        .selectExpr("dt", "interface_id", "call_count", *quantile_exprs, "max_ms")
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(repartition_if_small(read_table(spark, data_dir, "apm_topic")))


def interface_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported interface call with its app and device metadata."""
    return explode_calls(_read_reports(spark, data_dir)).drop("msg_ts")


def kpi_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day app and interface counters, for backfills and validating the streaming counters."""
    return compute_daily_counters(_read_reports(spark, data_dir))


def interface_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual success rates and total durations, both of which the dashboard counters hard-code."""
    return aggregate_call_outcomes(explode_calls(_read_reports(spark, data_dir)))


def hourly_visit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series of calls and timeouts by hour of day."""
    return count_visits_by_hour(explode_calls(_read_reports(spark, data_dir)))


def interface_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interface's daily latency: approximate p50, p95 and p99, and the maximum."""
    return compute_latency_quantiles(explode_calls(_read_reports(spark, data_dir)))
