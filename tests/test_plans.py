"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date, datetime

import pytest

from tests.support import (
    get_physical_plan,
    iter_plan_nodes,
    create_session,
    write_source,
)
from weirhouse.jobs import JOBS
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import lookup
from weirhouse.sources.formats import FileFormat

LARGE_DIMENSION_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def facts(spark, hot_key):
    key_expr = f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    return spark.range(0, 60_000, 1, 8).selectExpr("id", key_expr, "md5(string(id))")


def dimension(spark):
    return (
        spark.range(5000)
        .selectExpr("nullif(id % 1000, 999) AS key")
        .groupBy("key")
        .count()
    )


def test_lookup_uses_skew_join_with_aggregated_dimension(spark):
    session = create_session(spark, LARGE_DIMENSION_CONFIG)
    plan = get_physical_plan(
        lookup(facts(session, 7), dimension(session), ["key"], spread_by="id")
    )
    assert "skew=true" in plan


def test_null_join_keys_do_not_cause_skew(spark):
    session = create_session(spark, LARGE_DIMENSION_CONFIG)
    plan = get_physical_plan(
        lookup(facts(session, "NULL"), dimension(session), ["key"], spread_by="id")
    )
    assert "SortMergeJoin" in plan and "skew=true" not in plan


@pytest.mark.parametrize("name", ["history_items"])
def test_hot_product_is_spread_across_partitions_without_skew_config(
    spark, tmp_path, name
):
    line = {"load_dt": date(2016, 1, 1), "pay_dt": "2016-01-01", "user_id": "u"}
    lines = [
        {**line, "line_seq": n, "order_id": str(n), "barcode": str(n % 900 * (n % 2))}
        for n in range(20_000)
    ]
    product = {"load_ts": datetime(2016, 1, 1), "category_1": "c", "category_2": "d"}
    products = [{**product, "line_seq": n, "barcode": str(n)} for n in range(900)]
    for table, rows in {
        "stg_order": lines,
        "stg_product": products,
        "stg_show": [],
        "stg_event": [],
    }.items():
        write_source(tmp_path, table, rows)
    rows = JOBS[name](
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        str(tmp_path),
    )
    stages = [
        node for node in iter_plan_nodes(rows) if node.nodeName() == "ShuffleQueryStage"
    ]
    product_stages = [
        stage
        for stage in stages
        if "(product_dw_src_id" in stage.outputPartitioning().toString()
    ]
    partition_sizes = max(
        (list(stage.mapStats().get().bytesByPartitionId()) for stage in product_stages),
        key=sum,
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().initialPlan().toString()


@pytest.mark.parametrize("name", ["user_category_sets"])
def test_skips_deduplication_when_duplicates_do_not_affect_result(
    strained, awkward_dir, name
):
    assert not re.search(
        r"hashpartitioning\(.*order_id",
        get_initial_plan(JOBS[name](strained, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("account_row_changes", r"(In|EqualTo)\(table_id"),
    ],
)
def test_filter_is_pushed_down_to_scan(spark, awkward_dir, name, pushed):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": "9000"})
    assert re.search(
        f"PushedFilters: .*{pushed}", get_initial_plan(JOBS[name](session, awkward_dir))
    )


def test_row_images_are_shuffled_once(spark, awkward_dir):
    assert (
        get_initial_plan(JOBS["account_row_changes"](spark, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_ignored_files_are_filtered_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"Filter .*readtime_.*\n.*FileScan",
        get_initial_plan(JOBS["log_file_coverage"](spark, awkward_dir)),
    )


def test_sliced_runs_materialize_their_input(strained, awkward_dir):
    assert not any(
        "events.parquet" in file
        for file in JOBS["runs_per_key"](strained, awkward_dir).inputFiles()
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(get_latest_per_key(facts(spark, 7), ["key"], "id"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "stock_cover",
        "log_file_coverage",
        "running_word_counts",
        "account_row_changes",
        "interface_calls",
        "derived_integer_logic",
    ],
)
def test_plan_has_no_cartesian_join_single_partition_or_python_udf(
    strained, awkward_dir, name
):
    plan = (
        JOBS[name](strained, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.fixture
def writes(monkeypatch):
    """Record the path and physical plan of each table write, and whether the write adds a shuffle."""
    recorded_writes = []
    original_write = FileFormat.write

    def record_write(
        file_format, df, path, partition_by=(), mode="errorifexists", gather=True
    ):
        recorded_writes.append(
            (
                path,
                df._jdf.queryExecution().executedPlan().toString(),
                bool(partition_by and gather),
            )
        )
        original_write(file_format, df, path, partition_by, mode, gather)

    monkeypatch.setattr(FileFormat, "write", record_write)
    return recorded_writes
