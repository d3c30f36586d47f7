"""Tests for the command-line interface."""

import base64
import gzip
import shutil
from pathlib import Path

import pytest

from tests.support import assert_matches_definition, assert_rows, run_sql_definition
from weirhouse.cli import main
from weirhouse.jobs import JOBS
from weirhouse.sources.exports import restore_exports
from weirhouse.sources.tables import STAGED_TABLES


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    main(["warehouse", restore_exports(spark, awkward_dir, *STAGED_TABLES).path, path])
    return path


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_writes_full_result(spark, awkward_dir, tmp_path):
    main(["run", "wide_column_cells", awkward_dir, "--output", str(tmp_path / "cells")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "cells")), "wide_column_cells", awkward_dir
    )


def test_sql_executes_user_query(spark, awkward_dir, capsys):
    main(["sql", awkward_dir, "select count(*) * 1000 as lines from stg_order"])
    assert "900000" in capsys.readouterr().out


def test_decode_reads_packed_log_files(spark, tmp_path):
    # One synthetic log record and one deliberately malformed line.
    payload = base64.b64encode(gzip.compress(b"05#,#7pay#,#9declined")).decode()
    (tmp_path / "packed.log").write_text(f"12#;#5#;#{payload}\nnot a record\n")
    main(["decode", str(tmp_path / "packed.log"), "--output", str(tmp_path / "out")])
    expected_message = (
        "thread_no=12 log_type=数据库日志\n" + " " * 24 + "[ERROR] pay declined"
    )
    decoded_df = spark.read.parquet(str(tmp_path / "out")).select("message", "reason")
    assert_rows(decoded_df, [(expected_message, None), (None, "not three pieces")])


def test_score_requires_trained_model_and_overwrites_same_day_scores(
    spark, awkward_dir, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no forest"):
        main(["score", warehouse])
    main(["train", warehouse])
    main(["score", warehouse])
    main(["score", warehouse, "--output", str(tmp_path / "scores")])
    expected_users = run_sql_definition("user_revenue_summary", awkward_dir).select(
        ["user_id"]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "scores")).select("user_id"), expected_users
    )


@pytest.mark.parametrize(
    ("name", "result"),
    [
        ("category-revenue", "category_revenue_stream"),
        ("run-totals", "run_totals_stream"),
    ],
)
def test_stream_job_reads_from_directory_source(
    spark, awkward_dir, warehouse, tmp_path, name, result
):
    state_dir, topic_dir, output_dir = (
        str(tmp_path / subdir) for subdir in ("state", "topic", "output")
    )
    Path(topic_dir).mkdir()
    shutil.copy(Path(awkward_dir, "stg_order.parquet"), topic_dir)
    main(
        [
            "stream",
            name,
            state_dir,
            topic_dir,
            "--warehouse",
            warehouse,
            "--finish",
            "--output",
            output_dir,
        ]
    )
    assert_matches_definition(spark.read.parquet(output_dir), result, awkward_dir)


def test_stream_job_error_lists_required_inputs(spark, tmp_path):
    with pytest.raises(SystemExit, match="stg_order, stg_inventory"):
        main(["stream", "sales-and-stock", str(tmp_path), str(tmp_path)])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["kpi-closed-days", "state", "kafka://broker/topic"], "needs --partitions"),
        (["shop-enrichment", "state", "ids"], "needs --lookup"),
        (
            ["run-totals", "state", "lines", "--lateness", "5"],
            "does not take --lateness",
        ),
    ],
)
def test_stream_job_validates_options(spark, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["stream", *arguments])


def test_account_upsert_accepts_table_schema_and_key_options(
    spark, awkward_dir, tmp_path
):
    state_dir, topic_dir, output_dir = (
        str(tmp_path / subdir) for subdir in ("state", "topic", "output")
    )
    Path(topic_dir).mkdir()
    shutil.copy(Path(awkward_dir, "binlog_events.parquet"), topic_dir)
    options = [
        "--table",
        "WxAccountTable=openid:string,active_bits:bits",
        "--key",
        "openid",
        "--batch-size",
        "1",
    ]
    main(
        [
            "stream",
            "account-upsert",
            state_dir,
            topic_dir,
            *options,
            "--output",
            output_dir,
        ]
    )
    expected = run_sql_definition("account_upsert_stream", awkward_dir).select(
        ["openid", "active_bits", "last_pos"]
    )
    assert_rows(spark.read.parquet(output_dir), expected)


def test_log_shipper_accepts_template_start_and_sink_options(spark, tmp_path):
    (tmp_path / "logs" / "web").mkdir(parents=True)
    for day in ("01", "02"):
        (tmp_path / "logs" / "web" / f"app-202001{day}.txt").write_text(f"day {day}\n")
    options = [
        "--template",
        "app-{year}{month}{day}.txt",
        "--start",
        "2020-01-02",
        "--period",
        "1440",
    ]
    sink_dir = str(tmp_path / "sink")
    main(
        [
            "stream",
            "log-shipper",
            str(tmp_path / "state"),
            f"tail:{tmp_path / 'logs'}",
            *options,
            "--sink",
            sink_dir,
        ]
    )
    assert_rows(
        spark.read.parquet(sink_dir, recursiveFileLookup=True).select("line"),
        [("day 02",)],
    )


def test_run_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
    assert "no_such_job" in capsys.readouterr().err
