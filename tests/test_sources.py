"""Tests for file formats, stored tables, scratch space and streaming sources."""

import gzip
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from tests.awkward import EDGE_CASE_TEXTS
from tests.support import SimulatedFailure, assert_rows, create_session, stopping
from weirhouse.session import preferring
from weirhouse.sources.bucket import list_bucket
from weirhouse.sources.folders import Folder, Bookmark
from weirhouse.sources.formats import (
    PARQUET,
    REPORT_TEXT,
    STAGED_EXPORT,
    WAREHOUSE_TEXT,
)
from weirhouse.sources.schemas import create_literal_table
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.stored import StoredTable
from weirhouse.sources.topics import to_json_values, to_messages

DATED_SCHEMA = {"day": "date", "text": "string"}
MONDAY = date(2016, 1, 4)
TUESDAY = date(2016, 1, 5)


@pytest.fixture
def table(spark, folder):
    stored_table = StoredTable(
        folder / "table", DATED_SCHEMA, WAREHOUSE_TEXT, {"p_day": "day"}
    )
    stored_table.replace(
        create_literal_table(spark, [(MONDAY, "a"), (TUESDAY, "b")], DATED_SCHEMA),
        version=1,
    )
    return stored_table


@pytest.mark.parametrize(
    "files",
    [
        STAGED_EXPORT,
        WAREHOUSE_TEXT,
        WAREHOUSE_TEXT.using(compression="bzip2"),
        REPORT_TEXT,
    ],
)
def test_arbitrary_text_round_trips(spark, folder, files):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *map("".join, product('a ,"\\\r\n\t#\u0000\u0001\u0007\ufeff', repeat=3)),
    ]
    schema = {"number": "int", "middle": "string", "last": "string"}
    rows = [(number, text, text) for number, text in enumerate(texts)]
    files.write(create_literal_table(spark, rows, schema), (folder / "out").path)
    assert_rows(files.read(spark, (folder / "out").path, schema), rows)


def test_table_is_gzipped_delimited_text_partitioned_by_day(table):
    (file,) = Path(table.folder.path, "p_day=2016-01-04").glob("part-*.gz")
    assert gzip.decompress(file.read_bytes()) == b"2016-01-04\x01a\n"


def test_overwriting_table_from_itself_drops_stale_partitions(table):
    table.replace(table.read().filter("text = 'b'"), version=2)
    assert_rows(table.read(), [(TUESDAY, "b")])
    assert (table.folder_values(), table.note()) == (["2016-01-05"], {"version": 2})


def test_partitions_support_overwrite_append_and_selective_read(spark, table):
    table.replace_folder(
        MONDAY, create_literal_table(spark, [(MONDAY, "c")], DATED_SCHEMA)
    )
    table.append(create_literal_table(spark, [(MONDAY, "d")], DATED_SCHEMA))
    assert_rows(table.read(), [(MONDAY, "c"), (MONDAY, "d"), (TUESDAY, "b")])
    tuesday_df = table.read_folders([TUESDAY, date(2016, 1, 6)])
    assert_rows(tuesday_df, [(TUESDAY, "b")])
    assert all("p_day=2016-01-05" in file for file in tuesday_df.inputFiles())


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.read().selectExpr("day", "raise_error('made to fail') AS text"),
            version=2,
        )
    assert (table.read().count(), table.note()) == (2, {"version": 1})


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_table_swap_keeps_data_and_metadata_consistent(
    table, monkeypatch, moves
):
    allowed_moves = iter(range(moves))
    original_move = Folder.move_to

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise SimulatedFailure
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "move_to", move_or_fail)
        table.replace(table.read().filter("text = 'b'"), version=2)
    assert (table.read().count(), table.note()["version"]) in [(2, 1), (1, 2)]
    table.replace(table.read().filter("text = 'b'"), version=3)
    assert (table.read().count(), table.note()["version"]) == (1, 3)


@pytest.mark.parametrize("moves", range(1, 6))
def test_partition_swap_is_atomic_on_failure(spark, table, moves):
    wednesday = date(2016, 1, 6)
    with stopping(Folder, "move_to", on_call=moves):
        table.replace_folders(
            create_literal_table(spark, [(MONDAY, "c"), (wednesday, "d")], DATED_SCHEMA)
        )
    expected = [(MONDAY, "c"), (wednesday, "d")] if moves > 1 else [(MONDAY, "a")]
    assert_rows(table.read(), [*expected, (TUESDAY, "b")])


def test_bookmark_returns_latest_value(folder):
    bookmark = Bookmark(folder / "mark")
    assert bookmark.read() == {}
    for position in range(12):
        bookmark.write(position=position)
    assert bookmark.read() == {"position": 11}


def test_scratch_folders_are_created_in_shared_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.path != second.path and first.parent.path == checkpoint_dir.rstrip("/")


def test_materialized_data_is_cleaned_up_on_failure(spark):
    with pytest.raises(SimulatedFailure), materialized(spark.range(3)) as df:
        scratch_folder = Folder(spark, df.inputFiles()[0]).parent
        assert df.count() == 3 and scratch_folder.exists()
        raise SimulatedFailure
    assert not scratch_folder.exists() and scratch_folder.parent.exists()


def test_only_skewed_partition_is_written_as_multiple_files(spark, folder):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 50) AS day", "id"
    )
    df = df.selectExpr("day", "sha2(string(id), 512) AS text")
    PARQUET.write(df.filter("day < 3"), (folder / "out").path, ["day"])
    file_counts = {
        day: len(list(Path(folder.path, "out", f"day={day}").glob("part-*")))
        for day in range(3)
    }
    assert file_counts[0] >= 3 and file_counts[1] == file_counts[2] == 1


def test_preferred_setting_is_temporary_and_does_not_override_user_config(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    default_session = create_session(spark, {})
    user_session = create_session(spark, {key: "5"})
    with preferring(default_session, key, 3), preferring(user_session, key, 3):
        with preferring(default_session, key, 3):
            pass
        assert (default_session.conf.get(key), user_session.conf.get(key)) == ("3", "5")
    assert (default_session.conf.get(key, None), user_session.conf.get(key)) == (
        None,
        "5",
    )


def test_list_bucket_returns_relative_paths(folder):
    Path(folder.path, "stats").mkdir()
    Path(folder.path, "stats", "a b.csv").write_bytes(b"\x00\x01")
    assert_rows(list_bucket(folder).drop("upload_no"), [("stats/a b.csv", b"\x00\x01")])


def test_converts_kafka_records_to_messages_and_rows_to_json(strained):
    records_df = strained.sql(
        "SELECT 2L AS offset, 3 AS partition, timestamp_seconds(86400) AS timestamp, binary('é') AS value"
    )
    assert_rows(to_messages(records_df), [(2, 3, datetime(1970, 1, 2), "é")])
    assert_rows(
        to_json_values(strained.sql("SELECT 1 AS n, string(NULL) AS id")),
        [('{"n":1,"id":null}',)],
    )
