"""Tests that streaming jobs are independent of batch boundaries and idempotent on batch replay."""

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    assert_rows,
    get_physical_plan,
    count_rows_scanned,
    create_session,
    create_source_df,
)
from weirhouse.plans.feeds.shops import make_client_lookup
from weirhouse.sources.schemas import create_literal_table
from weirhouse.sources.tables import read_table
from weirhouse.sources.topics import FolderTopic, open_topic
from weirhouse.streaming import accounts, closing_days, monitoring, orders
from weirhouse.streaming.replay import BATCH_ROWS_SETTING, Archive, replay
from weirhouse.streaming.shops import ShopEnrichment
from weirhouse.streaming.stores import KeyedStore

COUNTS_SCHEMA = {"key": "string", "n": "bigint"}


def test_keyed_store_adds_deletes_and_compacts(spark, folder):
    store = KeyedStore(
        folder, COUNTS_SCHEMA, keys=["key"], alive="n != 0", compact_every=2
    )
    batches = [
        [("a", 1), ("a", 1), (None, 5), ("b", 3)],
        [("a", -2)],
        [("b", -3), ("c", 1)],
        [("a", 4), (None, 1)],
    ]
    for batch_id, increments in enumerate(batches):
        for _ in range(2):
            store.add(batch_id, create_literal_table(spark, increments, COUNTS_SCHEMA))
    assert_rows(store.read(before=2), [(None, 5), ("b", 3)])
    assert_rows(store.read(), [("a", 4), (None, 6), ("c", 1)])
    assert not any(
        "batch_id=0" in file or "batch_id=1" in file
        for file in store.read().inputFiles()
    )


def test_keyed_store_matches_dict_across_compaction_levels(spark, folder):
    store = KeyedStore(
        folder, COUNTS_SCHEMA, keys=["key"], alive="n != 0", compact_every=3
    )
    rng, expected = Random(2), {}
    for batch_id in range(13):
        changes = {
            key: rng.randrange(3)
            for key in rng.sample(["a", "b", "c", "d", "e", None], 2)
        }
        store.upsert(
            batch_id, create_literal_table(spark, changes.items(), COUNTS_SCHEMA)
        )
        expected |= changes
        assert_rows(store.read(), [(key, n) for key, n in expected.items() if n])
    scanned_dirs = {Path(file).parent.name for file in store.read().inputFiles()}
    assert scanned_dirs == {"batch_id=8", "batch_id=11", "batch_id=12"}
    assert {folder.name for folder in store.superseded()} == {
        f"batch_id={n}" for n in range(13)
    } - scanned_dirs


def test_small_batch_lookup_avoids_full_store_scan(spark, folder):
    store = KeyedStore(folder, COUNTS_SCHEMA, keys=["key"])
    store.upsert(
        0, spark.range(0, 1_000_000, 1, 2).selectExpr("string(id) AS key", "id AS n")
    )
    lookup_rows = [(str(n), n) for n in range(0, 1_000_000, 80_000)]
    matched_df = store.read(
        like=create_literal_table(spark, lookup_rows, COUNTS_SCHEMA)
    )
    assert_rows(matched_df, lookup_rows)
    assert count_rows_scanned(matched_df) < 150_000
    assert (
        store.read(like=spark.range(900).selectExpr("string(id) AS key")).count() == 900
    )


def test_file_backlog_is_consumed_in_batches_of_configured_size(spark, folder):
    topic = open_topic(spark, (folder / "topic").path, {"id": "bigint"}, batch_size=2)
    for _ in range(2):
        topic.send(spark.range(0, 50, 1, 5), "sent twice")
    job = monitoring.MessageCounter(folder / "job")
    job.catch_up(topic.stream())
    assert (job.counter.batch_count(), job.result().first().message_count) == (3, 50)


def test_replay_batch_count_scales_with_archive_size(spark):
    df = create_session(spark, {BATCH_ROWS_SETTING: "100"}).range(750)
    assert len(list(Archive(df, "id").deliveries())) == 8


def test_batch_lookup_pushes_down_date_filter(spark, folder):
    schema = {"dt": "date", **COUNTS_SCHEMA}
    days = [date(2016, 1, 1), date(2016, 1, 2)]
    store = KeyedStore(folder, schema, keys=["dt", "key"], day="dt")
    store.upsert(
        0,
        create_literal_table(
            spark, [(day, key, 1) for day in days for key in "ab"], schema
        ),
    )
    matched_df = store.read(
        like=create_literal_table(spark, [(days[1], "a", 7)], schema)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(dt,2016-01-02\)", get_physical_plan(matched_df)
    )
    assert_rows(matched_df, [(days[1], "a", 1)])


def report(offset, timestamp, partition=0):
    entry = {
        "logger_name": "APMInfoDev",
        "message": json.dumps({"basicInfo": {"appID": "app"}}),
    }
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "msg_ts": timestamp,
        "payload": json.dumps({"message": json.dumps(entry)}),
    }


def test_closed_day_evicts_state_and_quarantines_late_messages(spark, folder):
    noon = datetime(2018, 8, 9, 12)
    close_time = datetime(2018, 8, 10, 0, 30)
    timestamps = [noon, close_time - timedelta(microseconds=1), noon, close_time, noon]
    messages_df = create_source_df(
        spark, "apm_topic", [report(*message) for message in enumerate(timestamps)]
    )
    job = closing_days.ClosedDays(folder, lateness=timedelta(minutes=30))
    assert_rows(
        replay(job, Archive(messages_df, "msg_offset", 1)),
        [(date(2018, 8, 9), "app", 2, 0)],
    )
    assert_rows(job.late.read().select("msg_offset"), [(4,)])
    assert_rows(job.open.read(), [(date(2018, 8, 10), "app", 2, 0)])


def create_skewed_partitions(spark):
    """Create messages for a high-volume and a low-volume topic partition, each starting at offset 0.

    The low-volume partition reaches the next day at an earlier offset.
    """
    noon = datetime(2018, 8, 9, 12)
    next_day = datetime(2018, 8, 10, 2)
    high_volume_timestamps = [
        noon + timedelta(seconds=second) for second in (0, 5, 5.5, 7, 7, 9)
    ] + [next_day]
    messages = [report(*message, 0) for message in enumerate(high_volume_timestamps)]
    return create_source_df(
        spark,
        "apm_topic",
        messages + [report(*m, 1) for m in enumerate([noon, next_day, noon])],
    )


@pytest.mark.parametrize("batches_by", ["msg_offset", "partition_no"])
def test_day_closes_only_after_all_partitions_advance_past_it(
    spark, folder, batches_by
):
    sink = FolderTopic(folder / "sink", closing_days.PeakRates.summary)
    job = closing_days.PeakRates(folder / "rates", partitions=2, sink=sink)
    published_df = replay(job, Archive(create_skewed_partitions(spark), batches_by, 2))
    assert_rows(published_df, [(date(2018, 8, 9), "app", "app", 2, "12:00:00", 1)])
    assert_rows(job.late.read().select("partition_no", "msg_offset"), [(1, 2)])
    assert_rows(
        spark.read.parquet(sink.folder.path, recursiveFileLookup=True), published_df
    )


def test_per_partition_offsets_do_not_drop_on_time_messages(spark, folder):
    def run_replay(job):
        return replay(job, Archive(create_skewed_partitions(spark), "msg_offset", 1))

    assert_rows(
        run_replay(closing_days.ClosedDays(folder / "days", partitions=2)),
        [(date(2018, 8, 9), "app", 7, 0)],
    )
    assert run_replay(
        closing_days.ClosedDays(folder / "one silent", partitions=3)
    ).isEmpty()
    updates_df = run_replay(
        monitoring.KpiCounters(folder / "counters", partitions=2)
    ).filter("dt = DATE'2018-08-09'")
    event_time_order = [(0, 0), (1, 0), (1, 2), (0, 1), (0, 2), (0, 3), (0, 4), (0, 5)]
    expected = [
        (*message, running_count)
        for running_count, message in enumerate(event_time_order, start=1)
    ]
    assert_rows(updates_df.select("partition_no", "msg_offset", "total_num"), expected)


def test_replicates_tables_with_arbitrary_schemas(spark, folder):
    schemas = {
        "a": {"op": "decimal(5,2)", "seen at.": "timestamp_ntz"},
        "A": {"flags": "bits"},
    }
    row = {"op": 1, "seen at.": datetime(2016, 1, 2, 3, 4, 5, 6), "flags": 5}
    inserts = [{"new_row": row}] * 2
    unmatched_row = {**row, "op": 2}
    events = [
        (1, None, "TABLE_MAP", 1, "db", "a", None),
        (2, None, "TABLE_MAP", 2, "db", "A", None),
        *(
            (log_pos, None, "WRITE_ROWS", log_pos - 2, None, None, inserts)
            for log_pos in (3, 4)
        ),
        *(
            (
                log_pos,
                None,
                "DELETE_ROWS",
                log_pos - 4,
                None,
                None,
                [{"old_row": unmatched_row}],
            )
            for log_pos in (5, 6)
        ),
        (7, None, "WRITE_ROWS", 2, None, None, inserts[:1]),
    ]
    change_log_df = create_literal_table(
        spark, events, accounts.build_change_log_schema(schemas)
    )
    job = accounts.WholeRowReplicas(folder, schemas)
    expected = [("a", ["1.00", "2016-01-02T03:04:05"], 2), ("A", ["{0, 2}"], 1)]
    assert_rows(replay(job, Archive(change_log_df, "log_pos", 2)), expected)
    assert job.table("a").columns == ["op", "seen at.", "copies"]


def test_runs_are_emitted_on_close_and_finished_job_rejects_input(spark, folder):
    line = {
        "load_dt": date(2016, 1, 9),
        "user_id": "u",
        "order_id": "o",
        "barcode": "b",
        "quantity": "2",
    }
    lines = [
        {**line, "line_seq": n, "pay_dt": f"2016-01-0{day}"}
        for n, day in enumerate([1, 1, 2])
    ]
    job = orders.RunTotals(folder)
    archive = Archive(create_source_df(spark, "stg_order", lines), "line_seq", 1)
    list(archive.deliveries())
    job.catch_up(archive.topic.stream())
    assert_rows(job.result().select("run_no", "quantity"), [(1, 4)])
    job.finish()
    assert_rows(job.result().select("run_no", "quantity"), [(1, 4), (2, 2)])
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up(archive.topic.stream())


def test_client_lookup_retries_only_transient_errors(spark, folder):
    statuses = {1: [500, 502] * 45 + [200], 2: [404, 200], 3: [502, 403], 4: [500] * 4}
    lookup = make_client_lookup(
        lambda shop_id: (statuses[shop_id].pop(0), None) if statuses[shop_id] else None,
        0,
    )
    job = ShopEnrichment(folder, lookup)
    stored_df = replay(job, Archive(spark.range(1, 5).toDF("shop_id"), "shop_id", 1))
    assert_rows(stored_df, [(1, "shop:1:json", "", 91)])
    assert_rows(job.failures.read(), [(3, 403, 2), (4, 500, 4)])
