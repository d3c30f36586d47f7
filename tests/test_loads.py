"""Tests for the operational behavior of loads: quarantine, reruns and failure recovery.

The exports and documents are synthetic, and some are intentionally malformed.
"""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.awkward import LOAD_TIMESTAMPS
from tests.support import (
    assert_matches_definition,
    assert_rows,
    count_files_scanned,
    create_session,
    create_source_df,
    stopping,
)
from weirhouse.plans.feeds.descriptions import (
    extract_fields,
    get_malformed_documents_table,
)
from weirhouse.plans.feeds.installs import DEFAULT_FEED, ReportFeed
from weirhouse.plans.warehouse import dimensions, layout
from weirhouse.plans.warehouse.layout import Warehouse, get_quarantine_table
from weirhouse.plans.warehouse.raw import (
    partition_export,
    partition_files,
    read_partitioned,
    read_partitioned_files,
)
from weirhouse.plans.warehouse.rules import ORDERS, PRODUCTS, PROMOTIONS
from weirhouse.sources.bucket import list_bucket
from weirhouse.sources.database import Database
from weirhouse.sources.exports import SINGLE_LINE_SETTING, read_export, restore_exports
from weirhouse.sources.folders import Folder, Bookmark
from weirhouse.sources.stored import StoredTable
from weirhouse.sources.tables import SCHEMAS, read_table


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")


def write_lines(folder, name, *lines):
    file = Path(folder.path, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(lines).encode())


def list_data_files(table: StoredTable):
    return set(Path(table.folder.path).rglob("part-*"))


def test_raw_rerun_overwrites_only_partitions_with_new_records(folder):
    header = "line_seq,snapshot_dt,warehouse_id,barcode,stock\n"
    write_lines(
        folder,
        "first/stg_inventory/a.csv",
        header,
        "1,2016/01,w,b,1\n",
        "2,,w,b,NULL\n",
    )
    write_lines(folder, "second/stg_inventory/a.csv", header, "3,2016/01,w,b,\n")
    for batch_dir in ("first", "second"):
        partition_export(
            folder / batch_dir, "stg_inventory", [("p_date", 0)], folder / "raw"
        )
    records_df = read_partitioned(folder / "raw", "stg_inventory").select(
        "prt_path", "line_seq", "stock"
    )
    assert_rows(records_df, [("p_date=", 2, "NULL"), ("p_date=2016/01", 3, None)])
    with pytest.raises(ValueError, match="positions"):
        partition_export(folder / "first", "stg_inventory", [], folder / "raw")


def test_partition_values_round_trip_and_support_pruning(folder):
    values = [
        "上海",
        "a/b=c%20~!*+ $@",
        "..",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 200,
        "x" * 201,
        "海" * 100,
    ]
    lines = [
        f"{line_seq},{value},w,b,1\n"
        for line_seq, value in enumerate([*values, "", "y" * 9000])
    ]
    write_lines(folder, "stg_inventory/a.csv", "header\n", *lines)
    partition_export(
        folder, "stg_inventory", [("p_date", 0), ("p_warehouse", 1)], folder / "raw"
    )
    records_df = read_partitioned(
        folder / "raw", "stg_inventory", ["p_date", "p_warehouse"]
    )
    assert_rows(
        records_df.select("p_date", "p_warehouse"),
        [(value, "w") for value in [*values, None, None]],
    )
    filtered_df = records_df.filter("p_date = '上海'").select("line_seq")
    assert (filtered_df.collect(), count_files_scanned(filtered_df)) == ([(0,)], 1)


def test_schemaless_files_preserve_field_count_per_record(folder):
    write_lines(
        folder,
        "first/2016/a+b.csv",
        "any,header\r\n",
        'd1,"x,""y""\n\x01%0A",\r\n',
        "\r\n",
        "d2\r\n",
        ",a,b,c",
    )
    write_lines(folder, "first/notes.txt", "header\n", "d1,ignored\n")
    write_lines(folder, "second/c.csv", "header\n", "d2,new\n")
    for batch_dir in ("first", "second"):
        partition_files(
            list_bucket(folder / batch_dir), "utf-8", [("p_date", 0)], folder / "raw"
        )
    expected = [
        ("p_date=d1", "2016/a+b.csv", 1, ["d1", 'x,"y"\n\x01%0A', None], "d1"),
        ("p_date=", "2016/a+b.csv", 3, [None, "a", "b", "c"], None),
        ("p_date=d2", "c.csv", 1, ["d2", "new"], "d2"),
    ]
    assert_rows(read_partitioned_files(folder / "raw", ["p_date"]), expected)


def test_export_with_single_line_records_is_splittable(spark, folder):
    write_lines(
        folder,
        "stg_dau/a.csv",
        "rn,dt,dau\n",
        *(f"{number},2016-01-01,5\n" for number in range(1000)),
    )
    session = create_session(
        spark, {SINGLE_LINE_SETTING: "true", "spark.sql.files.maxPartitionBytes": "4k"}
    )
    export_df = read_export(Folder(session, folder.path), "stg_dau").selectExpr(
        "int(rn)", "spark_partition_id()"
    )
    row_numbers, partition_ids = zip(*export_df.collect())
    assert sorted(row_numbers) == list(range(1000)) and len(set(partition_ids)) > 3


def test_catalogue_merge_interrupted_between_tables_resumes_with_same_ids(
    spark, awkward_dir, warehouse
):
    export_df = read_export(
        restore_exports(spark, awkward_dir, "stg_product"), "stg_product"
    )
    with stopping(dimensions, "update_dictionary", on_call=3):
        dimensions.merge_catalogue(export_df, warehouse)
    dimensions.merge_catalogue(export_df, warehouse)
    assert dimensions.merge_products(export_df, warehouse) == []
    assert_matches_definition(
        warehouse[layout.ODS_PRODUCT].read(), "ods_product_merge", awkward_dir
    )
    assert_matches_definition(
        warehouse[layout.MODEL_KEYWORD].read(), "keyword_dictionary_merge", awkward_dir
    )
    assert_rows(
        warehouse[get_quarantine_table(PRODUCTS)].read().select("reason").distinct(),
        [("missing barcode",)],
    )


def test_multiple_loads_are_merged_sequentially(folder, warehouse):
    lines = [
        f"{day},2016-01-{day:02}T00:00:00,b{20 - day:02},n,c,d\n"
        for day in range(1, 13)
    ]
    write_lines(
        folder, "stg_product/a.csv", ",".join(SCHEMAS["stg_product"]) + "\n", *lines
    )
    merged_loads = dimensions.merge_products(
        read_export(folder, "stg_product"), warehouse
    )
    assert [load[:8] for load in merged_loads] == [
        f"201601{day:02}" for day in range(1, 13)
    ]
    ids_df = warehouse.read(layout.ODS_PRODUCT).select("dw_id", "barcode")
    assert_rows(ids_df, [(day, f"b{20 - day:02}") for day in range(1, 13)])


def test_bulk_backlog_merge_assigns_same_ids(spark, awkward_dir, warehouse):
    export_df = read_export(
        restore_exports(spark, awkward_dir, "stg_product"), "stg_product"
    )
    dimensions.merge_catalogue(export_df, warehouse, at_once=True)
    assert_matches_definition(
        warehouse.read(layout.ODS_PRODUCT), "ods_product_merge", awkward_dir
    )
    assert_matches_definition(
        warehouse.read(layout.MODEL_KEYWORD), "keyword_dictionary_merge", awkward_dir
    )


def test_merging_latest_load_is_idempotent(spark, awkward_dir):
    deltas_df = PRODUCTS.deltas(read_table(spark, awkward_dir, "stg_product"))
    merged_df = PRODUCTS.dimension.merge(deltas_df)
    rerun_df = PRODUCTS.dimension.merge(
        deltas_df.filter(f"load_ts = TIMESTAMP_NTZ'{LOAD_TIMESTAMPS[-1]}'"), merged_df
    )
    assert_rows(rerun_df, merged_df)


def test_refill_retries_after_duplicate_task_write(spark, monkeypatch):
    database = Database.of_session(spark)
    original_save = DataFrameWriter.save
    attempts = count()

    def save_twice_on_first_attempt(writer, **options):
        original_save(writer, **options)
        if next(attempts) == 0:
            original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_attempt)
    database.refill("numbers", spark.range(3))
    assert_rows(database.read(spark, "numbers", "id"), spark.range(3))


@pytest.mark.parametrize(
    ("chunks", "next_start"), [(1, "2015-08-01"), (8, "2016-02-01")]
)
def test_report_feed_resumes_from_bookmark_with_same_result(
    spark, awkward_dir, folder, chunks, next_start
):
    files_df = read_table(spark, awkward_dir, "landed_files")
    ingestion = DEFAULT_FEED.ingest(files_df, folder)
    for _ in range(chunks):
        next(ingestion)
    assert Bookmark(folder / "mark").read() == {"next_start": next_start}
    assert list(DEFAULT_FEED.ingest(files_df, folder))[0].start == date.fromisoformat(
        next_start
    )
    assert_rows(DEFAULT_FEED.exported(folder).read(), DEFAULT_FEED.records(files_df))


def test_chunk_does_not_read_reports_from_later_chunks(spark, awkward_dir, folder):
    guard_expr = F.expr(
        "if(file_path LIKE '%201508%', content, raise_error('read too early'))"
    )
    next(
        DEFAULT_FEED.ingest(
            read_table(spark, awkward_dir, "landed_files").withColumn(
                "content", guard_expr
            ),
            folder,
        )
    )
    assert DEFAULT_FEED.exported(folder).folder_values() == ["2015-08-01"]


def test_latest_month_is_overwritten_when_report_changes(spark, folder):
    feed = ReportFeed(columns={"day": "Date"}, literals={"shop": "it's ours"})
    path = "stats/installs/installs_app_201509_overview.csv"
    for days in (["01"], ["01", "02"], []):
        upload = {
            "upload_no": 1,
            "file_path": path,
            "content": "\n".join(["Date", *days]).encode("utf-16-le"),
        }
        list(feed.ingest(create_source_df(spark, "landed_files", [upload]), folder))
        assert_rows(
            feed.exported(folder).read().select("shop", "day"),
            [("it's ours", day) for day in days],
        )


def test_malformed_document_is_quarantined_without_fallback_to_earlier_upload(
    spark, folder
):
    valid_xml = b'<analytic><dataset><fielda flow="in"/></dataset></analytic>'
    uploads = [
        ("a.xml", valid_xml),
        ("a.xml", valid_xml[:-1]),
        ("b.xml", b""),
        ("b.xml", valid_xml),
    ]
    rows = [
        {"upload_no": n, "file_path": path, "content": content}
        for n, (path, content) in enumerate(uploads)
    ]
    malformed_table = get_malformed_documents_table(folder)
    assert_rows(
        extract_fields(create_source_df(spark, "landed_files", rows), malformed_table),
        [("b.xml", 1, "in", None)],
    )
    assert_rows(malformed_table.read(), [("a.xml", 1)])
