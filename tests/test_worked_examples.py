"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, write_source
from weirhouse.jobs import JOBS
from weirhouse.operators.frontier import get_low_watermark, collect_feed_values
from weirhouse.operators.ordered import KeyOrder, number_runs
from weirhouse.sources.schemas import create_literal_table


def january_date(day):
    return date(2016, 1, day)


def order(pay_dt, user_id, order_id, barcode, quantity, price, **extra_fields):
    line = dict(
        pay_dt=pay_dt,
        user_id=user_id,
        order_id=order_id,
        barcode=barcode,
        quantity=quantity,
        price=price,
    )
    return {"load_dt": date(2016, 4, 1), "warehouse_id": "w", **line, **extra_fields}


def make_product_row(day, barcode, category, subcategory):
    return {
        "load_ts": datetime(2016, 1, day, 9),
        "barcode": barcode,
        "category_1": category,
        "category_2": subcategory,
    }


def count(day, stock):
    return {
        "snapshot_dt": str(january_date(day)),
        "warehouse_id": "w",
        "barcode": "tea",
        "stock": stock,
    }


def make_change_event(operation, old=None, new=None):
    old_row, new_row = (
        row and {"openid": row[0], "city": row[1]} for row in (old, new)
    )
    return {
        "event_type": f"{operation}_ROWS",
        "table_id": 7,
        "images": [{"old_row": old_row, "new_row": new_row}],
    }


def make_reading_log_row(offset, epoch_millis, book_id, host="a"):
    line = f"t|reader|readingTime={epoch_millis}&userId=ann&logTime=5&bookId={book_id}"
    return {"host": host, "file_name": "f", "byte_offset": offset, "line": line}


DISCOUNTS = {"system_discount_amount": "1", "logistics_amount": "0.5"}
TABLES = {
    "stg_order": [
        order(
            "2016-01-01", "ann", "o1", "tea", "9", "10", show_id="s2", event_id="sale"
        ),
        order(
            "2016-01-01",
            "ann",
            "o1",
            "tea",
            "2",
            "10",
            show_id="s1",
            replay_show_id="s1",
            event_id="sale",
        ),
        order(
            "2016-01-07",
            "bob",
            "o2",
            "tea",
            "5",
            "10",
            show_id="s1",
            event_id="sale",
            coupon_id="c",
            **DISCOUNTS,
        ),
        order(
            "2016-01-07",
            "bob",
            "o3",
            "jam",
            "1",
            None,
            preview_show_id="s2",
            event_id="unknown",
        ),
        order(
            "2016-01-07",
            "cy",
            "o4",
            "unknown",
            "1",
            "99",
            show_id="s1",
            event_id="sale",
        ),
        order("2016-03-31", "ann", "o5", "jam", "3", "4", show_id="unknown"),
        order("2016-03-31", "dee", "o6", "tea", "1", "10"),
    ],
    "stg_product": [
        make_product_row(2, "tea", "drinks", "green"),
        make_product_row(2, "jam", "food", None),
        make_product_row(5, "tea", None, "green"),
        make_product_row(7, "tea", "drinks", "black"),
        make_product_row(8, "jam", None, "spreads"),
    ],
    "stg_show": [
        {"load_ts": datetime(2016, 1, 1), "show_id": f"s{n}", "show_name": f"S{n}"}
        for n in (2, 1)
    ],
    "stg_event": [
        {
            "event_id": event_id,
            "type_name": "t",
            "event_name": name,
            "create_dt": "2016-01-01",
        }
        for event_id, name in (
            ("sale", "old name"),
            ("sale", "new name"),
            ("flop", None),
        )
    ],
    "stg_dau": [
        {"rn": "1", "dt": str(january_date(day)), "dau": dau}
        for day, dau in ((1, "0"), (2, "9"), (7, "4"), (7, "2"))
    ],
    "stg_inventory": [
        count(*values)
        for values in (
            (7, "0"),
            (7, "14"),
            (8, "-5"),
            (14, None),
            (15, "0"),
            (20, "3"),
            (27, "0"),
        )
    ],
    "binlog_events": [
        {"event_type": "TABLE_MAP", "table_id": 7, "table_name": "WxAccountTable"},
        make_change_event("WRITE", new=("ann", "Oslo")),
        make_change_event("UPDATE", ("ann", "Oslo"), ("ann", "Rome")),
        make_change_event("WRITE", new=("bob", "Bern")),
        make_change_event("UPDATE", ("bob", "never seen"), ("bob", "Riga")),
        make_change_event("DELETE", old=("ann", "Rome")),
    ],
    "landed_files": [
        {"file_path": f"stats/installs/installs_app_{month}_overview.csv"}
        for month in (201507, 201509, 201509, 201511)
    ],
    "read_log": [
        make_reading_log_row(0, 1_000_000, "x"),
        make_reading_log_row(0, 1_000_000, "x"),
        make_reading_log_row(0, 2_799_999, "y", host="b"),
        make_reading_log_row(1, 4_599_998, "x"),
        make_reading_log_row(2, 6_399_998, ""),
    ],
}
POSITION_COLUMNS = ("line_seq", "log_pos", "upload_no")


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        write_source(
            data_dir,
            table,
            [
                {**row, **dict.fromkeys(POSITION_COLUMNS, i)}
                for i, row in enumerate(rows)
            ],
        )
    return lambda job_name: JOBS[job_name](spark, str(data_dir))


def test_stock_cover_uses_seven_day_sales_window(report):
    no_sales_rows = [
        (january_date(day), stock, 0, None)
        for day, stock in ((14, None), (15, 0), (20, 3), (27, 0))
    ]
    expected = [
        (january_date(7), 14, 7, 14.0),
        (january_date(8), -5, 5, -7.0),
        *no_sales_rows,
    ]
    assert_rows(report("stock_cover").drop("warehouse_id", "barcode"), expected)


def test_null_stock_does_not_end_stockout(report):
    expected = [
        ("w", "tea", january_date(8), january_date(15), 2, january_date(20)),
        ("w", "tea", january_date(27), january_date(27), 1, None),
    ]
    assert_rows(report("stockout_spells"), expected)


def test_promotion_revenue_deduplicates_lines_and_excludes_unknown_products(report):
    expected = [
        ("sale", "t", "new name", 2, 2, 70, Decimal("1.5"), 1),
        ("flop", "t", None, 0, 0, 0, 0, 0),
    ]
    assert_rows(report("promotion_revenue"), expected)


def test_full_item_revenue_is_attributed_to_each_show_role(report):
    expected = [
        (1, "live", "s1", "S1", 2, 2, 2, 70),
        (1, "replay", "s1", "S1", 1, 1, 1, 20),
        (2, "preview", "s2", "S2", 1, 1, 1, 0),
    ]
    assert_rows(report("show_role_revenue"), expected)


def test_buyer_conversion_uses_max_dau_per_day(report):
    expected = [
        (january_date(1), 1, 1, 20, 0, None),
        (january_date(2), 0, 0, 0, 9, 0.0),
        (january_date(7), 1, 2, 50, 4, 0.25),
        (date(2016, 3, 31), 2, 2, 22, None, None),
    ]
    assert_rows(report("daily_buyer_conversion"), expected)


def test_update_with_unmatched_before_image_leaves_stale_row(report):
    assert_rows(report("replica_drift"), [("bob", 2, 1, 1, 1)])


def test_account_version_is_valid_until_next_change(report):
    columns = "openid", "version_no", "city", "valid_from_pos", "valid_to_pos"
    versions_df = report("account_version_history").select(*columns)
    expected = [
        ("ann", 1, "Oslo", 1, 2),
        ("ann", 2, "Rome", 2, 5),
        ("bob", 1, "Bern", 3, 4),
        ("bob", 2, "Riga", 4, None),
    ]
    assert_rows(versions_df, expected)


def test_chunk_watermark_is_running_max_report_date(report):
    chunks = sorted(report("report_chunk_plan").drop("package_name").collect())
    assert chunks[:4] == [
        (date(2015, 8, 1), date(2015, 8, 30), 0, date(2015, 7, 31)),
        (date(2015, 8, 31), date(2015, 9, 29), 1, date(2015, 9, 1)),
        (date(2015, 9, 30), date(2015, 10, 29), 0, date(2015, 9, 1)),
        (date(2015, 10, 30), date(2015, 11, 28), 1, date(2015, 11, 1)),
    ]
    assert chunks[14:] == [(date(2016, 9, 24), date(2016, 10, 1), 0, date(2015, 11, 1))]


def test_cohort_retention_includes_inactive_months(report):
    expected = [
        (january_date(1), 0, 2, 2, 3, 70, 1.0, 70),
        (january_date(1), 1, 2, 0, 0, 0, 0.0, 70),
        (january_date(1), 2, 2, 1, 1, 12, 0.5, 82),
        (date(2016, 3, 1), 0, 1, 1, 1, 10, 1.0, 10),
    ]
    assert_rows(report("buyer_cohort_retention"), expected)


def test_item_categories_are_resolved_as_of_payment_date(report):
    expected = [
        ("o1", None, None, None, None, True),
        ("o2", 2, january_date(7), "drinks", "black", False),
        ("o3", 1, january_date(2), "food", None, True),
        ("o5", 2, january_date(8), "food", "spreads", False),
        ("o6", 2, january_date(7), "drinks", "black", False),
    ]
    assert_rows(
        report("item_category_as_of").drop(
            "user_id", "dw_dt", "product_dw_id", "revenue"
        ),
        expected,
    )


def test_gap_of_exactly_30_minutes_starts_new_session(report):
    expected = [
        ("ann", 1_000_000, 4_599_998, 3, 15, 2),
        ("ann", 6_399_998, 6_399_998, 1, 5, 0),
    ]
    assert_rows(report("reading_sessions"), expected)


def test_aggregates_runs_per_feed_and_merges_feeds_by_key(spark):
    records = "ax11 by22 ax99 by55 ay66 bz44 ay77 bz110 az11".split()
    schema = {"place": "int", "feed": "string", "id": "string", "amount": "int"}
    df = create_literal_table(
        spark,
        [(i, text[0], text[1], int(text[2:])) for i, text in enumerate(records)],
        schema,
    )
    runs_df = number_runs(df, KeyOrder(["feed"], ["place"]), "id").groupBy(
        "feed", "id", "run_no"
    )
    runs_df = runs_df.agg(F.sum("amount").alias("total")).drop("run_no")
    assert_rows(
        runs_df,
        [
            ("a", "x", 110),
            ("b", "y", 77),
            ("a", "y", 143),
            ("b", "z", 154),
            ("a", "z", 11),
        ],
    )
    assert get_low_watermark(runs_df, "feed", "id", feed_count=2) == "z"
    merged_df = collect_feed_values(runs_df, ["id"], "feed", ["total"], "feeds").select(
        "id", "feeds.feed"
    )
    assert_rows(merged_df, [("x", ["a"]), ("y", ["a", "b"]), ("z", ["a", "b"])])
