"""Tests for the generic operators on small inputs, checked against plain Python results."""

from datetime import date
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_session
from weirhouse.functions.totals import totals
from weirhouse.operators import ordered
from weirhouse.operators.frontier import get_low_watermark, collect_feed_values
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import TableTree, join_tree, filter_by_keys
from weirhouse.operators.numbering import number_rows
from weirhouse.operators.ordered import KeyOrder, number_runs
from weirhouse.operators.reshape import to_cells, to_chart_points
from weirhouse.sources.schemas import create_literal_table, strings

SERIES_SCHEMA = {"key": "string", "place": "int", "value": "int"}
LEAF_SCHEMA = {
    "user": "string",
    "day": "int",
    "weather": "string",
    "item": "string",
    "version": "int",
}


@pytest.fixture(scope="module")
def series():
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 4 + ["a", "z"]
    return [
        (rng.choice(keys), position, rng.choice([None, None, None, 1, 2, 7]))
        for position in range(600)
    ]


@pytest.fixture(scope="module")
def leaves():
    hot_key_rows = [
        ("hot", day, f"w{day}", f"i{item}", 1) for day in range(6) for item in range(12)
    ]
    return [
        *hot_key_rows,
        ("cold", 1, None, "i1", 5),
        ("cold", 1, None, "i0", None),
        ("idle", 9, "w9", "i3", 1),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_values_carry_across_hot_key_slices(strained, series, keys):
    df = create_literal_table(strained, series, SERIES_SCHEMA)
    order = KeyOrder.sliced(df, keys, ["place"])
    assert order.cut_count >= 4
    df = order.scan(
        df,
        number=ordered.row_number(),
        total=ordered.running_sum(F.zeroifnull("value")),
        peak=ordered.running_max(F.expr("value * place % 101")),
        known=ordered.forward_fill(F.expr("if(place % 170 = 9, place, NULL)")),
    )
    df = order.scan(
        df, before=ordered.lag_struct("value"), after=ordered.lead_struct("value")
    )
    expected = []
    for key in {row[0] for row in series} if keys else [None]:
        key_rows = [row for row in series if not keys or row[0] == key]
        padded = [None, *({"value": value} for *_, value in key_rows), None]
        for n, (_, position, _) in enumerate(key_rows, start=1):
            running_max = max(
                (v * p % 101 for _, p, v in key_rows[:n] if v is not None), default=None
            )
            filled = max((p for _, p, _ in key_rows[:n] if p % 170 == 9), default=None)
            expected.append(
                (
                    position,
                    n,
                    sum(v or 0 for *_, v in key_rows[:n]),
                    running_max,
                    filled,
                    padded[n - 1],
                    padded[n + 1],
                )
            )
    assert_rows(
        df.select("place", "number", "total", "peak", "known", "before", "after"),
        expected,
    )


def test_hot_key_slice_sizes_are_bounded(strained):
    df = strained.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    numbered_df = KeyOrder.sliced(df, ["key"], ["id"]).scan(
        df, number=ordered.row_number()
    )
    assert (
        numbered_df.groupBy("key", "_slice_key").count().agg(F.max("count")).first()[0]
        < 30_000 / 8 * 1.6
    )


def test_codegen_succeeds_with_thousands_of_slices(spark):
    session = create_session(
        spark,
        {ordered.MIN_SLICE_ROWS_SETTING: "2", "spark.sql.codegen.fallback": "false"},
    )
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id", "id div 21 AS value"
    )
    session.conf.set("spark.sql.shuffle.partitions", "10000")
    order = KeyOrder.sliced(df, ["key"], ["id"])
    assert order.cut_count > 3000
    session.conf.set("spark.sql.shuffle.partitions", "8")
    expected = [(n, n // 21 + 1 if n % 3 == 0 else 1) for n in range(30_000)]
    assert_rows(number_runs(df, order, "value").select("id", "run_no"), expected)


def test_evenly_distributed_keys_are_not_sliced(strained):
    df = strained.range(30_000).selectExpr("id % 500 AS key", "id")
    assert KeyOrder.sliced(df, ["key"], ["id"]).cuts is None


def test_runs_continue_across_slices_and_treat_null_as_a_value(strained, series):
    df = create_literal_table(strained, series, SERIES_SCHEMA)
    numbered_df = number_runs(df, KeyOrder.sliced(df, ["key"], ["place"]), "value")
    expected = [
        (row[1], run_no)
        for key in {row[0] for row in series}
        for run_no, (_, run) in enumerate(
            groupby((r for r in series if r[0] == key), lambda r: r[2]), 1
        )
        for row in run
    ]
    assert_rows(numbered_df.select("place", "run_no"), expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    names = [f"{n * 7919 % 1000}" for n in range(1000)] + ["ｚ", "😀", "", " "]
    numbered_df = number_rows(
        create_literal_table(session, zip(names), strings("name")),
        ["name"],
        "id",
        start=41,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(
        numbered_df,
        [(name, number) for number, name in enumerate(sorted(names), start=41)],
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_literal_table(
        spark, [("a", 1, 5), ("a", 2, None), (None, 3, 1), (None, 4, 2)], SERIES_SCHEMA
    )
    assert_rows(
        get_latest_per_key(df, ["key"], "place"), [("a", 2, None), (None, 4, 2)]
    )


def test_filter_by_keys_is_null_safe(spark):
    df = create_literal_table(spark, [("a", 1, 5), (None, 2, 6)], SERIES_SCHEMA)
    keys_df = create_literal_table(spark, [(None,), (None,)], strings("key"))
    assert_rows(filter_by_keys(df, keys_df, ["key"]), [(None, 2, 6)])
    assert_rows(filter_by_keys(df, keys_df, ["key"], "anti"), [("a", 1, 5)])


def test_join_tree_supports_role_playing_and_nested_dimensions(spark):
    trips_df = create_literal_table(
        spark,
        [("t1", "x", "y"), ("t2", None, "?")],
        strings("trip", "from_id", "to_id"),
    )
    towns_df = create_literal_table(
        spark, [("x", "n"), ("y", None), (None, "n")], strings("id", "land_id")
    )
    town_tree = TableTree(
        towns_df,
        {"land": create_literal_table(spark, [("n", "North")], strings("id", "name"))},
    )
    joined_df = join_tree(TableTree(trips_df, {"from": town_tree, "to": town_tree}))
    assert_rows(
        joined_df.select("trip", "from_land_name", "to_land_name"),
        [("t1", "North", None), ("t2", None, None)],
    )


def test_join_tree_rejects_branch_without_join_key(spark):
    with pytest.raises(ValueError, match="'other' shares no column"):
        join_tree(TableTree(spark.range(1), {"other": spark.range(1)}))


def test_low_watermark_tracks_slowest_feed_and_feed_values_are_collected(spark):
    df = create_literal_table(
        spark, [("a", 1, 10), ("a", 3, 30), ("b", 1, None), ("b", 2, 7)], SERIES_SCHEMA
    )
    assert get_low_watermark(df, "key", "place") == 2
    assert get_low_watermark(df, "key", "place", feed_count=3) is None
    merged_df = collect_feed_values(
        df.filter("place = 1"), ["place"], "key", ["value"], "feeds"
    )
    assert_rows(
        merged_df, [(1, [{"key": "a", "value": 10}, {"key": "b", "value": None}])]
    )


def test_reshapes_rows_to_cells_and_maps_to_chart_points(spark):
    df = create_literal_table(spark, [("k", 4, None)], SERIES_SCHEMA)
    cells_df = to_cells(df, "key", "place", {"f": {"v": "value"}, "g": {"p": "place"}})
    assert_rows(cells_df, [("k", "f", "v", 4, None), ("k", "g", "p", 4, "4")])
    points_df = to_chart_points(df, F.expr("map(key, map('one', place, 'two', 2))"))
    assert_rows(points_df, [("k", 4, "one"), ("k", 2, "two")])
