"""Tests for date ranges, the shift plan and rolling file names."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from weirhouse.functions.dates import DateRange
from weirhouse.functions.templates import RollingFiles
from weirhouse.sources.schemas import create_literal_table, strings


def day(number):
    return date(2016, 1, 1) + timedelta(number)


@pytest.mark.parametrize(
    ("text", "days"),
    [
        ("2016-01-01:2016-01-03", [0, 1, 2]),
        ("2016-01-03:2016-01-03", [2]),
        ("2016-01-09:2016-01-03", [2]),
    ],
)
def test_date_range_is_inclusive_and_collapses_to_end_date_if_reversed(text, days):
    assert DateRange.parse(text).days() == list(map(day, days))


def test_last_chunk_is_truncated_to_end_date():
    assert DateRange(day(0), day(6)).chunks(3) == [
        (day(0), day(2)),
        (day(3), day(5)),
        (day(6), day(6)),
    ]


def test_rolling_file_names_are_generated_and_parsed_only_for_scheduled_times(strained):
    start = datetime(2016, 3, 13, 1, 45)
    files = RollingFiles(
        "a+{year}-{month}-{day}%{hour}{minute}",
        start,
        start + timedelta(hours=1),
        timedelta(minutes=30),
    )
    expected = [
        ("a+2016-03-13%0145", start),
        ("a+2016-03-13%0215", start + files.period),
    ]
    timestamps_df = strained.range(1).select(F.explode(files.moments()).alias("moment"))
    assert_rows(
        timestamps_df.select(files.name_at(F.col("moment")), "moment"), expected
    )
    unmatched_names = [
        "a+2016-03-13%0115",
        "a+2016-03-13%0200",
        "a+2016-03-13%0245",
        "aa2016-03-13%0145",
        "a+2016-13-13%0145",
    ]
    names_df = create_literal_table(
        strained, zip([name for name, _ in expected] + unmatched_names), strings("name")
    )
    assert_rows(
        names_df.select("name", files.moment_of(F.col("name"))).dropna(), expected
    )


def test_rejects_template_with_unknown_placeholder():
    with pytest.raises(ValueError, match="week"):
        RollingFiles("{year}{week}", datetime(2016, 1, 1))
