"""Date ranges and timestamp formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000


class DateRange(NamedTuple):
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range like ``'2015-11-01:2015-12-31'``; a start after the end is clamped to the end."""
        start_str, _, end_str = text.partition(":")
        start = date.fromisoformat(start_str)
        end = date.fromisoformat(end_str or start_str)
        return cls(min(start, end), end)

    @classmethod
    def ending(cls, end: date, span: int) -> DateRange:
        """Create a range that starts ``span`` days before ``end``."""
        return cls(end - timedelta(days=span), end)

    @property
    def span(self) -> int:
        """The difference in days between start and end, one less than the number of dates in the range."""
        return (self.end - self.start).days

    def days(self, step: int = 1) -> list[date]:
        """Return every ``step``-th date in the range, beginning with ``start``."""
        return [self.start + timedelta(days=n) for n in range(0, self.span + 1, step)]

    def chunks(self, chunk_days: int) -> list[DateRange]:
        """Split into consecutive ranges of ``chunk_days`` days; the last may be shorter."""
        if chunk_days < 1:
            raise ValueError("a chunk must be at least one day long")
        end_offset = timedelta(days=chunk_days - 1)
        return [
            DateRange(day, min(day + end_offset, self.end))
            for day in self.days(chunk_days)
        ]


def iso_seconds(moment: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ISO 8601 truncated to seconds, e.g. ``2016-05-02T08:30:00``."""
    timestamp_str = F.substring_index(
        moment.cast("timestamp_ntz").cast("string"), ".", 1
    )
    return F.translate(timestamp_str, " ", "T")


def format_audit_time(moment: Column) -> Column:
    """Format a date or UTC timestamp for audit columns, e.g. ``2015-07-01T02:10:00+0000``."""
    return F.concat(iso_seconds(moment), F.lit("+0000"))


def format_hour(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH``, which sorts chronologically."""
    return F.substring_index(moment.cast("string"), ":", 1)


def epoch_millis_to_date(epoch_millis: Column, utc_offset_hours: int) -> Column:
    """Convert epoch milliseconds to the local date at a fixed UTC offset."""
    local_millis = epoch_millis + utc_offset_hours * MILLIS_PER_HOUR
    return F.date_from_unix_date(
        F.floor(local_millis / (24 * MILLIS_PER_HOUR)).cast("int")
    )
