"""File name templates for rolling files, such as ``readtime_{year}{month}{day}{hour}.log``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.binding import bind

# Maps each time part to its digit count and the default used when a template omits it.
TIME_PARTS = {
    "year": (4, 1970),
    "month": (2, 1),
    "day": (2, 1),
    "hour": (2, 0),
    "minute": (2, 0),
}


@dataclass(frozen=True)
class RollingFiles:
    """Files that roll over every ``period``, from ``start`` to an optional, exclusive ``end``."""

    template: str
    start: datetime
    end: datetime | None = None
    period: timedelta = timedelta(hours=1)

    def __post_init__(self):
        if unknown_parts := [
            part for _, part in self._pieces if part and part not in TIME_PARTS
        ]:
            raise ValueError(
                f"unknown time parts in the template: {', '.join(unknown_parts)}"
            )
        if self.period < timedelta(minutes=1):
            raise ValueError("the period must be at least a minute")

    @property
    def topic(self) -> str:
        """The destination topic for the files' lines: ``log-`` plus the template without braces."""
        return "log-" + "".join(literal + part for literal, part in self._pieces)

    def moments(self) -> Column:
        """Return an array of the start timestamps of all files."""
        if self.end is None:
            raise ValueError("files without an end cannot be listed")
        step = F.expr(f"INTERVAL {self._seconds} SECONDS")
        timestamps = F.sequence(
            _timestamp_literal(self.start),
            _timestamp_literal(max(self.start, self.end)),
            step,
        )
        return F.filter(timestamps, lambda ts: ts < _timestamp_literal(self.end))

    def name_at(self, ts: Column) -> Column:
        """Render the file name for a timestamp."""
        format_str = "".join(
            literal.replace("%", "%%") + (f"%0{TIME_PARTS[part][0]}d" if part else "")
            for literal, part in self._pieces
        )
        return F.format_string(
            format_str, *(F.call_function(part, ts) for part in self._parts)
        )

    def moment_of(self, file_name: Column) -> Column:
        """Parse the timestamp from a file name; null unless it exactly matches a file in this series."""
        pattern = "".join(
            re.escape(literal) + (f"([0-9]{{{TIME_PARTS[part][0]}}})" if part else "")
            for literal, part in self._pieces
        )
        part_values = [
            (
                F.regexp_extract(
                    file_name, rf"\A{pattern}\z", self._parts.index(part) + 1
                ).try_cast("int")
                if part in self._parts
                else F.lit(default)
            )
            for part, (_, default) in TIME_PARTS.items()
        ]

        def null_if_invalid(ts: Column) -> Column:
            elapsed = F.timestamp_diff("SECOND", _timestamp_literal(self.start), ts)
            is_valid = (
                (elapsed >= 0)
                & (elapsed % self._seconds == 0)
                & (self.name_at(ts) == file_name)
            )
            return F.when(
                (
                    is_valid
                    if self.end is None
                    else is_valid & (ts < _timestamp_literal(self.end))
                ),
                ts,
            )

        return bind(F.try_make_timestamp_ntz(*part_values, F.lit(0)), null_if_invalid)

    @property
    def _pieces(self) -> list[tuple[str, str]]:
        return [
            (literal, part or "")
            for literal, part, _, _ in Formatter().parse(self.template)
        ]

    @property
    def _parts(self) -> list[str]:
        return [part for _, part in self._pieces if part]

    @property
    def _seconds(self) -> int:
        return int(self.period.total_seconds())


def _timestamp_literal(ts: datetime) -> Column:
    return F.lit(ts.isoformat()).cast("timestamp_ntz")
