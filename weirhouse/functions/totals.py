"""Sum aggregations that treat null as zero."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def totals(col_names: Iterable[str]) -> list[Column]:
    """Return a non-null sum per column, aliased to the column name; decimals stay exact."""
    return [F.expr(f"zeroifnull(sum(`{name}`)) AS `{name}`") for name in col_names]
