"""Dimension and dictionary tables with dense, stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.dates import format_audit_time
from weirhouse.functions.staged import DATE
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.numbering import get_next_id, number_rows
from weirhouse.sources.schemas import Schema, strings
from weirhouse.sources.scratch import materialize

AUDIT_COLUMNS = {
    "dw_id": "bigint",
    "dw_src_id": "string",
    "dw_first_dt": "date",
    "dw_first_ts": "string",
    "dw_latest_dt": "date",
    "dw_latest_ts": "string",
}
DICTIONARY_SCHEMA = {"dw_id": "bigint", "dw_keyword": "string"}
_NEW_KEY_ORDER = ("first_load_ts", "dw_src_id")


@dataclass(frozen=True)
class Dimension:
    """Defines how source records (``line_seq``, ``load_ts``, key and attributes) merge into a dimension.

    Attributes:
        key: the natural key.
        attributes: the string columns that loads update.
        time_attribute: the attribute whose first non-null value is the audit timestamp; by default
            the load timestamp is used.
        advance_latest: update a key's ``dw_latest_*`` columns on every load that contains it.
        replace_whole: let an incoming null overwrite an attribute instead of keeping the existing value.
    """

    key: str
    attributes: tuple[str, ...]
    time_attribute: str | None = None
    advance_latest: bool = False
    replace_whole: bool = False

    @property
    def schema(self) -> Schema:
        """The dimension table's schema: audit columns, natural key and attributes."""
        return {**AUDIT_COLUMNS, **strings(self.key, *self.attributes)}

    def deltas(self, records: DataFrame) -> DataFrame:
        """Deduplicate source records, keeping the last one per key and load."""
        return get_latest_per_key(records, [self.key, "load_ts"], "line_seq")

    def net_change(self, deltas: DataFrame) -> DataFrame:
        """Aggregate the deltas of any number of loads into one row per key.

        Merging the result is equivalent to merging the loads sequentially, so a backfill needs one
        merge rather than one per load.
        """
        seen_ts = (
            F.col(self.time_attribute)
            if self.time_attribute
            else format_audit_time(F.col("load_ts"))
        )
        attribute_aggs = [
            F.max_by(
                name, "load_ts" if self.replace_whole else _load_ts_if_not_null(name)
            ).alias(name)
            for name in self.attributes
        ]
        latest_by = F.max_by if self.advance_latest else F.min_by
        return (
            deltas.withColumn("seen_ts", seen_ts)
            .groupBy(F.col(self.key).alias("dw_src_id"))
            .agg(
                F.min("load_ts").alias("first_load_ts"),
                F.min_by("seen_ts", _load_ts_if_not_null("seen_ts")).alias(
                    "dw_first_ts"
                ),
                latest_by("seen_ts", _load_ts_if_not_null("seen_ts")).alias(
                    "dw_latest_ts"
                ),
                *attribute_aggs,
            )
        )

    def merge(self, deltas: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Upsert the deltas into the dimension, leaving rows without a delta unchanged.

        New keys get surrogate ids after the maximum existing id, ordered by load and then by key.
        """
        if existing is None:
            return self._complete(
                number_rows(self.net_change(deltas), _NEW_KEY_ORDER, "dw_id")
            )
        updated, inserted = self.changes(
            deltas, existing, get_next_id(existing, "dw_id")
        )
        return updated.unionByName(inserted)

    def changes(
        self, deltas: DataFrame, existing: DataFrame, first_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return all existing rows with updates applied, and the new rows numbered from ``first_id``."""
        net_changes = materialize(self.net_change(deltas), "change")
        inserted = number_rows(
            net_changes.join(existing, "dw_src_id", "anti"),
            _NEW_KEY_ORDER,
            "dw_id",
            first_id,
        )
        return self._complete(self._update(existing, net_changes)), self._complete(
            inserted
        )

    def _update(self, existing: DataFrame, net_changes: DataFrame) -> DataFrame:
        # Unlike a full outer join, a left join lets Spark broadcast a small change set and avoid
        # shuffling a large dimension.
        latest_template = (
            "new.{0}, old.{0}" if self.advance_latest else "old.{0}, new.{0}"
        )
        if self.replace_whole:
            attribute_template = "if(first_load_ts IS NULL, old.{0}, new.{0}) AS {0}"
        else:
            attribute_template = "coalesce(new.{0}, old.{0}) AS {0}"
        return (
            existing.alias("old")
            .join(net_changes.alias("new"), "dw_src_id", "left")
            .selectExpr(
                "dw_id",
                "dw_src_id",
                "coalesce(old.dw_first_ts, new.dw_first_ts) AS dw_first_ts",
                f"coalesce({latest_template.format('dw_latest_ts')}) AS dw_latest_ts",
                *map(attribute_template.format, self.attributes),
            )
        )

    def _complete(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "dw_id",
            "dw_src_id",
            f"{DATE.parse('left(dw_first_ts, 10)')} AS dw_first_dt",
            "dw_first_ts",
            f"{DATE.parse('left(dw_latest_ts, 10)')} AS dw_latest_dt",
            "dw_latest_ts",
            f"dw_src_id AS {self.key}",
            *self.attributes,
        )


def _load_ts_if_not_null(column: str) -> Column:
    return F.expr(f"if({column} IS NULL, NULL, load_ts)")


def extend_dictionary(
    occurrences: DataFrame,
    existing: DataFrame | None = None,
    used_at: str | None = None,
) -> DataFrame:
    """Add new keywords from the ``dw_keyword`` column to a dictionary table.

    New keywords get ids after the current maximum, ordered by their earliest ``used_at`` (if given)
    and then by code point. Existing keywords are retained even when no longer referenced, so ids
    are never reused.
    """
    keywords = occurrences.filter("dw_keyword IS NOT NULL").groupBy("dw_keyword")
    keywords = keywords.agg(F.min(used_at or F.lit(0)).alias("first_use"))
    order_by = ["first_use", "dw_keyword"]
    if existing is None:
        return number_rows(keywords, order_by, "dw_id").select(*DICTIONARY_SCHEMA)
    new_keywords = keywords.join(existing, "dw_keyword", "anti")
    inserted = number_rows(
        new_keywords, order_by, "dw_id", start=get_next_id(existing, "dw_id")
    )
    return existing.unionByName(inserted.select(*DICTIONARY_SCHEMA))
