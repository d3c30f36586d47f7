"""Validation rules and audit columns for staged records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.staged import (
    AMOUNT,
    DATE,
    INTEGER,
    FieldType,
    is_present,
    null_if_missing,
)
from weirhouse.operators.dimension import Dimension
from weirhouse.sources.exports import CORRUPT_RECORD_COLUMN
from weirhouse.sources.schemas import Schema
from weirhouse.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Export:
    """A staged export whose ``required`` fields must be present and ``typed`` fields well-formed."""

    table: str
    required: Sequence[str]
    typed: Mapping[str, FieldType] = field(default_factory=dict)

    @property
    def fields(self) -> list[str]:
        """The source string columns, excluding the position and timestamp added during staging."""
        return [
            name
            for name, data_type in SCHEMAS[self.table].items()
            if data_type == "string"
        ]

    def passes(self, staged_df: DataFrame) -> Column:
        """Return a predicate that is true for records that pass all validation checks."""
        return F.expr(" AND ".join(self._checks(staged_df).values()))

    def rejected(self, staged_df: DataFrame) -> DataFrame:
        """Return the raw records to quarantine, with the first failed check as ``reason``."""
        return staged_df.filter(~self.passes(staged_df)).withColumn(
            "reason", self._reason(staged_df)
        )

    def accepted(self, staged_df: DataFrame) -> DataFrame:
        """Return valid records, cast to their declared types with missing values set to null."""
        return staged_df.filter(self.passes(staged_df)).selectExpr(
            *self._typed_fields()
        )

    def _typed_fields(self) -> list[str]:
        exprs = {name: name for name in SCHEMAS[self.table]}
        exprs |= {
            name: null_if_missing(name)
            for name in self.fields
            if name not in self.required
        }
        for name, field_type in self.typed.items():
            exprs[name] = f"try_cast({exprs[name]} AS {field_type.sql_type})"
        return [f"{expr} AS {name}" for name, expr in exprs.items()]

    def _reason(self, staged_df: DataFrame) -> Column:
        cases = (
            f"WHEN NOT {check} THEN '{reason}'"
            for reason, check in self._checks(staged_df).items()
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def _checks(self, staged_df: DataFrame) -> dict[str, str]:
        """Return the validation predicates, keyed by rejection reason. They never evaluate to null."""
        checks = {}
        if CORRUPT_RECORD_COLUMN in staged_df.columns:
            checks["broken record"] = f"({CORRUPT_RECORD_COLUMN} IS NULL)"
        for name in SCHEMAS[self.table]:
            if name in self.required:
                checks[f"missing {name}"] = is_present(name)
            elif name not in self.fields:
                checks[f"missing {name}"] = f"({name} IS NOT NULL)"
        for name, field_type in self.typed.items():
            checks[f"malformed {name}"] = field_type.fits_unless_missing(name)
        return checks


@dataclass(frozen=True, kw_only=True)
class FactExport(Export):
    """An export of fact records, each with a business date and a natural key."""

    business_date: str
    natural_key: Sequence[str]
    omitted: Sequence[str] = ()

    @property
    def schema(self) -> Schema:
        """The target schema: ``line_seq`` if present, the audit columns, then the source columns."""
        sequence_field = (
            {"line_seq": "bigint"} if "line_seq" in SCHEMAS[self.table] else {}
        )
        fields = {name: "string" for name in self.fields if name not in self.omitted}
        fields |= {name: field_type.sql_type for name, field_type in self.typed.items()}
        return {
            **sequence_field,
            "dw_dt": "date",
            "dw_ts": "string",
            "dw_src_id": "string",
            **fields,
        }

    def audited(self, staged_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Return valid records with audit columns. Composite keys are serialized as JSON."""
        return self._with_audit(self.accepted(staged_df)).selectExpr(
            *self.schema, *extra_exprs
        )

    def judged(self, staged_df: DataFrame) -> DataFrame:
        """Return valid and rejected records in the target schema so both can be written in one pass.

        Rejected records have a null ``dw_dt`` and hold the raw record and reason as JSON in ``dw_src_id``.
        """
        staged_df = staged_df.withColumn("reason", self._reason(staged_df))
        rejection_expr = f"if(reason IS NULL, NULL, to_json(struct({', '.join(staged_df.columns)}))) AS rejection"
        audited_df = self._with_audit(
            staged_df.selectExpr(*self._typed_fields(), rejection_expr)
        )
        date_if_valid = F.when(F.isnull("rejection"), F.col("dw_dt"))
        return audited_df.withColumns(
            {"dw_dt": date_if_valid, "dw_src_id": F.coalesce("rejection", "dw_src_id")}
        )

    def _with_audit(self, df: DataFrame) -> DataFrame:
        key_sql = ", ".join(self.natural_key)
        audit_exprs = [
            f"{self.business_date} AS dw_dt",
            f"string({self.business_date}) || 'T00:00:00+0000' AS dw_ts",
            f"{key_sql if len(self.natural_key) == 1 else f'to_json(struct({key_sql}))'} AS dw_src_id",
        ]
        return df.selectExpr("*", *audit_exprs)


@dataclass(frozen=True, kw_only=True)
class DimensionExport(Export):
    """An export that is loaded in batches and merged into a dimension."""

    dimension: Dimension

    def deltas(self, staged_df: DataFrame) -> DataFrame:
        """Return valid records, deduplicated by key within each load."""
        return self.dimension.deltas(self.accepted(staged_df))


ORDER_AMOUNTS = (
    "copon_discount_amount",
    "system_discount_amount",
    "tax_amount",
    "logistics_amount",
)

ORDERS = FactExport(
    "stg_order",
    required=("pay_dt", "user_id", "order_id", "barcode"),
    typed={
        "pay_dt": DATE,
        "quantity": INTEGER,
        **dict.fromkeys(("price", *ORDER_AMOUNTS), AMOUNT),
    },
    business_date="pay_dt",
    natural_key=("order_id",),
)
ACTIVE_USERS = FactExport(
    "stg_dau",
    required=("rn", "dt"),
    typed={"dt": DATE, "dau": INTEGER},
    business_date="dt",
    natural_key=("rn",),
    omitted=("rn",),
)
PROMOTIONS = FactExport(
    "stg_event",
    required=("event_id", "create_dt"),
    typed={"create_dt": DATE},
    business_date="create_dt",
    natural_key=("event_id",),
)
INVENTORY = FactExport(
    "stg_inventory",
    required=("snapshot_dt", "warehouse_id", "barcode"),
    typed={"snapshot_dt": DATE, "stock": INTEGER},
    business_date="snapshot_dt",
    natural_key=("warehouse_id", "barcode"),
)
PRODUCTS = DimensionExport(
    "stg_product",
    required=("barcode",),
    dimension=Dimension("barcode", ("product_name", "category_1", "category_2")),
)
SHOWS = DimensionExport(
    "stg_show",
    required=("show_id",),
    dimension=Dimension(
        "show_id", ("show_name", "begin_ts", "end_ts"), time_attribute="begin_ts"
    ),
)
EXPORTS = (ORDERS, ACTIVE_USERS, PROMOTIONS, INVENTORY, PRODUCTS, SHOWS)
