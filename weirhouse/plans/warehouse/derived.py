"""The derived-column job: add columns from declared expressions to prepare a table for modelling."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.staged import null_if_missing
from weirhouse.operators.derive import derive_columns
from weirhouse.plans.warehouse.facts import backfilled
from weirhouse.plans.warehouse.layout import ODS_INVENTORY, ODS_ORDER
from weirhouse.plans.warehouse.rules import INVENTORY, ORDER_AMOUNTS, ORDERS
from weirhouse.plans.warehouse.staged import StagedModel
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import tune_compressed_text_scans
from weirhouse.sources.schemas import Schema, get_schema
from weirhouse.sources.stored import StoredTable

AUDIT_COLUMN_NAMES = ("dw_dt", "dw_ts", "dw_src_id")
DOUBLE_COLUMN_TYPES = dict.fromkeys(("quantity", "price", *ORDER_AMOUNTS), "double")

# Despite their names, these flags are true when the amount is zero; the models were built that way.
DISCOUNT_FLAGS = {
    "is_copon_discount": "copon_discount_amount = 0",
    "is_system_discount": "system_discount_amount = 0",
    "is_discount": "is_copon_discount OR is_system_discount",
}
STOCK_FLAGS = {"in_stock": "stock > 0"}
PRICE_MEASURES = {
    "gross": "price * quantity",
    "net": "gross - system_discount_amount + tax_amount",
    "unit_tax": "divide(tax_amount, quantity)",
    "q_mod": "floor_mod(quantity, -3)",
    "p_square": "pow(price, 2)",
    "p_root": "root(3, price)",
    "p_sqrt": "sqrt(price)",
    "p_log": "natural_log(price)",
    "gross_abs": "abs(gross)",
    "gross_sign": "signum(gross)",
    "decay": "exp(-abs(quantity))",
    "amount_sum": "tax_amount + logistics_amount + price",
    "scaled": "price * pi() * golden_ratio()",
}
STOCK_TRIG_MEASURES = {
    "x": "stock / 100",
    **{
        f"{name}_x": f"{name}(x)"
        for name in ("sin", "cos", "tan", "asin", "acos", "atan")
    },
    **{f"{name}_x": f"{name}(x)" for name in ("sinh", "cosh", "tanh")},
    "angle": "atan2(x, 2)",
    **{
        f"{name}_x": f"{name}(x)"
        for name in ("sec", "csc", "cot", "asec", "acsc", "acot")
    },
}
INTEGER_MEASURES = {
    "cents": "bigint(floor(price * 100))",
    "common_divisor": "gcd(quantity, cents)",
    "common_multiple": "lcm(quantity, cents)",
    "a_factorial": "fact(quantity)",
    "and_bits": "quantity & cents",
    "or_bits": "quantity | cents",
    "not_bits": "~quantity",
    "left_bits": "quantity << 3",
    "right_bits": "quantity >> 1",
    "unsigned_bits": "quantity >>> 1",
    "is_bulk": "(quantity >= 3 AND NOT cents = 0) OR cents > 20000",
}
LINE_TOTALS = {
    "goods": "product_of(array(quantity, price))",
    "charges": "sum_of(array_compact(array(tax_amount, logistics_amount)))",
    "discounts": "sum_of(array_compact(array(copon_discount_amount, system_discount_amount)))",
    "payable": "sum_of(array(goods, charges, -discounts))",
}
RANDOM_DRAWS = {
    "draw": "random_draw(line_seq, 1)",
    "bucket": "random_int(line_seq, 2, 10)",
    "is_low": "draw < 0.5",
}


def cast_columns(df: DataFrame, column_types: Schema) -> DataFrame:
    """Cast the given columns; null tokens and values that cannot be cast become null."""
    schema = get_schema(df)
    if unknown_columns := sorted(set(column_types) - set(schema)):
        raise ValueError(f"unknown typed columns: {', '.join(unknown_columns)}")
    source_exprs = {
        name: null_if_missing(name) if schema[name] == "string" else name
        for name in column_types
    }
    return df.withColumns(
        {
            name: F.expr(f"try_cast({source_exprs[name]} AS {data_type})")
            for name, data_type in column_types.items()
        }
    )


def derive_table(
    source: StoredTable,
    target: Folder,
    expressions: Mapping[str, str],
    column_types: Schema | None = None,
    hidden: Collection[str] = (),
) -> StoredTable:
    """Write the source with derived columns to ``target``, preserving its format and partitioning.

    ``column_types`` casts inputs before the expressions are evaluated. ``hidden`` columns can be
    referenced but are not written. Invalid declarations are rejected before anything is written.
    """
    input_df = cast_columns(source.read_with_partitions(), column_types or {})
    derived_df = derive_columns(input_df, expressions, hidden)
    schema = get_schema(derived_df)
    partition_schema = {name: schema.pop(name) for name in source.partitions}
    table = StoredTable(
        target,
        schema | partition_schema,
        source.format,
        {name: name for name in partition_schema},
    )
    with tune_compressed_text_scans(target.spark):
        table.replace(derived_df, gather=False)
    return table


def derived_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines for modelling, with discount flags and without the user id."""
    warehouse = backfilled(spark, data_dir, ORDERS, ODS_ORDER)
    source = warehouse[ODS_ORDER]
    target = warehouse.root / "derived" / "order"
    table = derive_table(
        source, target, DISCOUNT_FLAGS, hidden=["user_id", *AUDIT_COLUMN_NAMES]
    )
    return table.read().drop(*table.partitions)


def derived_inventory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stock counts with an in-stock flag; the date is kept only as the partition value."""
    warehouse = backfilled(spark, data_dir, INVENTORY, ODS_INVENTORY)
    source = warehouse[ODS_INVENTORY]
    target = warehouse.root / "derived" / "inventory"
    hidden = ["snapshot_dt", "warehouse_id", *AUDIT_COLUMN_NAMES]
    return derive_table(source, target, STOCK_FLAGS, hidden=hidden).read()


def _derive_line_columns(
    df: DataFrame, expressions: Mapping[str, str], **column_types: str
) -> DataFrame:
    return derive_columns(cast_columns(df, column_types), expressions).selectExpr(
        "line_seq", *expressions
    )


def derived_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute floating-point measures per order line, without failing on any price or quantity."""
    return _derive_line_columns(
        StagedModel(spark, data_dir).facts(ORDERS),
        PRICE_MEASURES,
        **DOUBLE_COLUMN_TYPES,
    )


def derived_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line totals as model features, treating null charges and discounts as zero."""
    return _derive_line_columns(
        StagedModel(spark, data_dir).facts(ORDERS), LINE_TOTALS, **DOUBLE_COLUMN_TYPES
    )


def derived_trigonometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trigonometric, inverse trigonometric and hyperbolic transforms of each stock count."""
    return _derive_line_columns(
        StagedModel(spark, data_dir).facts(INVENTORY),
        STOCK_TRIG_MEASURES,
        stock="double",
    )


def derived_integer_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer, bitwise and logical measures from each line's quantity and price in cents."""
    orders = StagedModel(spark, data_dir).facts(ORDERS)
    return _derive_line_columns(orders, INTEGER_MEASURES, quantity="bigint").drop(
        "cents"
    )


def derived_random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random value and an independent bucket per order line, reproducible across runs."""
    return _derive_line_columns(
        StagedModel(spark, data_dir).facts(ORDERS), RANDOM_DRAWS
    )
