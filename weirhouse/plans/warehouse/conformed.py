"""The conformed model: surrogate keys for products and orders, and the order line star schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import TableTree, find_hot_keys, join_tree
from weirhouse.plans.warehouse.layout import CATEGORY_LEVELS, MODEL_ORDER, SHOW_ROLES
from weirhouse.sources.schemas import union_all

CATEGORY_COLUMNS = [
    f"{level}_{key}" for level in CATEGORY_LEVELS for key in ("dw_id", "dw_src_id")
]
SHOW_KEYS = [f"{role}_dw_src_id" for role in SHOW_ROLES]

HotKeys = Mapping[str, Collection[int]]


def filter_categorised_products(products: DataFrame) -> DataFrame:
    """Keep products that have both category levels; the model only includes sales of these."""
    renames = {level: f"{level}_dw_src_id" for level in CATEGORY_LEVELS}
    return products.dropna(subset=list(CATEGORY_LEVELS)).withColumnsRenamed(renames)


def with_category_ids(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the dictionary ids of both category keywords to categorised products."""
    keywords = dictionary.withColumnRenamed("dw_keyword", "dw_src_id")
    return join_tree(TableTree(products, dict.fromkeys(CATEGORY_LEVELS, keywords)))


def get_latest_promotions(promotions: DataFrame) -> DataFrame:
    """Return the latest record for each promotion."""
    projected = promotions.select("event_id", "type_name", "event_name", "line_seq")
    return get_latest_per_key(projected, ["event_id"], "line_seq").drop("line_seq")


def with_role_keys(orders: DataFrame) -> DataFrame:
    """Rename the natural keys of ODS order lines to match their dimension roles."""
    renames = {f"{role}_id": f"{role}_dw_src_id" for role in SHOW_ROLES}
    return orders.withColumnsRenamed({"barcode": "product_dw_src_id", **renames})


def find_hot_order_keys(order_lines: DataFrame, shows: bool = True) -> HotKeys:
    """Find the product keys, and optionally show keys, that occur in a large share of order lines."""
    return find_hot_keys(
        order_lines, ["product_dw_src_id", *(SHOW_KEYS if shows else [])]
    )


def build_order_fact(
    orders: DataFrame, products: DataFrame, shows: DataFrame
) -> DataFrame:
    """Build the order fact table: lines of known products, with product and show surrogate keys.

    ``orders`` is scanned several times and should be stored in a columnar format.
    """
    order_lines = with_role_keys(orders)
    hot_keys = find_hot_order_keys(order_lines)
    order_lines = _join_shows(
        order_lines, shows.select("dw_id", "dw_src_id"), hot_keys, stored=True
    )
    joined = join_tree(
        TableTree(order_lines, {"product": products.select("dw_id", "dw_src_id")}),
        "line_seq",
        hot_keys,
    )
    return joined.filter("product_dw_id IS NOT NULL").selectExpr(*MODEL_ORDER.schema)


def enrich_orders(
    order_lines: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    shows: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join product, promotion and optional show attributes onto the order lines of known products.

    The lines must have role keys. Missing surrogate keys are added along with the attributes, so
    ODS lines get both from the same five joins. If the lines are expensive to compute, pass
    ``hot_keys`` from :func:`find_hot_order_keys` on a cheaper DataFrame. Set ``stored`` for
    materialized lines to trade one extra scan for less shuffling.
    """
    hot_keys = hot_keys or find_hot_order_keys(order_lines, shows is not None)
    if shows is not None:
        show_dim = shows.selectExpr(
            "dw_id", "dw_src_id", "show_name AS name", "begin_ts", "end_ts"
        )
        order_lines = _join_shows(order_lines, show_dim, hot_keys, stored)
    product_columns = ["dw_id", "dw_src_id", "product_name", *CATEGORY_COLUMNS]
    product_dim = products.selectExpr(
        *(name for name in product_columns if name in products.columns)
    )
    dimensions = {
        "product": product_dim.withColumnRenamed("product_name", "name"),
        "event": get_latest_promotions(promotions).toDF("id", "type_name", "name"),
    }
    enriched = join_tree(TableTree(order_lines, dimensions), "line_seq", hot_keys)
    enriched = enriched.withColumnsRenamed(
        {f"product_{name}": name for name in CATEGORY_COLUMNS}
    )
    return enriched.filter("category_1_dw_src_id IS NOT NULL")


def _join_shows(
    order_lines: DataFrame, shows: DataFrame, hot_keys: HotKeys, stored: bool = False
) -> DataFrame:
    """Join the show dimension once per role. Most lines have no show key and bypass the three joins.

    If ``stored`` is set, lines with exactly one show key use a single join.
    """
    show_count_expr = " + ".join(f"int({key} IS NOT NULL)" for key in SHOW_KEYS)
    single_show_dfs = (
        [
            _join_single_show(
                order_lines.filter(f"{show_count_expr} = 1"), shows, hot_keys
            )
        ]
        if stored
        else []
    )
    multi_join_lines = order_lines.filter(f"{show_count_expr} > {1 if stored else 0}")
    joined = join_tree(
        TableTree(multi_join_lines, dict.fromkeys(SHOW_ROLES, shows)),
        "line_seq",
        hot_keys,
    )
    return union_all(
        [joined, *single_show_dfs, order_lines.filter(f"{show_count_expr} = 0")]
    )


def _join_single_show(
    order_lines: DataFrame, shows: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join the show dimension on each line's only non-null show key, regardless of its role."""

    def if_role_present(role: str, column: str) -> str:
        return f"if({role}_dw_src_id IS NULL, NULL, {column})"

    key_columns = [
        name
        for name in shows.columns
        if f"{SHOW_ROLES[0]}_{name}" in order_lines.columns
    ]
    coalesce_args = {
        name: ", ".join(if_role_present(role, f"{role}_{name}") for role in SHOW_ROLES)
        for name in key_columns
    }
    keyed_lines = order_lines.selectExpr(
        "*",
        *(f"coalesce({args}) AS only_{name}" for name, args in coalesce_args.items()),
    )
    hot_show_keys = sorted(
        {key for column in SHOW_KEYS for key in hot_keys.get(column, ())}
    )
    joined = join_tree(
        TableTree(keyed_lines, {"only": shows}),
        "line_seq",
        {"only_dw_src_id": hot_show_keys},
    )
    role_columns = [
        (role, name)
        for role in SHOW_ROLES
        for name in shows.columns
        if name not in key_columns
    ]
    role_exprs = [
        f"{if_role_present(role, f'only_{name}')} AS {role}_{name}"
        for role, name in role_columns
    ]
    return joined.selectExpr(*order_lines.columns, *role_exprs)
