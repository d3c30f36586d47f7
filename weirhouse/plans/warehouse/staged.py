"""Warehouse tables computed directly from the staging tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.dates import DateRange
from weirhouse.operators.dimension import extend_dictionary
from weirhouse.plans.warehouse import rules
from weirhouse.plans.warehouse.conformed import (
    filter_categorised_products,
    with_category_ids,
)
from weirhouse.plans.warehouse.dimensions import unpivot_categories
from weirhouse.session import run_concurrently
from weirhouse.sources.tables import read_table


class StagedModel:
    """Computes the output of the warehouse loads without persisting intermediate layers.

    This is the entry point for reports and backfills. All loads of a dimension are merged in one
    pass. Surrogate keys require a sort, so they are generated only for the requested tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def lines(self, export: rules.Export) -> DataFrame:
        """Read the raw records from an export's staging table."""
        return read_table(self.spark, self.data_dir, export.table)

    def facts(
        self, export: rules.FactExport, date_range: DateRange | None = None
    ) -> DataFrame:
        """Return valid fact records with audit columns, optionally filtered by business date.

        ISO dates sort lexicographically, so the filter compares strings and is pushed down to the scan.
        """
        df = self.lines(export)
        return export.audited(
            df.filter(df[export.business_date].between(*map(str, date_range)))
            if date_range
            else df
        )

    @cached_property
    def shows(self) -> DataFrame:
        """The show dimension after all loads."""
        return rules.SHOWS.dimension.merge(rules.SHOWS.deltas(self.lines(rules.SHOWS)))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension after all loads."""
        return rules.PRODUCTS.dimension.merge(self._product_deltas)

    @cached_property
    def dictionary(self) -> DataFrame:
        """The category dictionary, with IDs ordered by the load in which each value first appeared."""
        return extend_dictionary(
            unpivot_categories(self._product_deltas, "load_ts"), used_at="load_ts"
        )

    def catalogue(
        self, product_ids: bool = True, category_ids: bool = True
    ) -> DataFrame:
        """Return the conformed product dimension with the requested surrogate keys."""
        if product_ids and category_ids:
            run_concurrently(
                self.spark, [lambda: self.products, lambda: self.dictionary]
            )
        if product_ids:
            products_df = filter_categorised_products(self.products)
        else:
            products_df = filter_categorised_products(
                rules.PRODUCTS.dimension.net_change(self._product_deltas)
            )
        return (
            with_category_ids(products_df, self.dictionary)
            if category_ids
            else products_df
        )

    def dimensions(self) -> list[DataFrame]:
        """Return the conformed products and the shows, generating their surrogate keys concurrently."""
        return run_concurrently(self.spark, [self.catalogue, lambda: self.shows])

    @cached_property
    def _product_deltas(self) -> DataFrame:
        return rules.PRODUCTS.deltas(self.lines(rules.PRODUCTS))
