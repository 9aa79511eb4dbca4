"""Normalise clean invoice lines into customers, products, orders and order items.

Lines are ordered by invoice time, with ties broken by their position in the feed (the
``position`` columns). Each table is a single aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillmart.functions.aggregates import last_non_null
from tillmart.operators.versions import build_version_history
from tillmart.schema import Tables


@dataclass(frozen=True)
class DimensionalModel:
    """Builds the four mart tables from ``lines``, additionally grouped by the ``per`` columns if given."""

    lines: DataFrame
    position: Sequence[str] = ("line_id",)
    per: Sequence[str] = ()

    @property
    def _order(self) -> Column:
        return F.struct("invoice_date", *self.position)

    def _by(self, *key_columns: str) -> GroupedData:
        keyed_lines = self.lines.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        )
        return keyed_lines.groupBy(*self.per, *key_columns)

    def customers(self) -> DataFrame:
        """Return each customer with their latest non-null country."""
        return self._by("customer_id").agg(last_non_null("country", self._order))

    def products(self, *extra_aggregates: Column) -> DataFrame:
        """Return each product with its latest non-null description and price, selected independently."""
        latest_values = (
            last_non_null(column, self._order)
            for column in ("description", "unit_price")
        )
        return self._by("stock_code").agg(*latest_values, *extra_aggregates)

    def orders(self) -> DataFrame:
        """Return each invoice with the customer and timestamp of its first line."""
        return self._by("invoice_no").agg(
            F.min_by("customer_id", self._order).alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
        )

    def order_items(self) -> DataFrame:
        """Return the total quantity per invoice and product as a bigint."""
        return self._by("invoice_no", "stock_code").agg(
            F.sum("quantity").alias("quantity")
        )

    def history(self, key: str, attribute: str) -> DataFrame:
        """Return the SCD Type 2 history of a dimension attribute across all lines, with validity periods."""
        order_by = ("invoice_date", *self.position)
        return build_version_history(
            self.lines, key, attribute, order_by
        ).withColumnRenamed("events", "line_count")

    def tables(self) -> Tables:
        return {
            "customers": self.customers(),
            "products": self.products(),
            "orders": self.orders(),
            "order_items": self.order_items(),
        }
