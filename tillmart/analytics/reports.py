"""The nine standard mart reports. Ties at a row limit are broken by ascending key for deterministic results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.analytics.sales import (
    compute_customer_totals,
    filter_dated_orders,
    compute_product_totals,
    get_orders_with_revenue,
)
from tillmart.functions.aggregates import MONEY_TYPE, money_mean, money_sum
from tillmart.functions.periods import month_start
from tillmart.operators.frames import union_with_label
from tillmart.schema import Tables
from tillmart.sources.storage import materialize


def get_top_ranked_by_country(revenues: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top rows by revenue per country, including ties, with their dense rank in ``rnk``.

    Spark applies the rank limit in every task before the shuffle, so a large country's products are
    not all shuffled to a single task.
    """
    rank = F.dense_rank().over(Window.partitionBy("country").orderBy(F.desc("revenue")))
    return revenues.withColumn("rnk", rank).filter(F.col("rnk") <= max_rank)


def _aggregate_by_month(orders: DataFrame, *aggregates: Column) -> DataFrame:
    monthly_metrics = (
        filter_dated_orders(orders)
        .groupBy(month_start("invoice_date"))
        .agg(*aggregates)
    )
    return monthly_metrics.orderBy("month_start")


@dataclass(frozen=True)
class Reports:
    """Standard reports over ``mart``, which only needs the tables used by the requested report."""

    mart: Tables
    stored_order_values: DataFrame | None = None

    @classmethod
    def sharing_order_values(cls, mart: Tables) -> Reports:
        """Create an instance that materializes order revenue once for the four reports that use it."""
        return cls(
            mart,
            materialize(
                get_orders_with_revenue(mart).drop("invoice_no"), "order-values"
            ),
        )

    @property
    def _valued_orders(self) -> DataFrame:
        return (
            get_orders_with_revenue(self.mart)
            if self.stored_order_values is None
            else self.stored_order_values
        )

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        return union_with_label(
            {
                name: df.agg(F.count("*").alias("row_count"))
                for name, df in self.mart.items()
            }
        )

    def top_products_qty(self, top_n: int = 10) -> DataFrame:
        """Return the top products by units sold."""
        totals = compute_product_totals(self.mart["order_items"], self.mart["products"])
        products = totals.select("stock_code", "description", "total_qty")
        return products.orderBy(F.desc("total_qty"), "stock_code").limit(top_n)

    def revenue_by_country(self, top_n: int = 20) -> DataFrame:
        """Return the top countries by revenue."""
        totals = compute_customer_totals(self._valued_orders, self.mart["customers"])
        return (
            totals.groupBy("country")
            .agg(money_sum("revenue"))
            .orderBy(F.desc("revenue"), "country")
            .limit(top_n)
        )

    def top_customers_revenue(self, top_n: int = 10) -> DataFrame:
        """Return the top customers by revenue."""
        totals = compute_customer_totals(self._valued_orders, self.mart["customers"])
        customers = totals.select(
            "customer_id", "country", F.col("revenue").cast(MONEY_TYPE)
        )
        return customers.orderBy(F.desc("revenue"), "customer_id").limit(top_n)

    def monthly_revenue(self) -> DataFrame:
        """Return revenue per calendar month, including orders without a known customer."""
        return _aggregate_by_month(self._valued_orders, money_sum("revenue"))

    def monthly_orders(self) -> DataFrame:
        """Return the order count per calendar month, including orders without items."""
        return _aggregate_by_month(
            self.mart["orders"], F.count("*").alias("orders_count")
        )

    def monthly_aov(self) -> DataFrame:
        """Return monthly average order value, revenue and order count for orders with items."""
        return _aggregate_by_month(
            self._valued_orders,
            money_mean("revenue").alias("avg_order_value"),
            money_sum("revenue"),
            F.count("*").alias("orders_in_month"),
        )

    def top3_products_per_country(self) -> DataFrame:
        """Return the products in the top 3 revenue ranks per country."""
        invoice_countries = (
            self.mart["orders"]
            .join(self.mart["customers"], "customer_id")
            .select("invoice_no", "country")
        )
        items = self.mart["order_items"].join(invoice_countries, "invoice_no")
        totals = compute_product_totals(items, self.mart["products"], "country")
        revenues = totals.select(
            "country", "stock_code", "description", F.col("revenue").cast(MONEY_TYPE)
        )
        return get_top_ranked_by_country(revenues).orderBy(
            "country", "rnk", "stock_code"
        )

    def customers_most_orders(self, top_n: int = 20) -> DataFrame:
        """Return the top customers by order count. Invoice numbers are unique, so no distinct count is needed."""
        order_counts = (
            self.mart["orders"]
            .groupBy("customer_id")
            .agg(F.count("*").alias("orders_count"))
        )
        customers = self.mart["customers"].join(order_counts, "customer_id")
        return customers.orderBy(F.desc("orders_count"), "customer_id").limit(top_n)
