"""Shared joins for reports. Revenue is always quantity times the product's catalogue price.

Items are pre-aggregated by invoice before joining to orders, and orders by customer before joining to
customers. This makes the joins one-to-one and avoids skew from large invoices or customers.
There are no broadcast hints: every table grows over time, so Spark chooses the join strategy by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.periods import month_start
from tillmart.schema import Tables
from tillmart.sources.storage import write_table

# Tables required to compute order value.
ORDER_VALUE_TABLES = ("products", "orders", "order_items")

FACT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "country",
    "invoice_date",
    "month_start",
    "description",
    "quantity",
    "unit_price",
    "revenue",
)


def get_priced_items(mart: Tables) -> DataFrame:
    """Inner join order items to products, adding description, unit price and ``revenue``."""
    items = mart["order_items"].join(mart["products"], "stock_code")
    return items.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def get_orders_with_revenue(mart: Tables, how: str = "inner") -> DataFrame:
    """Return orders with their ``revenue``. Pass ``how="left"`` to keep orders without priced items."""
    invoice_revenue = (
        get_priced_items(mart)
        .groupBy("invoice_no")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return mart["orders"].join(invoice_revenue, "invoice_no", how)


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("invoice_date IS NOT NULL")


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null customer ID and invoice date."""
    return orders.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL")


def latest_order_day(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return orders.agg(F.max("invoice_date").cast("date")).scalar()


def compute_customer_totals(
    orders: DataFrame, customers: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Sum the ``revenue`` column and count ``orders`` per known customer, adding the customer's country."""
    totals = orders.groupBy("customer_id", *extra_group_cols).agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("orders_count")
    )
    return totals.join(customers, "customer_id")


def compute_product_totals(
    items: DataFrame, products: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute units (``total_qty``) and revenue per known product, summing units before applying the price."""
    units = items.groupBy("stock_code", *extra_group_cols).agg(
        F.sum("quantity").alias("total_qty")
    )
    return units.join(products, "stock_code").withColumn(
        "revenue", F.col("total_qty") * F.col("unit_price")
    )


def build_sales_facts(mart: Tables) -> DataFrame:
    """Build one denormalised row per item with a matching product, order and customer."""
    orders = (
        mart["orders"]
        .join(mart["customers"], "customer_id")
        .select("*", month_start("invoice_date"))
    )
    # Join products last to avoid shuffling their descriptions unnecessarily.
    return get_priced_items(
        {**mart, "order_items": mart["order_items"].join(orders, "invoice_no")}
    ).select(*FACT_COLUMNS)


def publish_sales_facts(mart: Tables, output_dir: str) -> DataFrame:
    """Write facts to ``output_dir/sales``, partitioned by month. Rebalancing splits large months across files."""
    return write_table(
        build_sales_facts(mart).hint("rebalance", "month_start"),
        f"{output_dir}/sales",
        "month_start",
    )
