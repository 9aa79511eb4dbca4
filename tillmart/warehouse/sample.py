"""A small, self-contained sample of the mart for development and quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.aggregates import sum_or_zero
from tillmart.schema import ORDERS, Tables
from tillmart.sources.storage import write_table

_HASH_BUCKETS = 1_000_000


def write_sample(
    mart: Tables, folder: str, fraction: float = 0.1, seed: int = 0
) -> Tables:
    """Write a ``fraction`` of the customers with all their orders, order items and referenced products.

    Sampling is based on a hash of the seed and customer ID, so whether a customer is included is
    deterministic across runs and does not change as the mart grows.
    """
    is_sampled = F.pmod(
        F.xxhash64(F.lit(seed), "customer_id"), F.lit(_HASH_BUCKETS)
    ) < round(fraction * _HASH_BUCKETS)
    customers_df = write_table(
        mart["customers"].filter(is_sampled), f"{folder}/customers"
    )
    # Apply the same sampling filter to orders to reduce the join input.
    orders_df = (
        mart["orders"].filter(is_sampled).join(customers_df, "customer_id", "left_semi")
    )
    orders_df = write_table(orders_df.select(*ORDERS.columns), f"{folder}/orders")
    items_df = write_table(
        mart["order_items"].join(orders_df, "invoice_no", "left_semi"),
        f"{folder}/order_items",
    )
    stock_codes_df = items_df.select("stock_code").distinct()
    products_df = write_table(
        mart["products"].join(stock_codes_df, "stock_code", "left_semi"),
        f"{folder}/products",
    )
    return {
        "customers": customers_df,
        "products": products_df,
        "orders": orders_df,
        "order_items": items_df,
    }


def customer_row_counts(mart: Tables) -> DataFrame:
    """Return each customer with their order and item counts."""
    item_counts_df = mart["order_items"].groupBy("invoice_no").count()
    totals_df = (
        mart["orders"]
        .join(item_counts_df, "invoice_no", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders_count"),
            sum_or_zero("count").alias("items_count"),
        )
    )
    return (
        mart["customers"]
        .join(totals_df, "customer_id", "left")
        .fillna(0, ["orders_count", "items_count"])
    )
