"""Audits that detect records that modelling and loading would silently merge or drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.text import normalise_code
from tillmart.operators.frames import union_all
from tillmart.schema import Tables


def find_invoice_conflicts(sales: DataFrame) -> DataFrame:
    """Find invoices in the cleaned feed with multiple customers, multiple timestamps or duplicate lines."""
    # Descriptions can be long, so group by a hash of the remaining columns.
    line_hash = F.unhex(
        F.md5(F.to_json(F.struct("stock_code", "description", "unit_price", "country")))
    )
    line_counts = sales.groupBy(
        "invoice_no", "customer_id", "invoice_date", "quantity", line_hash
    ).count()
    duplicate_count = F.col("count") - 1
    headers = line_counts.groupBy("invoice_no", "customer_id", "invoice_date").agg(
        F.sum("count").alias("line_count"),
        F.sum(duplicate_count).alias("repeated_lines"),
        F.sum(duplicate_count * F.col("quantity")).alias("repeated_quantity"),
    )
    invoices = headers.groupBy("invoice_no").agg(
        F.sum("line_count").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("invoice_date").alias("time_count"),
        F.sum("repeated_lines").alias("repeated_lines"),
        F.sum("repeated_quantity").alias("repeated_quantity"),
    )
    return invoices.filter("customer_count > 1 OR time_count > 1 OR repeated_lines > 0")


def find_stock_code_collisions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find stock codes across the raw feed and catalogue that differ only in ASCII case or trailing spaces."""
    code_occurrences = union_all(
        [
            lines.select("stock_code", F.lit(False).alias("in_mart")),
            products.select("stock_code", F.lit(True).alias("in_mart")),
        ]
    )
    codes = (
        code_occurrences.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.count_if(~F.col("in_mart")).alias("feed_lines"),
            F.bool_or("in_mart").alias("in_mart"),
        )
        .withColumn("folded_code", normalise_code(F.col("stock_code")))
    )
    # Each window partition has one row per code variant, regardless of how many lines use it.
    variant_count = (
        F.count("*").over(Window.partitionBy("folded_code")).alias("spellings")
    )
    return codes.select(
        "stock_code", "folded_code", variant_count, "feed_lines", "in_mart"
    ).filter("spellings > 1")


def reconcile(sales: DataFrame, mart: Tables) -> DataFrame:
    """Reconcile each invoice in the cleaned feed against the mart, reporting load status and mismatches.

    Feed lines and mart items are unioned and aggregated by invoice and product, so the feed is scanned
    once and a very large invoice does not skew a single partition.
    """
    header = F.struct("invoice_date", "line_id", "customer_id").alias("header")
    combined_items = union_all(
        [
            sales.select(
                "invoice_no", "stock_code", F.col("quantity").alias("sold"), header
            ),
            mart["order_items"].select(
                "invoice_no",
                "stock_code",
                F.col("quantity").alias("loaded"),
                F.lit(True).alias("in_mart"),
            ),
        ]
    )
    items = combined_items.groupBy("invoice_no", "stock_code").agg(
        F.sum("sold").alias("sold"),
        F.max("loaded").alias("loaded"),
        (F.count("in_mart") > 0).alias("in_mart"),
        F.min("header").alias("header"),
    )
    in_feed = F.expr("sold IS NOT NULL AND stock_code IS NOT NULL")
    in_mart = F.col("in_mart")
    invoices = items.groupBy("invoice_no").agg(
        F.min("header").alias("header"),
        F.count_if(in_feed & ~in_mart).alias("only_in_feed"),
        F.count_if(in_mart & ~in_feed).alias("only_in_mart"),
        F.count_if(in_feed & in_mart & F.expr("NOT (sold <=> loaded)")).alias(
            "quantity_differs"
        ),
    )
    comparison = (
        invoices.filter("header IS NOT NULL")
        .join(mart["orders"].withColumn("has_order", F.lit(True)), "invoice_no", "left")
        .withColumn(
            "header_differs",
            F.col("has_order").isNotNull()
            & ~F.expr(
                "header.customer_id <=> customer_id AND header.invoice_date <=> invoice_date"
            ),
        )
    )
    status = (
        F.when(F.col("has_order").isNull(), "not_loaded")
        .when(
            F.expr(
                "header_differs OR only_in_feed + only_in_mart + quantity_differs > 0"
            ),
            "different",
        )
        .otherwise("equal")
    )
    return comparison.select(
        "invoice_no",
        status.alias("status"),
        "header_differs",
        "only_in_feed",
        "only_in_mart",
        "quantity_differs",
    )
