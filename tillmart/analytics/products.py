"""Product analytics: ABC classification, rolling demand and distinct buyer estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.analytics.sales import (
    filter_attributable_orders,
    filter_dated_orders,
    compute_product_totals,
)
from tillmart.functions.aggregates import MONEY_TYPE
from tillmart.functions.periods import day_of, month_start
from tillmart.functions.rules import first_matching_rule
from tillmart.operators.ordered import SlicedFrame
from tillmart.schema import Tables

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# 2^14 registers: at most 16 KiB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def assign_abc_classes(mart: Tables) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative share, using parallel slices."""
    product_totals = compute_product_totals(
        mart["order_items"], mart["products"]
    ).filter("revenue > 0")
    sliced_revenue = SlicedFrame.cut(
        product_totals.select(
            "stock_code",
            F.col("revenue").cast(MONEY_TYPE),
            (-F.col("revenue")).alias("descending"),
        ),
        keys=[],
        order=["descending", "stock_code"],
    )
    preceding_revenue = F.col("cumulative") - F.col("revenue")
    class_rules = {
        name: preceding_revenue * 100 < F.col("cumulative_total") * pct
        for name, pct in ABC_THRESHOLDS.items()
    }
    return sliced_revenue.running_sums(
        revenue_rank=F.lit(1), cumulative=F.col("revenue")
    ).select(
        "stock_code",
        "revenue",
        "revenue_rank",
        F.col("cumulative").cast("decimal(28,2)").alias("cumulative_revenue"),
        first_matching_rule(class_rules).otherwise("C").alias("abc_class"),
    )


def compute_daily_units(mart: Tables) -> DataFrame:
    """Sum units sold per product and day, excluding non-positive quantities (returns and corrections)."""
    sales = (
        mart["order_items"]
        .filter("quantity > 0")
        .join(filter_dated_orders(mart["orders"]), "invoice_no")
    )
    return sales.groupBy("stock_code", day_of("invoice_date").alias("sale_day")).agg(
        F.sum("quantity").alias("units")
    )


def compute_rolling_demand(
    mart: Tables, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily units and rolling totals over calendar days, with at most one row per product and day."""
    day_window = Window.partitionBy("stock_code").orderBy(F.unix_date("sale_day"))
    return compute_daily_units(mart).withColumns(
        {
            f"units_{days}d": F.sum("units").over(day_window.rangeBetween(1 - days, 0))
            for days in window_days
        }
    )


def build_buyer_sketches(mart: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per product and month."""
    purchases = mart["order_items"].join(
        filter_attributable_orders(mart["orders"]), "invoice_no"
    )
    return purchases.groupBy("stock_code", month_start("invoice_date")).agg(
        F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each product's distinct buyers per month, per year and overall (``all``)."""
    month = F.col("month_start").cast("string")
    periods = F.explode(
        F.array(
            F.substring_index(month, "-", 2),
            F.substring_index(month, "-", 1),
            F.lit("all"),
        )
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("stock_code", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )
