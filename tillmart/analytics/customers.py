"""Customer analytics: RFM scores, cohort retention and reorder intervals."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.analytics.sales import (
    filter_attributable_orders,
    latest_order_day,
    get_orders_with_revenue,
)
from tillmart.functions.aggregates import MONEY_TYPE, sum_or_zero
from tillmart.functions.periods import day_of, month_index, month_start
from tillmart.operators.ordered import lower_quantiles
from tillmart.schema import Tables
from tillmart.sources.storage import materialize

# Metric expression for each score, signed so that higher is better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "orders_count",
    "m_score": "revenue",
}
_SCORE_LEVELS = 5


def customer_activity(mart: Tables) -> DataFrame:
    """Return each customer's recency (days from their last order to the mart's latest), order count and revenue."""
    totals_df = (
        filter_attributable_orders(get_orders_with_revenue(mart, "left"))
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_order"),
            F.count("*").alias("orders_count"),
            sum_or_zero("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )
    recency = F.datediff(latest_order_day(mart["orders"]), day_of("last_order"))
    return totals_df.select(
        "customer_id", recency.alias("recency_days"), "orders_count", "revenue"
    )


def compute_rfm_scores(mart: Tables) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5 by the fraction of customers with a strictly worse value.

    Each score is 1 plus the number of exact quintile boundaries the value exceeds, so twelve
    boundaries replace three global rankings of all customers.
    """
    activity_df = materialize(customer_activity(mart), "customer-activity")
    metrics = {
        score: F.expr(metric).cast("decimal(22,2)")
        for score, metric in _RFM_METRICS.items()
    }
    unpivoted_df = activity_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    probabilities = {
        f"border_{level}": Fraction(level, _SCORE_LEVELS)
        for level in range(1, _SCORE_LEVELS)
    }
    quintiles_df = lower_quantiles(
        unpivoted_df.groupBy("score", "value").count(),
        ["score"],
        "value",
        "count",
        probabilities,
    )
    boundaries = {row.score: row[1:] for row in quintiles_df.collect()}
    return activity_df.withColumns(
        {
            score: sum(
                (
                    (metric > boundary).cast("int")
                    for boundary in boundaries.get(score, ())
                ),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_cohort_retention(orders_df: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first order."""
    # After the distinct, a customer has at most one row per calendar month.
    customer_months_df = (
        filter_attributable_orders(orders_df)
        .select("customer_id", month_start("invoice_date"))
        .distinct()
    )
    activity_df = (
        customer_months_df.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month_start") - month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohorts_df = activity_df.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts_df.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def compute_reorder_gaps(orders_df: DataFrame) -> DataFrame:
    """Compute each repeat customer's median and maximum gap between order days, flagging those inactive beyond their maximum."""
    # After the distinct, a customer has at most one row per calendar day.
    customer_days_df = (
        filter_attributable_orders(orders_df)
        .select("customer_id", day_of("invoice_date").alias("day"))
        .distinct()
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    gap_stats_df = (
        customer_days_df.withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.max("day").alias("last_order_day"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)")
            .cast("int")
            .alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter("order_days > 1")
    )
    return gap_stats_df.withColumn(
        "overdue",
        F.datediff(latest_order_day(orders_df), "last_order_day")
        > F.col("max_gap_days"),
    )
