"""Named queries that run models on a dataset folder. Predictions use a past date so they can be backtested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.analytics.customers import customer_activity
from tillmart.analytics.sales import ORDER_VALUE_TABLES, filter_attributable_orders
from tillmart.feed.cleaning import clean
from tillmart.functions.periods import day_of
from tillmart.learning import (
    anomalies,
    elasticity,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillmart.sources.dataset import read_feed, read_mart


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue.

    Uses k-means on standardised, log-transformed features. Segment labels are unordered.
    """
    return segments.segment_customers(
        customer_activity(read_mart(spark, dataset, *ORDER_VALUE_TABLES))
    )


def product_recommendations(
    spark: SparkSession, dataset: str, as_of: date = date(2022, 9, 1)
) -> DataFrame:
    """Recommend ten products per customer that they had not bought before ``as_of``.

    Trained only on purchases before that date. ``rnk`` ranks the recommendations, best first.
    """
    mart = read_mart(spark, dataset, "orders", "order_items")
    orders = filter_attributable_orders(mart["orders"]).filter(
        day_of("invoice_date") < as_of
    )
    return recommendations.recommend(mart["order_items"].join(orders, "invoice_no"))


def repeat_purchase_model(
    spark: SparkSession, dataset: str, as_of: date = date(2022, 9, 1)
) -> DataFrame:
    """Predict the probability that each customer orders again within 90 days from ``as_of``.

    Trained only on earlier orders. ``ordered_again`` is the observed outcome, for model evaluation.
    """
    return repeat_purchase.predict_repeat_purchase(
        read_mart(spark, dataset, *ORDER_VALUE_TABLES), as_of
    )


def demand_forecast(
    spark: SparkSession, dataset: str, as_of: date = date(2022, 11, 21)
) -> DataFrame:
    """Return each product's forecast and actual units for the four weeks from ``as_of``.

    Trained only on earlier sales. ``previous_units`` is the naive baseline forecast.
    """
    return forecast.forecast_demand(
        read_mart(spark, dataset, "orders", "order_items"), as_of
    )


def price_elasticity(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from its order lines.

    An elasticity of -1 means a 1% higher price is associated with 1% fewer units. Requires 30 lines per product.
    """
    return elasticity.estimate_price_elasticity(clean(read_feed(spark, dataset)))


def unusual_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Find orders that deviate from the customer's baseline in size, value or product mix.

    Flags possible data entry errors and account misuse for review. ``reason`` is the feature that deviates most.
    """
    return anomalies.find_anomalous_orders(
        read_mart(spark, dataset, *ORDER_VALUE_TABLES)
    )
