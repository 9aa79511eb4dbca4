"""Named report and analytics queries over the mart tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.analytics import baskets, customers, products, sales, trends
from tillmart.analytics.reports import Reports
from tillmart.sources.dataset import read_mart, read_mart_table
from tillmart.sources.storage import make_scratch_folder, write_table


def row_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the row count of each mart table.

    Useful as a quick check that data was loaded.
    """
    return Reports(read_mart(spark, dataset)).row_counts()


def top_products_qty(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 10 products by units sold.

    Negative quantities reduce the total. Ties are broken by ascending stock code.
    """
    return Reports(
        read_mart(spark, dataset, "products", "order_items")
    ).top_products_qty()


def revenue_by_country(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 countries by revenue, at catalogue prices.

    Groups by customer country, with null as its own group. Orders without a matching customer are excluded.
    """
    return Reports(read_mart(spark, dataset)).revenue_by_country()


def top_customers_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 10 customers by revenue, at catalogue prices.

    Includes undated orders. Ties are broken by ascending customer ID.
    """
    return Reports(read_mart(spark, dataset)).top_customers_revenue()


def monthly_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue per calendar month, at catalogue prices.

    Includes orders without a customer and excludes undated orders.
    """
    return Reports(
        read_mart(spark, dataset, *sales.ORDER_VALUE_TABLES)
    ).monthly_revenue()


def monthly_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the order count per calendar month.

    Includes orders without items, so the count can exceed the one in ``monthly_aov``.
    """
    return Reports(read_mart(spark, dataset, "orders")).monthly_orders()


def monthly_aov(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly average order value, revenue and order count for orders with items.

    The average is rounded exactly to the nearest cent, half away from zero.
    """
    return Reports(read_mart(spark, dataset, *sales.ORDER_VALUE_TABLES)).monthly_aov()


def top3_products_per_country(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the products in the top 3 revenue ranks per country.

    Tied products share a dense rank, so a country can have more than three rows.
    """
    return Reports(read_mart(spark, dataset)).top3_products_per_country()


def customers_most_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 20 customers by order count.

    Includes orders without items or without a date. Ties are broken by ascending customer ID.
    """
    return Reports(
        read_mart(spark, dataset, "customers", "orders")
    ).customers_most_orders()


def sales_fact_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return a denormalised sales fact table, partitioned by month.

    Has one row per item with a matching order, customer and product, so downstream reports need no joins.
    """
    return sales.publish_sales_facts(
        read_mart(spark, dataset), make_scratch_folder(spark, "facts")
    )


def revenue_subtotals(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue, order and customer counts by country and month, with subtotals and a grand total.

    ``grain`` distinguishes a subtotal's null country from an unknown customer country. Distinct customers are
    counted separately at each grain.
    """
    return trends.compute_revenue_subtotals(read_mart(spark, dataset))


def revenue_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly revenue per country with MoM and YoY changes and a year-to-date total.

    A change is null if the comparison month had no sales.
    """
    return trends.compute_revenue_growth(read_mart(spark, dataset))


def revenue_bridge(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, growing, shrinking and lapsed customers.

    Shows whether growth comes from customer acquisition or retention. Orders without a customer are
    excluded.
    """
    return trends.revenue_bridge(read_mart(spark, dataset, *sales.ORDER_VALUE_TABLES))


def approx_order_value_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month.

    Bulk orders skew the mean, so quantiles better describe a typical order. Values are not interpolated.
    """
    return trends.estimate_order_value_quantiles(
        read_mart(spark, dataset, *sales.ORDER_VALUE_TABLES)
    )


def customer_rfm(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's quintile, with 5 the best. Equal values get equal scores.
    """
    return customers.compute_rfm_scores(
        read_mart(spark, dataset, *sales.ORDER_VALUE_TABLES)
    )


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first-order month.

    Has one row per cohort and ``months_since`` with an order; ``retention`` is the active share of the cohort.
    """
    return customers.compute_cohort_retention(read_mart_table(spark, dataset, "orders"))


def reorder_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each repeat customer's typical gap between orders and whether the next order is overdue.

    Overdue means the time since the last order, as of the mart's latest date, exceeds every previous gap.
    """
    return customers.compute_reorder_gaps(read_mart_table(spark, dataset, "orders"))


def product_abc(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share.

    Class A covers the first 80% of revenue, B the next 15% and C the rest. Products without positive revenue
    are excluded.
    """
    return products.assign_abc_classes(
        read_mart(spark, dataset, "products", "order_items")
    )


def product_rolling_demand(spark: SparkSession, dataset: str) -> DataFrame:
    """Return units sold per product and day, with rolling 7-day and 28-day totals.

    Intended for restocking. Days without sales produce no row but still count towards the window length.
    """
    return products.compute_rolling_demand(
        read_mart(spark, dataset, "orders", "order_items")
    )


def approx_active_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Write an HLL sketch per product and month, then estimate distinct buyers per month, per year and overall.

    Distinct counts are not additive, but sketches can be merged, so longer periods need no second scan of
    the sales data.
    """
    sketches = products.build_buyer_sketches(
        read_mart(spark, dataset, "orders", "order_items")
    )
    return products.estimate_buyers_per_period(
        write_table(sketches, f"{make_scratch_folder(spark, 'sketches')}/buyers")
    )


def basket_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return co-purchased product pairs, with confidence in both directions and lift.

    Has one row per pair sharing at least five invoices. Lift above 1 means more co-purchases than expected by chance.
    """
    return baskets.find_basket_pairs(read_mart_table(spark, dataset, "order_items"))


def frequent_baskets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles.

    Minimum support is 20 baskets or 0.5% of all baskets, whichever is greater.
    """
    return baskets.find_frequent_itemsets(
        read_mart_table(spark, dataset, "order_items")
    )


def product_families(spark: SparkSession, dataset: str) -> DataFrame:
    """Group products into families: connected components over strong co-purchase edges.

    A family is identified by its smallest stock code. A product with no strong edges forms its own family.
    """
    return baskets.product_families(read_mart_table(spark, dataset, "order_items"))


def product_centrality(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    High scores identify hub products. Scores have a mean of 1.
    """
    return baskets.product_centrality(read_mart_table(spark, dataset, "order_items"))
