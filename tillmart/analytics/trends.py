"""Revenue trends: subtotals, growth, the revenue bridge and order value quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.analytics.sales import (
    filter_attributable_orders,
    compute_customer_totals,
    filter_dated_orders,
    latest_order_day,
    get_orders_with_revenue,
)
from tillmart.functions.aggregates import MONEY_TYPE, money_sum, sum_or_zero
from tillmart.functions.periods import month_index, month_start
from tillmart.functions.rules import first_matching_rule
from tillmart.schema import Tables

# Grain labels for the cube over country and month, indexed by grouping ID.
_GRAINS = ["country_month", "country", "month", "total"]

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _compute_monthly_customer_totals(mart: Tables) -> DataFrame:
    return compute_customer_totals(
        filter_dated_orders(get_orders_with_revenue(mart)),
        mart["customers"],
        month_start("invoice_date"),
    )


def compute_revenue_subtotals(mart: Tables) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by country and month, with subtotals and a grand total."""
    cube = _compute_monthly_customer_totals(mart).cube("country", "month_start")
    totals = cube.agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        money_sum("revenue"),
        F.sum("orders_count").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
    )
    return totals.select(
        "grain", "country", "month_start", "revenue", "orders_count", "customers_count"
    )


def compute_revenue_growth(mart: Tables) -> DataFrame:
    """Compute monthly revenue per country with MoM and YoY changes and a year-to-date total."""
    by_country_month = _compute_monthly_customer_totals(mart).groupBy(
        "country", "month_start"
    )
    # Each country has one row per month. Range frames use calendar months, so a missing month yields null.
    month_window = Window.partitionBy("country").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("country", F.year("month_start")).orderBy(
        "month_start"
    )

    def revenue_change(lag_months: int) -> Column:
        return (
            F.col("revenue")
            - F.max("revenue").over(month_window.rangeBetween(-lag_months, -lag_months))
        ).cast(MONEY_TYPE)

    return by_country_month.agg(
        sum_or_zero("revenue").cast(MONEY_TYPE).alias("revenue")
    ).withColumns(
        {
            "month_change": revenue_change(1),
            "year_change": revenue_change(12),
            "year_to_date": F.sum("revenue").over(ytd_window).cast(MONEY_TYPE),
        }
    )


def _get_adjacent_active_months(mart: Tables) -> DataFrame:
    """Return monthly revenue per customer, with the previous (``before``) and next (``after``) active months."""
    by_customer_month = filter_attributable_orders(
        get_orders_with_revenue(mart)
    ).groupBy("customer_id", month_start("invoice_date"))
    # Each window partition has at most one row per month, regardless of the customer's order count.
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    return by_customer_month.agg(
        sum_or_zero("revenue").cast(MONEY_TYPE).alias("revenue")
    ).withColumns(
        {
            "before": F.lag("month_start").over(customer_window),
            "revenue_before": F.lag("revenue").over(customer_window),
            "after": F.lead("month_start").over(customer_window),
        }
    )


def _compute_customer_movements(mart: Tables) -> DataFrame:
    """Return one revenue movement per customer and month in which they are active or newly lapsed."""
    month = F.col("month_start")
    revenue = F.col("revenue")
    zero = F.lit(0).cast(MONEY_TYPE)
    next_month = F.add_months(month, 1)
    is_retained = F.add_months("before", 1) == month
    movement_type = first_matching_rule(
        {
            "new": F.col("before").isNull(),
            "returning": ~is_retained,
            "grown": revenue >= F.col("revenue_before"),
        }
    )
    active_row = F.struct(
        month,
        movement_type.otherwise("shrunk").alias("movement"),
        F.when(is_retained, F.col("revenue_before"))
        .otherwise(zero)
        .alias("previous_revenue"),
        revenue,
    )
    lapsed_row = F.struct(
        next_month.alias("month_start"),
        F.when(~F.col("after").eqNullSafe(next_month), "lapsed").alias("movement"),
        revenue.alias("previous_revenue"),
        zero.alias("revenue"),
    )
    return (
        _get_adjacent_active_months(mart)
        .select(F.inline(F.array(active_row, lapsed_row)))
        .filter("movement IS NOT NULL")
    )


def revenue_bridge(mart: Tables) -> DataFrame:
    """Break down the month-over-month change in customer revenue by movement type.

    ``previous_revenue`` plus ``new`` (a customer's first month), ``returning`` (reactivated after a gap),
    ``grown`` and ``shrunk`` (active in both months) and ``lapsed`` (active only in the previous month)
    equals ``revenue``. The result ends at the latest month with an order.
    """
    revenue_change = F.col("revenue") - F.col("previous_revenue")
    movement_totals = (
        sum_or_zero(F.when(F.col("movement") == movement, revenue_change))
        .cast(MONEY_TYPE)
        .alias(movement)
        for movement in ("new", "returning", "grown", "shrunk", "lapsed")
    )
    bridge = (
        _compute_customer_movements(mart)
        .groupBy("month_start")
        .agg(money_sum("previous_revenue"), *movement_totals, money_sum("revenue"))
    )
    return bridge.filter(F.col("month_start") <= latest_order_day(mart["orders"]))


def estimate_order_value_quantiles(mart: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month, using mergeable sketches."""
    orders = filter_dated_orders(get_orders_with_revenue(mart)).filter(
        "revenue IS NOT NULL"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("revenue").cast(MONEY_TYPE), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(month_start("invoice_date")).agg(
        F.count("*").alias("orders_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
