"""Forecast each product's unit sales over the next four weeks.

Product-level sales are noisy while the shop total is stable, so the forecast is top-down: the product's
typical share of units times the shop's latest four-week total, which captures seasonality and growth.
The share blends the recency-weighted median and mean over all past periods. The median is robust to
bulk orders, and the mean keeps slow sellers above zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.analytics.sales import filter_dated_orders
from tillmart.functions.periods import day_of
from tillmart.operators.frames import with_columns_evaluated_once
from tillmart.schema import Tables
from tillmart.sources.storage import materialize

PERIOD_DAYS = 28


def _aggregate_units_by_period(mart: Tables, cutoff: date) -> DataFrame:
    """Sum units by product and period. Period 0 starts at ``cutoff``, 1 ends there, and higher ones are older."""
    period = F.ceil(F.datediff(F.lit(cutoff), day_of("invoice_date")) / PERIOD_DAYS)
    orders = (
        filter_dated_orders(mart["orders"])
        .withColumn("period", period)
        .filter("period >= 0")
    )
    sales = mart["order_items"].filter("quantity > 0").join(orders, "invoice_no")
    return sales.groupBy("stock_code", "period").agg(F.sum("quantity").alias("units"))


def forecast_demand(
    mart: Tables, cutoff: date, half_life_days: float = 168
) -> DataFrame:
    """Forecast the 28 days from ``cutoff`` for each product sold before it, using all earlier sales and none later.

    Period weights halve every ``half_life_days``. The output includes ``previous_units`` (the naive forecast)
    and ``actual_units`` for comparison.
    """
    units = materialize(_aggregate_units_by_period(mart, cutoff), "period-units")
    # One entry per four-week period with any sales, most recent first.
    period_totals = (
        units.filter("period > 0").groupBy("period").agg(F.sum("units").alias("total"))
    )
    shop_totals = period_totals.agg(
        F.sort_array(F.collect_list(F.struct("period", "total")))
    ).scalar()
    products = (
        units.groupBy("stock_code")
        .agg(
            F.expr("map_from_entries(collect_list((period, units))) AS sold"),
            F.max("period").alias("first_period"),
        )
        .filter("first_period > 0")
    )
    # Exclude periods before a product's first sale, which carry no information about its share.
    history_sql = f"""sort_array(transform(filter(shop, each -> each.period <= first_period), each -> struct(
        coalesce(try_element_at(sold, each.period), 0) / each.total * shop[0].total AS units,
        pow(0.5, (each.period - shop[0].period) * {PERIOD_DAYS / half_life_days}D) AS weight)))"""
    products = with_columns_evaluated_once(
        with_columns_evaluated_once(products, shop=shop_totals),
        past=F.expr(history_sql),
    )
    total_weight = "aggregate(past.weight, 0D, (total, weight) -> total + weight)"
    weighted_mean = f"aggregate(past, 0D, (total, each) -> total + each.weight * each.units) / {total_weight}"
    weighted_median = f"""aggregate(past, struct({total_weight} / 2 AS ahead, 0D AS units), (walk, each) ->
        IF(walk.ahead > 0, struct(walk.ahead - each.weight AS ahead, each.units AS units), walk)).units"""
    return products.selectExpr(
        "stock_code",
        "coalesce(try_element_at(sold, 1L), 0) AS previous_units",
        "coalesce(try_element_at(sold, 0L), 0) AS actual_units",
        f"({weighted_median} + {weighted_mean}) / 2 AS forecast_units",
    )
