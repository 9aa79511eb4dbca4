"""Prices as they were paid. The mart keeps only each product's latest one."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.aggregates import MONEY_TYPE
from tillmart.functions.periods import month_start
from tillmart.operators.joins import skew_join
from tillmart.operators.ordered import lower_quantiles
from tillmart.sources.storage import materialize


def _aggregate_price_points(sales: DataFrame, *also_by: Column) -> DataFrame:
    """Lines, units and last line of each product at each price, computed once."""
    points = (
        sales.filter("stock_code IS NOT NULL")
        .groupBy("stock_code", "unit_price", *also_by)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.max(F.struct("invoice_date", "line_id")).alias("last_line"),
        )
    )
    return materialize(points, "price-points")


def _get_latest_prices(points: DataFrame) -> DataFrame:
    return points.groupBy("stock_code").agg(
        F.max_by("unit_price", "last_line").alias("latest_price"),
        F.max("last_line")["line_id"].alias("latest_line_id"),
    )


def compute_repricing_gap(sales: DataFrame) -> DataFrame:
    """Per month, revenue at the prices paid against revenue at each product's latest price."""
    points = _aggregate_price_points(sales, month_start("invoice_date"))
    paid = F.sum(F.col("units") * F.col("unit_price"))
    repriced = F.sum(F.col("units") * F.col("latest_price"))
    return (
        skew_join(points, _get_latest_prices(points), "stock_code")
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.expr("IF(unit_price = latest_price, 0, lines)")).alias(
                "repriced_lines"
            ),
            paid.cast(MONEY_TYPE).alias("line_revenue"),
            repriced.cast(MONEY_TYPE).alias("repriced_revenue"),
            (repriced - paid).cast(MONEY_TYPE).alias("gap"),
        )
    )


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Lines priced more than ``factor`` times above or below their product's exact lower median."""
    points = _aggregate_price_points(sales)
    medians = lower_quantiles(
        points, ["stock_code"], "unit_price", "lines", {"median_price": Fraction(1, 2)}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    outlying_points = (
        skew_join(
            points, medians.join(_get_latest_prices(points), "stock_code"), "stock_code"
        )
        .filter((price > median * factor) | (price * factor < median))
        .select("stock_code", "unit_price", "median_price", "latest_line_id")
    )
    # Outlying prices are rare. Once stored they have a known size, so the lines need no shuffle.
    outliers = sales.join(
        materialize(outlying_points, "outlying-prices"), ["stock_code", "unit_price"]
    )
    sets_latest_price = (F.col("line_id") == F.col("latest_line_id")).alias(
        "sets_latest_price"
    )
    return outliers.select(
        "line_id", "stock_code", "unit_price", "median_price", sets_latest_price
    )
