"""Price elasticity of demand, estimated from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_price_elasticity(sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(unit_price) for each product where both vary.

    The fit uses moments that are partially aggregated before the shuffle, so no task holds all of a product's lines.
    """
    log_quantity = F.ln("quantity")
    log_price = F.ln("unit_price")
    fits = (
        sales.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.expr(
                "min(unit_price) < max(unit_price) AND min(quantity) < max(quantity)"
            ).alias("varies"),
        )
    )
    return fits.filter(F.col("varies") & (F.col("line_count") >= min_lines)).drop(
        "varies"
    )
