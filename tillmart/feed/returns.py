"""Cancellations, which the mart leaves out: the sales they take back and the revenue that remains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.aggregates import MONEY_TYPE, sum_or_zero
from tillmart.functions.periods import month_start
from tillmart.operators.joins import skew_join
from tillmart.operators.ordered import SlicedFrame
from tillmart.sources.storage import materialize

_PURCHASE_KEYS = ["customer_id", "stock_code"]


def _build_timelines(sales: DataFrame, cancellations: DataFrame) -> SlicedFrame:
    """Both kinds of line in time order, per customer and product with a cancellation. In a minute, sales come first."""
    # Stored, the cancellations have a known size. While they are few, the sales need no shuffle to meet them.
    cancellations = materialize(cancellations, "cancellations")
    candidates = skew_join(
        sales,
        cancellations.select(*_PURCHASE_KEYS).distinct(),
        _PURCHASE_KEYS,
        "left_semi",
    )
    events = candidates.unionByName(cancellations).select(
        *_PURCHASE_KEYS,
        "invoice_date",
        (F.col("quantity") < 0).alias("cancels"),
        "line_id",
        "invoice_no",
        "quantity",
    )
    return SlicedFrame.cut(
        events, _PURCHASE_KEYS, ["invoice_date", "cancels", "line_id"]
    )


def match_cancellations(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Link each cancellation line to the latest sale of that product to that customer, not after it.

    An as-of join without pairs: on a common timeline, each cancellation takes the last sale before it.
    """
    sale = F.when(
        ~F.col("cancels"), F.struct("line_id", "invoice_no", "quantity", "invoice_date")
    )
    wait = F.col("invoice_date") - F.col("sale.invoice_date")
    return (
        _build_timelines(sales, cancellations)
        .last_before("sale", sale)
        .filter("cancels")
        .select(
            "line_id",
            (-F.col("quantity").cast("bigint")).alias("cancelled_quantity"),
            F.col("sale.line_id").alias("sale_line_id"),
            F.col("sale.invoice_no").alias("sale_invoice_no"),
            F.col("sale.quantity").alias("sold_quantity"),
            wait.cast("interval minute").cast("bigint").alias("minutes_after"),
        )
    )


def allocate_cancellations(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """The sale lines that are wholly or partly taken back, with their returned and remaining units.

    A cancellation takes back the customer's oldest units of the product that they still hold, and
    what it asks beyond those is void. That needs no walk along the timeline: the void units are the
    deepest that the running balance falls below zero, and the others fill the sales from the first on.
    """
    units = F.col("quantity").cast("bigint")
    running = _build_timelines(sales, cancellations).running_sums(
        balance=units, sold=F.greatest(units, F.lit(0))
    )
    running = materialize(running, "balances")
    returned = running.groupBy(*_PURCHASE_KEYS).agg(
        F.expr("max(sold_total - balance_total) + least(min(balance), 0)").alias(
            "returned_total"
        )
    )
    taken_back = F.least(units, F.col("returned_total") - (F.col("sold") - units))
    return (
        skew_join(running.filter("NOT cancels"), returned, _PURCHASE_KEYS)
        .select(
            "line_id",
            "invoice_no",
            *_PURCHASE_KEYS,
            taken_back.alias("returned"),
            (units - taken_back).alias("kept"),
        )
        .filter("returned > 0")
    )


def net_revenue(movements: DataFrame) -> DataFrame:
    """Sold, cancelled and net amounts per month and product. Cancellations have negative quantities."""
    amount = F.col("quantity") * F.col("unit_price")
    return movements.groupBy(month_start("invoice_date"), "stock_code").agg(
        sum_or_zero(F.when(F.col("quantity") > 0, amount))
        .cast(MONEY_TYPE)
        .alias("gross_revenue"),
        sum_or_zero(F.when(F.col("quantity") < 0, -amount))
        .cast(MONEY_TYPE)
        .alias("cancelled_revenue"),
        F.sum(amount).cast(MONEY_TYPE).alias("net_revenue"),
    )
