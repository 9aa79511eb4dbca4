"""Aggregates and result types shared by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def last_non_null(column: str, order_by: Column) -> Column:
    """Return the non-null value of ``column`` with the greatest ``order_by``, keeping the column name.

    Unlike a ranking window, this is partially aggregated before the shuffle, so it is unaffected by key skew.
    """
    return F.max_by(column, F.when(F.col(column).isNotNull(), order_by)).alias(column)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def money_sum(column: str) -> Column:
    """Return the exact sum of a decimal column as ``MONEY_TYPE``, keeping the column name."""
    return F.sum(column).cast(MONEY_TYPE).alias(column)


def money_mean(column: str) -> Column:
    """Return the mean of a decimal column, rounded once to cents (half away from zero).

    ``avg`` first rounds to six decimal places, which over many rows can push a mean across the half-cent boundary.
    Truncating to three places avoids this double rounding.
    """
    mean_thousandths = f"(sum({column}) * 1000) DIV nullif(count({column}), 0)"
    return F.expr(f"({mean_thousandths}) * 0.001").cast(MONEY_TYPE)
