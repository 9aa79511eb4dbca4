"""Calendar arithmetic on date and ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day_of(timestamp_col), "month").alias("month_start")


def month_index(timestamp_col: str) -> Column:
    """Return the months since year 0, so that differences and range frames count calendar months."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1
