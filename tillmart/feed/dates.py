"""Detect deliveries whose dates are not in day-first format, and normalise those dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import parsing
from tillmart.functions.aggregates import sum_or_zero
from tillmart.functions.periods import day_of
from tillmart.functions.rules import first_matching_rule
from tillmart.operators.frames import with_columns_evaluated_once

_ISO_DATE_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse_both_date_formats(lines: DataFrame) -> DataFrame:
    """Count lines per delivery and date string, and parse each string as ``day_first`` and ``month_first``."""
    raw_date = F.col("invoice_date")
    # Lines on an invoice share a date string, so aggregating first avoids most of the parsing.
    return with_columns_evaluated_once(
        lines.groupBy("delivered_on", "invoice_date").count(),
        day_first=parsing.day_first_time(raw_date),
        month_first=parsing.month_first_time(raw_date),
    )


def _count_lines_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("count")))


def profile_date_formats(lines: DataFrame) -> DataFrame:
    """Count the raw dates in each delivery that are day-first, month-first, valid as both, ISO-like or unparseable."""
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    format_rules = {
        "day_first_only": day_first.isNotNull() & month_first.isNull(),
        "month_first_only": day_first.isNull() & month_first.isNotNull(),
        "ambiguous": day_first != month_first,
        "same_either_way": day_first == month_first,
        "iso_like": F.col("invoice_date").rlike(_ISO_DATE_PREFIX),
        "unreadable": F.lit(True),
    }
    by_delivery = (
        _parse_both_date_formats(lines)
        .withColumn("reading", first_matching_rule(format_rules))
        .groupBy("delivered_on")
    )
    counts = (
        _count_lines_where(F.col("reading") == name).alias(name)
        for name in format_rules
    )
    return by_delivery.agg(F.sum("count").alias("line_count"), *counts)


def _delivery_lag_days(timestamp_col: str) -> Column:
    """Return the days from a parsed date to its delivery, or infinity if the date is null or after the delivery."""
    lag_days = F.datediff("delivered_on", day_of(timestamp_col))
    return F.when(lag_days >= 0, lag_days).otherwise(float("inf"))


def detect_mixed_date_formats(lines: DataFrame) -> DataFrame:
    """Flag deliveries where month-first gives the shorter delivery lag on at least 20% of lines whose lags differ."""
    day_first_lag = _delivery_lag_days("day_first")
    month_first_lag = _delivery_lag_days("month_first")
    is_mixed = 4 * _count_lines_where(
        month_first_lag < day_first_lag
    ) >= _count_lines_where(day_first_lag < month_first_lag)
    return (
        _parse_both_date_formats(lines)
        .groupBy("delivered_on")
        .agg(is_mixed.alias("_mixed"))
    )


def with_repaired_dates(lines: DataFrame, max_lag_days: int = 60) -> DataFrame:
    """Return all lines with ISO and month-first dates converted to day-first format, ready for cleaning.

    Invoices are delivered soon after they are issued, so a date is treated as month-first if that gives a shorter
    delivery lag than day-first, but never if it would fall after the delivery. If the day-first lag is within
    ``max_lag_days``, the line may just be late, so it changes only if ``detect_mixed_date_formats`` flags its delivery.

    ``date_written`` is iso or month_first where ``invoice_date`` changed, and ``original_date`` holds the raw string.
    """
    raw_date = F.col("invoice_date")
    parsed = with_columns_evaluated_once(
        # Safe to broadcast: at most one row per calendar day.
        lines.join(
            F.broadcast(detect_mixed_date_formats(lines)), "delivered_on", "left"
        ),
        _iso=F.when(raw_date.contains("-"), parsing.iso_time(raw_date)),
        _day_first=parsing.day_first_time(raw_date),
        _month_first=parsing.month_first_time(raw_date),
    )
    day_first_lag = _delivery_lag_days("_day_first")
    month_first_lag = _delivery_lag_days("_month_first")
    is_month_first = (month_first_lag < day_first_lag) & (
        (day_first_lag > max_lag_days) | F.col("_mixed")
    )
    source_format = first_matching_rule(
        {"iso": F.col("_iso").isNotNull(), "month_first": is_month_first}
    )
    repaired_date = F.coalesce(
        parsing.format_day_first(
            F.coalesce("_iso", F.when(is_month_first, F.col("_month_first")))
        ),
        raw_date,
    )
    updates = {
        "invoice_date": repaired_date,
        "original_date": raw_date,
        "date_written": source_format,
    }
    return parsed.withColumns(updates).select(
        *lines.columns, "original_date", "date_written"
    )
