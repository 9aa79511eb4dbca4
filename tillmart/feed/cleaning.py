"""Validation rules and type conversions that turn raw invoice lines into sales.

Cleaning is a narrow transformation (no shuffle) and also supports streaming DataFrames. Columns other
than the eight invoice line columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import parsing
from tillmart.functions.rules import first_matching_rule
from tillmart.functions.text import strip_white_space
from tillmart.operators.frames import with_columns_evaluated_once
from tillmart.sources.storage import write_table

TimestampParser = Callable[[Column], Column]

# Rejection reasons and their predicates, in evaluation order. _time and _price are the
# parsed invoice_date and unit_price.
REJECTION_RULES = {
    "no_customer": "customer_id IS NULL",
    "bad_date": "_time IS NULL",
    "no_invoice": "invoice_no IS NULL",
    "cancelled": "startswith(invoice_no, 'C')",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "bad_price": "_price IS NULL OR _price <= 0",
}


def _passes(*rule_names: str) -> Column:
    return F.expr(" AND ".join(f"NOT ({REJECTION_RULES[name]})" for name in rule_names))


def _is_sale() -> Column:
    return _passes(*REJECTION_RULES)


def _is_cancellation() -> Column:
    is_reversal = F.expr(REJECTION_RULES["cancelled"]) & (F.col("quantity") < 0)
    return is_reversal & _passes("no_customer", "bad_date", "bad_price")


def _with_parsed_columns(
    lines: DataFrame, timestamp_parser: TimestampParser
) -> DataFrame:
    return with_columns_evaluated_once(
        lines,
        _time=timestamp_parser(F.col("invoice_date")),
        _price=parsing.price(F.col("unit_price")),
    )


def _first_failed_rule() -> Column:
    return first_matching_rule(
        {name: F.expr(predicate) for name, predicate in REJECTION_RULES.items()}
    )


def _apply_parsed_types(parsed_lines: DataFrame) -> DataFrame:
    columns = {
        "description": strip_white_space(F.col("description")),
        "invoice_date": F.col("_time"),
        "unit_price": F.col("_price"),
    }
    return parsed_lines.withColumns(columns).drop("_time", "_price")


def cast_integer_columns(records: DataFrame) -> DataFrame:
    """Cast ``quantity`` and ``customer_id`` in CSV records to integers, e.g. ``200415.0`` to 200415."""
    parsed_records = with_columns_evaluated_once(
        records,
        _quantity=parsing.whole_number(F.col("quantity"), "int"),
        _customer=parsing.whole_number(F.col("customer_id"), "bigint"),
    )
    typed_records = parsed_records.withColumns(
        {"quantity": F.col("_quantity"), "customer_id": F.col("_customer")}
    )
    return typed_records.drop("_quantity", "_customer")


def clean(
    lines: DataFrame, timestamp_parser: TimestampParser = parsing.day_first_time
) -> DataFrame:
    """Return valid sales lines with parsed timestamps, rounded prices and trimmed descriptions."""
    return _apply_parsed_types(
        _with_parsed_columns(lines, timestamp_parser).filter(_is_sale())
    )


def cancellations(
    lines: DataFrame, timestamp_parser: TimestampParser = parsing.day_first_time
) -> DataFrame:
    """Return valid cancellation lines with the same schema as sales. Their quantities are negative."""
    return _apply_parsed_types(
        _with_parsed_columns(lines, timestamp_parser).filter(_is_cancellation())
    )


def get_sales_and_cancellations(
    lines: DataFrame, timestamp_parser: TimestampParser = parsing.day_first_time
) -> DataFrame:
    """Return valid sales (positive quantity) and cancellations (negative quantity) in a single pass."""
    return _apply_parsed_types(
        _with_parsed_columns(lines, timestamp_parser).filter(
            _is_sale() | _is_cancellation()
        )
    )


def with_rejection_reason(
    lines: DataFrame, timestamp_parser: TimestampParser = parsing.day_first_time
) -> DataFrame:
    """Add a ``reason`` column to the raw lines: the first failed rule, or null for a valid sale."""
    return (
        _with_parsed_columns(lines, timestamp_parser)
        .withColumn("reason", _first_failed_rule())
        .drop("_time", "_price")
    )


def parse_and_validate_lines(
    lines: DataFrame, timestamp_parser: TimestampParser = parsing.day_first_time
) -> DataFrame:
    """Parse all lines and add a ``rejection`` column: the first failed rule, or null for a valid sale."""
    return _apply_parsed_types(
        _with_parsed_columns(lines, timestamp_parser).withColumn(
            "rejection", _first_failed_rule()
        )
    )


def quarantine_rejected(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected lines to ``rejected_lines`` and their counts per reason to ``rejection_counts``."""
    rejected_lines = write_table(
        with_rejection_reason(lines).filter("reason IS NOT NULL"),
        f"{output_dir}/rejected_lines",
    )
    write_table(
        rejected_lines.groupBy("reason").agg(F.count("*").alias("line_count")),
        f"{output_dir}/rejection_counts",
    )
    return rejected_lines
