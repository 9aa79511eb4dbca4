"""Test warehouse loads, restarts and amendments."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, tables
from tillmart.schema import TABLES
from tillmart.sources.dataset import read_mart
from tillmart.warehouse import sample

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2023, month, 1) for month in range(1, 5))

EXISTING_ROWS = {
    "customers": [(1, "Aa")],
    "products": [("A", "mug", Decimal(2))],
    "orders": [("jan", 1, JANUARY), ("feb", 1, FEBRUARY)],
    "order_items": [("jan", "A", 1), ("feb", "A", 2)],
}
NEW_ROWS = {
    "customers": [(2, None), (3, "Cc")],
    "products": [("a", None, Decimal(10)), ("B", "", None)],
    "orders": [("mar", 2, MARCH), ("apr", None, APRIL)],
    "order_items": [("feb", "a", 1), ("mar", "A", None)],
}
DEFERRED_ROWS = {"orders": [("tied", 1, FEBRUARY)], "order_items": [("tied", "A", 4)]}
SKIPPED_ROWS = {
    "customers": [(1, "Bb"), (2, None), (4, "Dd"), (4, "Ee")],
    "products": [("C" + " " * 50, None, None)],
    "orders": [("stray", 4, APRIL)],
    "order_items": [("jan", "A", 9), (None, "A", 1)],
}


class Stopped(Exception):
    """A failure injected by a test."""


def together(*batches: dict) -> dict[str, list]:
    return {
        name: [row for rows_by_table in batches for row in rows_by_table.get(name, ())]
        for name in TABLES
    }


@pytest.fixture
def batch(spark):
    return tables(spark, **together(NEW_ROWS, DEFERRED_ROWS, SKIPPED_ROWS))


def get_history_input_files(df, table_name: str) -> set[str]:
    return {path for path in df.inputFiles() if f"/history/{table_name}/" in path}


def test_sample_contains_ten_percent_of_customers_with_all_related_rows(
    spark, large_shop, tmp_path
):
    mart = read_mart(spark, large_shop)
    sampled_mart = sample.write_sample(mart, f"{tmp_path}/whole")
    row_counts = to_multiset(sample.customer_row_counts(sampled_mart))
    customer_count = mart["customers"].count()
    assert abs(len(row_counts) - customer_count / 10) <= 1.5 * customer_count**0.5
    assert row_counts <= to_multiset(sample.customer_row_counts(mart))
    sold_products_df = mart["products"].join(
        sampled_mart["order_items"], "stock_code", "left_semi"
    )
    assert to_multiset(sampled_mart["products"]) == to_multiset(sold_products_df)
    sampled_subset = sample.write_sample(
        mart | {"customers": mart["customers"].filter("country > 'M'")},
        f"{tmp_path}/part",
    )
    assert to_multiset(sampled_subset["customers"]) == to_multiset(
        sampled_mart["customers"].filter("country > 'M'")
    )
