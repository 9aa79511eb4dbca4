"""Tests for loading into a SQL database, using an embedded database as the target."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df, tables
from tillmart.schema import FEED_SCHEMA
from tillmart.streaming.mart_load import MartLoad
from tillmart.warehouse import queries
from tillmart.warehouse.database import Database

ROWS = {
    "customers": [(1, None), (2**40, "😀" * 100)],
    "products": [
        ("A", "it's", Decimal("2.50")),
        ("a", None, None),
        ("B'", "", Decimal(-1)),
    ],
    "orders": [
        ("1", 1, datetime(2023, 1, 1, 9)),
        ("2", None, datetime(2023, 3, 12, 2, 30)),
    ],
    "order_items": [
        ("1", "A", 1),
        ("1", "B'", None),
        ("1", "a", 3),
        ("2", "A", 4),
        ("2", "a", 5),
    ],
}


def test_timestamps_are_preserved_regardless_of_jvm_time_zone(spark, tmp_path):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("Pacific/Auckland"))
    orders = [("1", None, datetime(2023, 4, 1, 13, 30, 0, 5)), ("2", None, None)]
    try:
        with Database.embedded(spark, str(tmp_path)) as target:
            target.execute(
                """ALTER TABLE "orders" ADD CHECK ("invoice_date" = '2023-04-01 13:30:00.000005')"""
            )
            target.append("orders", tables(spark, orders=orders)["orders"])
            assert to_multiset(target.read("orders")) == to_multiset(orders)
    finally:
        time_zone_class.setDefault(original_time_zone)


def test_streaming_load_handles_key_collisions_between_new_stock_codes(spark, tmp_path):
    lines = [
        (
            line_id,
            date(2023, 1, 2),
            "1",
            code,
            code,
            1,
            "1/1/2023 9:00",
            str(line_id + 1),
            7,
            None,
        )
        for line_id, code in enumerate(["A ", "A"])
    ]
    with Database.embedded(spark, f"{tmp_path}/records") as target:
        MartLoad(target, f"{tmp_path}/stream").write_batch(
            create_df(spark, FEED_SCHEMA, lines), 0
        )
        assert to_multiset(target.read("order_items")) == to_multiset([("1", "A", 1)])
