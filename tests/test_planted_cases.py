"""Test analytics queries against brute-force results, or on synthetic rows with hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests import odd_shop
from tests.support import to_multiset, connect_duckdb
from tillmart.named import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a named query on a dataset containing only the given rows."""
    return lambda query_name, **rows_by_table: QUERIES[query_name](
        spark, odd_shop.write(tmp_path, rows_by_table)
    )


def line(
    line_id: int, invoice_no: str, quantity: int, country: str | None = "Aa"
) -> tuple:
    return (
        line_id,
        date(2023, 2, 1),
        invoice_no,
        "A",
        "mug",
        quantity,
        f"{line_id}/1/2023 0:00",
        "1",
        7,
        country,
    )


def count_baskets(dataset: str) -> tuple[Counter, dict[tuple, int]]:
    """Return basket counts for each product and for each pair that appears in at least five baskets."""
    baskets = (
        connect_duckdb(dataset)
        .sql("SELECT list(stock_code) FROM mart_order_items GROUP BY invoice_no")
        .fetchall()
    )
    pair_counts = Counter(
        pair for (codes,) in baskets for pair in combinations(sorted(codes), 2)
    )
    return Counter(code for (codes,) in baskets for code in codes), {
        pair: n for pair, n in pair_counts.items() if n >= 5
    }


def test_product_families_match_brute_force(spark, shop):
    item_counts, pair_counts = count_baskets(shop)
    edges = [
        (a, b)
        for (a, b), count in pair_counts.items()
        if 20 * count >= item_counts[a] + item_counts[b] - count
    ]
    families = {code: {code} for code in item_counts}
    for a, b in edges:
        families.update(dict.fromkeys(merged := families[a] | families[b], merged))
    assert 0 < len(edges) < len(pair_counts) and {1, 2} < set(
        map(len, families.values())
    )
    expected = [(code, min(family), len(family)) for code, family in families.items()]
    assert to_multiset(QUERIES["product_families"](spark, shop)) == to_multiset(
        expected
    )


def test_product_centrality_matches_linear_system_solution(spark, shop):
    _, pair_counts = count_baskets(shop)
    node_index = {
        code: i
        for i, code in enumerate(
            sorted({code for pair in pair_counts for code in pair})
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = count
    expected_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    actual = sorted(QUERIES["product_centrality"](spark, shop).collect())
    assert [row[:2] for row in actual] == list(
        zip(node_index, np.count_nonzero(weights, axis=0), strict=True)
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=0.01)


def test_revenue_bridge_classifies_each_revenue_change(ask):
    monthly_units = {
        1: (10, 10, 15),
        2: (20, 20, 12),
        3: (5, 0, 7),
        4: (0, 30, 0),
        5: (0, 0, 100),
    }
    sales = [
        (customer_id, month, units)
        for customer_id, quantities in monthly_units.items()
        for month, units in enumerate(quantities, 1)
        if units
    ]
    bridge_df = ask(
        "revenue_bridge",
        mart_products=[("A", None, Decimal(1))],
        mart_orders=[
            (f"{customer_id}-{month}", customer_id, datetime(2023, month, 9))
            for customer_id, month, _ in sales
        ],
        mart_order_items=[
            (f"{customer_id}-{month}", "A", units)
            for customer_id, month, units in sales
        ],
    )
    columns = (
        "previous_revenue",
        "new",
        "returning",
        "grown",
        "shrunk",
        "lapsed",
        "revenue",
    )
    assert bridge_df.orderBy("month_start").select(*columns).collect() == [
        (0, 35, 0, 0, 0, 0, 35),
        (35, 30, 0, 0, 0, -5, 60),
        (60, 100, 7, 5, -8, -30, 134),
    ]


def test_repeated_files_lists_only_non_empty_exact_duplicates(ask):
    files = [
        (n, f"{n}.csv", content)
        for n, content in enumerate([b"ab", b"", b"ab\n", b"ab", b"", b"ab"])
    ]
    assert to_multiset(ask("repeated_files", feed_files=files)) == to_multiset(
        [(3, "3.csv", 2, 0), (5, "5.csv", 2, 0)]
    )


def test_country_history_adds_version_when_country_reverts(ask):
    lines = [
        line(day, str(day), 1, country)
        for day, country in enumerate(["Aa", None, "Aa", "Bb", "Aa"], 1)
    ]
    history_df = ask("customer_country_history", invoice_lines=lines)
    actual_df = history_df.selectExpr(
        "version_no", "country", "day(valid_from)", "day(valid_to)", "line_count"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, "Aa", 1, 4, 2), (2, "Bb", 4, 5, 1), (3, "Aa", 5, None, 1)]
    )


def test_cancellation_matches_only_earlier_sales_in_fifo_order(ask):
    lines = [line(1, "1", 2), line(2, "2", 5), line(3, "C3", -4), line(4, "4", 9)]
    assert to_multiset(ask("returned_sales", invoice_lines=lines)) == to_multiset(
        [(1, "1", 7, "A", 2, 0), (2, "2", 7, "A", 2, 3)]
    )


def test_missing_parents_are_listed_with_orphan_row_counts(ask):
    missing_df = ask(
        "dq_missing_parents",
        staged_products=[("A", None, None)],
        staged_orders=[("1", 7, None), ("2", None, None)],
        staged_order_items=[
            ("1", "A", 1),
            ("1", "a", 1),
            ("3", "a", 1),
            (None, "A", 1),
        ],
    )
    actual_df = missing_df.select(
        "table_name", "invoice_no", "stock_code", "customer_id", "waiting_rows"
    )
    expected = [
        ("customers", None, None, 7, 1),
        ("products", None, "a", None, 2),
        ("orders", "3", None, None, 1),
    ]
    assert to_multiset(actual_df) == to_multiset(expected)
