"""Tests comparing sketches and frequent itemset mining with exact, brute-force results."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.support import connect_duckdb, explain_plan
from tillmart.analytics import baskets
from tillmart.analytics import queries as analytics
from tillmart.feed import queries as feed
from tillmart.sources.dataset import read_mart_table
from tillmart.statements import load_statement


@pytest.fixture(params=["large_shop", "dirty_shop"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_all_heavy_keys_with_counts_within_tolerance(spark, dataset):
    estimates = defaultdict(dict)
    for column, value, estimate in feed.approx_heavy_keys(spark, dataset).collect():
        estimates[column][value] = estimate
    for column in ("customer_id", "stock_code", "invoice_no", "country"):
        sql = f"SELECT {column}::VARCHAR, count(*) FROM invoice_lines WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(connect_duckdb(dataset).sql(sql).fetchall())
        total_count = sum(exact.values())
        assert {
            value for value, count in exact.items() if count >= 0.01 * total_count
        } <= estimates[column].keys()
        for value, estimate in estimates[column].items():
            assert exact[value] >= 0.005 * total_count
            assert abs(estimate - exact[value]) <= 0.002 * total_count


def test_approx_active_customers_is_within_tolerance_for_every_period(spark, dataset):
    sql = """
        SELECT stock_code, period, count(DISTINCT customer_id)
        FROM mart_order_items JOIN mart_orders USING (invoice_no),
             unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) periods (period)
        WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in connect_duckdb(dataset).sql(sql).fetchall()}
    estimates = analytics.approx_active_customers(spark, dataset).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    assert all(
        abs(row.buyers - exact[row[:2]]) <= max(0.05 * exact[row[:2]], 2)
        for row in estimates
    )


def test_order_value_quantiles_are_within_rank_error_bounds(spark, dataset):
    sql = f"SELECT month_start, list(amount ORDER BY amount) FROM ({load_statement('order_values')})"
    amounts_by_month = dict(
        connect_duckdb(dataset)
        .sql(f"{sql} WHERE amount IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    estimates = analytics.approx_order_value_quantiles(spark, dataset).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (month, len(amounts)) for month, amounts in amounts_by_month.items()
    )
    for month, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert value in amounts_by_month[month][max(min_rank - 1, 0) : max_rank]


def brute_force_frequent_itemsets(
    dataset: str, min_baskets: int, min_share: Fraction
) -> dict[tuple, int]:
    rows = (
        connect_duckdb(dataset)
        .sql("SELECT stock_code, list(invoice_no) FROM mart_order_items GROUP BY 1")
        .fetchall()
    )
    min_support = max(
        min_baskets,
        min_share * len({invoice for _, invoices in rows for invoice in invoices}),
    )
    frequent_items = {
        code: set(invoices) for code, invoices in rows if len(invoices) >= min_support
    }
    support_counts, level = {}, {
        (code,): invoices for code, invoices in frequent_items.items()
    }
    while level:
        support_counts |= {
            itemset: len(invoices) for itemset, invoices in level.items()
        }
        candidates = (
            (*itemset, code)
            for itemset in level
            for code in frequent_items
            if code > itemset[-1]
        )
        candidate_invoices = (
            (itemset, level[itemset[:-1]] & frequent_items[itemset[-1]])
            for itemset in candidates
        )
        level = {
            itemset: invoices
            for itemset, invoices in candidate_invoices
            if len(invoices) >= min_support
        }
    return support_counts


def test_frequent_itemsets_match_brute_force(spark, shop):
    actual = analytics.frequent_baskets(spark, shop).collect()
    expected = brute_force_frequent_itemsets(shop, 20, Fraction(1, 200))
    assert sorted(map(tuple, actual)) == sorted(
        (list(codes), len(codes), count) for codes, count in expected.items()
    )


@pytest.mark.parametrize(
    ("min_baskets", "min_share"), [(3, Fraction(0)), (1, Fraction(1, 6))]
)
def test_frequent_itemset_support_thresholds_are_inclusive(
    spark, dirty_shop, min_baskets, min_share
):
    actual = baskets.find_frequent_itemsets(
        read_mart_table(spark, dirty_shop, "order_items"), min_baskets, min_share
    ).collect()
    expected = brute_force_frequent_itemsets(dirty_shop, min_baskets, min_share)
    assert sorted((tuple(row.stock_codes), row.baskets) for row in actual) == sorted(
        expected.items()
    )


def test_top_n_reports_apply_limit_before_final_shuffle(spark, small_shop):
    assert "TakeOrderedAndProject" in explain_plan(
        analytics.top_customers_revenue(spark, small_shop)
    )
    assert "3, Partial" in explain_plan(
        analytics.top3_products_per_country(spark, small_shop)
    )
