"""Tests that evaluate the models on held-out sales and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, connect_duckdb, create_df, tables
from tillmart.learning import anomalies, forecast, queries, recommendations, segments
from tillmart.sources.dataset import read_mart


def copy_mart_before(dataset: str, cutoff_date: str, output_dir) -> str:
    """Copy the mart, keeping only orders placed before ``cutoff_date``."""
    for name, predicate in {
        "orders": f"invoice_date < '{cutoff_date}'",
        "order_items": "true",
        "products": "true",
    }.items():
        connect_duckdb(dataset).sql(
            f"FROM mart_{name} WHERE {predicate}"
        ).write_parquet(f"{output_dir}/mart_{name}.parquet")
    return str(output_dir)


def columns(df, sort_key: str) -> dict[str, np.ndarray]:
    table = df.toArrow().sort_by(sort_key)
    return {name: table[name].to_numpy() for name in table.column_names}


@pytest.fixture(params=["shop", "large_shop"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_match_nearest_centroid(spark, dataset):
    result = columns(queries.customer_segments(spark, dataset), "customer_id")
    log_features = np.log1p(
        np.array(
            [result[name] for name in ("recency_days", "orders_count", "revenue")],
            float,
        ).clip(0)
    ).T
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = result["segment"]
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_identical_customers_share_a_segment(spark):
    schema = "customer_id bigint, recency_days int, orders_count bigint, revenue decimal(10,2)"
    customers_df = create_df(
        spark, schema, [(customer, 3, 1, Decimal(-customer)) for customer in range(4)]
    )
    assert (
        len({row.segment for row in segments.segment_customers(customers_df).collect()})
        == 1
    )


def test_forecast_outperforms_naive_four_week_baseline(spark, dataset):
    result = columns(queries.demand_forecast(spark, dataset), "stock_code")
    sql = """
        SELECT stock_code,
               coalesce(sum(quantity) FILTER (day BETWEEN -28 AND -1), 0),
               coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 27), 0)
        FROM mart_order_items JOIN (SELECT *, invoice_date::DATE - DATE '2022-11-21' AS day FROM mart_orders)
        USING (invoice_no) WHERE quantity > 0 GROUP BY 1 HAVING min(day) < 0 ORDER BY 1"""
    previous, actual, predicted = (
        result[f"{name}_units"] for name in ("previous", "actual", "forecast")
    )
    assert (
        list(zip(result["stock_code"], previous, actual))
        == connect_duckdb(dataset).sql(sql).fetchall()
    )
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() <= 0.95 * abs(previous - actual).sum()


def test_forecast_uses_full_history_with_time_decay(spark):
    cutoff = datetime(2023, 1, 1)
    ages = {"old": 800, "older": 1200, "recent": 5}
    orders = [(code, None, cutoff - timedelta(age)) for code, age in ages.items()]
    mart = tables(spark, orders=orders, order_items=[(code, code, 10) for code in ages])
    units = dict(
        forecast.forecast_demand(mart, cutoff.date())
        .select("stock_code", "forecast_units")
        .collect()
    )
    assert 0 < units["older"] < units["old"] < units["recent"] == 10


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(spark, dataset):
    result = columns(queries.repeat_purchase_model(spark, dataset), "customer_id")
    sql = """
        SELECT customer_id, count(*) FILTER (invoice_date < '2022-09-01') AS earlier,
               bool_or(invoice_date >= '2022-09-01' AND invoice_date < '2022-11-30')
        FROM mart_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING earlier > 0 ORDER BY 1"""
    probabilities = result["probability"]
    labels = result["ordered_again"]
    assert (
        list(zip(result["customer_id"], result["earlier_orders"], labels))
        == connect_duckdb(dataset).sql(sql).fetchall()
    )
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def purchases(dataset: str) -> tuple[dict[int, set], set[tuple]]:
    """Split purchases at 2022-09-01 into each customer's prior products and held-out (customer, product) pairs."""
    sql = """
        SELECT customer_id, stock_code, invoice_date < '2022-09-01'
        FROM mart_order_items JOIN mart_orders USING (invoice_no)
        WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL"""
    history, holdout = defaultdict(set), set()
    for customer, code, is_before_cutoff in connect_duckdb(dataset).sql(sql).fetchall():
        if is_before_cutoff:
            history[customer].add(code)
        else:
            holdout.add((customer, code))
    return history, holdout


def get_validated_recommendations(spark, dataset: str) -> set[tuple]:
    """Assert that each customer has a full, ranked list of new products and return the (customer, product) pairs."""
    history, _ = purchases(dataset)
    known_codes = set().union(*history.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, dataset).collect()):
        rows_by_customer[row.customer_id].append(row)
    assert rows_by_customer.keys() <= history.keys()
    for customer, codes in history.items():
        rows, candidates = rows_by_customer[customer], known_codes - codes
        assert [row.rnk for row in rows] == list(range(1, min(len(candidates), 10) + 1))
        assert len({row.stock_code for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        (customer, row.stock_code)
        for customer, rows in rows_by_customer.items()
        for row in rows
    }


def test_recommends_all_candidates_when_fewer_than_limit(spark, dirty_shop):
    counts_by_customer = Counter(
        customer for customer, _ in get_validated_recommendations(spark, dirty_shop)
    )
    assert min(counts_by_customer.values()) < 10 == max(counts_by_customer.values())


@pytest.fixture
def neighbourly_purchases(spark):
    """Create synthetic baskets, each with three consecutively numbered products."""
    rows = [
        (n % 70, f"basket-{n}", f"P{(n + offset) % 30}")
        for n in range(210)
        for offset in range(3)
    ]
    return create_df(
        spark, "customer_id bigint, invoice_no string, stock_code string", rows
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_candidates_are_limited_to_top_n_before_next_shuffle(neighbourly_purchases):
    plan = (
        recommendations.recommend(neighbourly_purchases)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    aggregate_to_limit_plan = plan[
        plan.rindex("WindowGroupLimit") : plan.index("partial_sum")
    ]
    assert (
        "HashAggregate" in aggregate_to_limit_plan
        and "Exchange" not in aggregate_to_limit_plan
    )


def test_salting_customer_key_does_not_change_recommendations(
    neighbourly_purchases, monkeypatch
):
    expected = to_multiset(recommendations.recommend(neighbourly_purchases))
    monkeypatch.setattr(recommendations, "_OWNED_PER_LANE", 2)
    assert (
        expected.total() == 700
        and to_multiset(recommendations.recommend(neighbourly_purchases)) == expected
    )


def test_recommendations_approach_best_seller_hit_rate_with_higher_coverage(
    spark, dataset
):
    history, holdout = purchases(dataset)
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    best_sellers = {
        (customer, code)
        for customer in history
        for code in islice((c for c in popular_codes if c not in history[customer]), 10)
    }
    recommended = get_validated_recommendations(spark, dataset)
    assert len(recommended & holdout) >= 0.95 * len(best_sellers & holdout)
    assert len({code for _, code in recommended}) >= 2 * len(
        {code for _, code in best_sellers}
    )


@pytest.mark.parametrize(
    ("query", "day", "key", "prediction"),
    [
        (queries.demand_forecast, "2022-11-21", ["stock_code"], "forecast_units"),
        (queries.repeat_purchase_model, "2022-09-01", ["customer_id"], "probability"),
        (
            queries.product_recommendations,
            "2022-09-01",
            ["customer_id", "stock_code"],
            "score",
        ),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, shop, tmp_path, query, day, key, prediction
):
    full_predictions, pre_cutoff_predictions = (
        {
            row[:-1]: row[-1]
            for row in query(spark, dataset).select(*key, prediction).collect()
        }
        for dataset in (shop, copy_mart_before(shop, day, tmp_path))
    )
    assert full_predictions == pytest.approx(pre_cutoff_predictions, abs=1e-9)


def test_injected_anomalous_orders_are_flagged_with_correct_reason(spark):
    # Synthetic history: customer 1 buys a few units of P0 and P1, like most customers; customer 2 always buys in bulk.
    baskets = {f"usual-{n}": (1, {"P0": 1 + n % 3, "P1": 2}) for n in range(20)}
    baskets |= {
        f"other-{n}": (10 + n // 2, {"P0": 1 + n % 3, "P1": 2}) for n in range(200)
    }
    baskets |= {f"wholesale-{n}": (2, {"P0": 900 + n, "P1": None}) for n in range(10)}
    baskets |= {
        "bulk": (1, {"P0": 900, "P1": 900}),
        "strange": (1, {"P2": 2, "P3": 2}),
        "first": (3, {"P0": 9999}),
    }
    start = datetime(2023, 1, 1)
    mart = tables(
        spark,
        products=[(f"P{n}", None, Decimal(1)) for n in range(4)],
        orders=[
            (invoice, customer, start + timedelta(n))
            for n, (invoice, (customer, _)) in enumerate(baskets.items())
        ],
        order_items=[
            (invoice, *item)
            for invoice, (_, items) in baskets.items()
            for item in items.items()
        ],
    )
    flagged = {
        row.invoice_no: row.reason
        for row in anomalies.find_anomalous_orders(mart).collect()
    }
    assert flagged == {"bulk": "volume", "strange": "mix", "first": "volume"}


def test_scores_every_order_and_detects_injected_quantity_errors(spark, shop):
    sql = """
        SELECT invoice_no, count(*) OVER (PARTITION BY customer_id) AS orders FROM mart_orders
        WHERE customer_id IS NOT NULL AND invoice_no IN (SELECT invoice_no FROM mart_order_items) ORDER BY 1"""
    order_counts = dict(connect_duckdb(shop).sql(sql).fetchall())
    new_customer_invoices = [
        invoice for invoice, count in order_counts.items() if count == 1
    ][:4]
    injected = {*list(order_counts)[::200], *new_customer_invoices}
    mart = read_mart(spark, shop)
    factor = F.when(F.col("invoice_no").isin(injected), 1000).otherwise(1)
    mart["order_items"] = mart["order_items"].withColumn(
        "quantity", F.col("quantity") * factor
    )
    scores = dict(anomalies.score_orders(mart).select("invoice_no", "score").collect())
    flagged = {invoice for invoice, score in scores.items() if score >= 3.5}
    assert scores.keys() == order_counts.keys() and flagged >= set(
        new_customer_invoices
    )
    assert len(flagged & injected) >= 0.85 * len(injected) and len(
        flagged & injected
    ) >= 0.6 * len(flagged)
