"""Test the outputs, errors and side effects of the data quality gate and audit."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, get_file_mtimes, explain_plan, tables
from tillmart.plans.audit import run_audit
from tillmart.quality import gate
from tillmart.sources.dataset import read_staged
from tillmart.sources.processed import read_processed

VALID_TABLES = {
    "customers": [(1, None)],
    "products": [("A", None, Decimal(1))],
    "orders": [("1", 1, datetime(2023, 1, 1))],
    "order_items": [("1", "A", 2)],
}
INVALID_TABLES = VALID_TABLES | {
    "customers": [(1, "Aa"), (1, "Bb"), (1, "Bb"), (None, None)],
    "orders": [("1", None, None)],
    "order_items": [("1", "a", 0)],
}


def test_gate_error_reports_every_failed_check(spark):
    gate.enforce_quality_gate(tables(spark, **VALID_TABLES))
    with pytest.raises(gate.QualityGateError) as exc_info:
        gate.enforce_quality_gate(tables(spark, **INVALID_TABLES))
    assert all(check in str(exc_info.value) for check in exc_info.value.failures)
    assert exc_info.value.failures == {
        "customers.null_key": 1,
        "customers.repeated_key": 2,
        "orders.unknown_customer": 1,
        "order_items.unknown_product": 1,
    }


def test_failed_gate_leaves_published_batch_unchanged(spark, tmp_path):
    assert all(
        row.passed
        for row in gate.publish_if_valid(
            spark, tables(spark, **VALID_TABLES), str(tmp_path)
        ).collect()
    )
    mtimes_before = get_file_mtimes(tmp_path)
    results_df = gate.publish_if_valid(
        spark, tables(spark, **INVALID_TABLES), str(tmp_path)
    )
    assert to_multiset(results_df.select("passed")) == {(True,): 7, (False,): 4}
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert to_multiset(
        read_processed(spark, str(tmp_path))["order_items"]
    ) == to_multiset(VALID_TABLES["order_items"])


def test_audit_writes_results_and_offending_keys(spark, tmp_path):
    run_audit(
        spark,
        {"good": tables(spark, **VALID_TABLES), "bad": tables(spark, **INVALID_TABLES)},
        str(tmp_path),
    )
    failed_df = (
        spark.read.parquet(f"{tmp_path}/results").filter("NOT passed").drop("passed")
    )
    check_names = (
        "null_customer_id",
        "dup_customers",
        "orphan_items_products",
        "non_positive_qty",
    )
    assert to_multiset(failed_df) == to_multiset(
        ("bad", name, 1) for name in check_names
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/repeated_keys")) == to_multiset(
        [("bad", "customers", None, None, 1, 3)]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/missing_parents")
    ) == to_multiset([("bad", "products", None, "a", None, 1)])


def test_gate_plan_has_no_joins_that_could_skew(spark, small_shop):
    assert "Join" not in explain_plan(
        gate.run_gate_checks(read_staged(spark, small_shop))
    )
