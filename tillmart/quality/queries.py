"""Named data quality checks on the staged batch in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.quality import checks, gate, screening
from tillmart.sources.dataset import read_staged
from tillmart.sources.storage import make_scratch_folder, write_table


def dq_null_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the customers, products and orders with a null primary key.

    Returns a single row with three counts. Empty strings are not treated as null.
    """
    return checks.count_null_keys(
        read_staged(spark, dataset, "customers", "products", "orders")
    )


def dq_dup_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """List duplicate customer IDs.

    ``cnt`` includes both exact duplicates and conflicting rows. Null IDs form one group.
    """
    return checks.repeated_keys(read_staged(spark, dataset, "customers"), "customers")


def dq_dup_products(spark: SparkSession, dataset: str) -> DataFrame:
    """List duplicate stock codes.

    ``cnt`` includes both exact duplicates and conflicting rows. Null codes form one group.
    """
    return checks.repeated_keys(read_staged(spark, dataset, "products"), "products")


def dq_dup_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """List duplicate invoice numbers.

    ``cnt`` includes both exact duplicates and conflicting rows. Null invoice numbers form one group.
    """
    return checks.repeated_keys(read_staged(spark, dataset, "orders"), "orders")


def dq_dup_order_items(spark: SparkSession, dataset: str) -> DataFrame:
    """List duplicate (invoice_no, stock_code) pairs.

    Nulls are treated as equal in both columns.
    """
    return checks.repeated_keys(
        read_staged(spark, dataset, "order_items"), "order_items"
    )


def dq_orphan_orders_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the orders that reference an unknown customer.

    Only the staged batch is checked. An order with a null customer ID is not an orphan.
    """
    return checks.count_orphans(
        read_staged(spark, dataset, "customers", "orders"), "orphan_orders_customers"
    )


def dq_orphan_items_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the order items with no matching order header.

    Only the staged batch is checked. An item with a null invoice number is always an orphan.
    """
    return checks.count_orphans(
        read_staged(spark, dataset, "orders", "order_items"), "orphan_items_orders"
    )


def dq_orphan_items_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the order items with no matching product.

    Only the staged batch is checked. An item with a null stock code is always an orphan.
    """
    return checks.count_orphans(
        read_staged(spark, dataset, "products", "order_items"), "orphan_items_products"
    )


def dq_missing_parents(spark: SparkSession, dataset: str) -> DataFrame:
    """List the referenced customers, products and orders missing from the batch, with the orphan count for each.

    Unlike the orphan checks, this identifies which records to request from the source system.
    """
    findings = checks.key_findings(
        read_staged(spark, dataset), ["customers", "products", "orders"]
    )
    return checks.missing_parents(findings)


def dq_non_positive_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Count zero or negative quantities and prices.

    Cleaning filters these out, so any found here bypassed that step. Nulls are ignored.
    """
    return checks.count_non_positive_values(
        read_staged(spark, dataset, "products", "order_items")
    )


def quality_gate(spark: SparkSession, dataset: str) -> DataFrame:
    """Validate the batch's primary and foreign keys, and publish it only if all checks pass.

    Returns the eleven check results either way. A failed gate leaves existing output unchanged.
    """
    return gate.publish_if_valid(
        spark, read_staged(spark, dataset), make_scratch_folder(spark, "published")
    )


def load_screening(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine the rows that violate the warehouse's primary key or column length constraints.

    ``reason`` is null_key, key_conflict or too_long. Identical rows are deduplicated; conflicting rows with the
    same key are all rejected.
    """
    invalid_df = screening.unfit_rows(read_staged(spark, dataset))
    return write_table(
        invalid_df, f"{make_scratch_folder(spark, 'quarantine')}/unfit_rows"
    )
