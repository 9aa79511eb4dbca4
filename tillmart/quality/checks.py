"""Data quality checks for primary keys, referential integrity and business rules.

Key checks are derived from occurrence counts: one row per key value, with the number of rows that have
it (``holders``) and the number of child rows that reference it (``children``). This takes one aggregation
with a map-side combine and no join, so neither null keys nor hot keys cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.aggregates import sum_or_zero
from tillmart.operators.frames import union_with_label, union_all
from tillmart.schema import TABLES, Table, Tables, union_tables

# SQL expressions for the number of violations that one key finding contributes to each type of check.
NULL_KEY_ROWS = "IF(null_key, holders, 0)"
DUPLICATE_KEYS = "IF(holders > 1, 1, 0)"
DUPLICATE_ROWS = "greatest(holders - 1, 0)"
NON_NULL_ORPHANS = "IF(holders = 0 AND NOT null_key, children, 0)"
ALL_ORPHANS = "IF(holders = 0 OR null_key, children, 0)"

# The audit's ten key checks, as (table that owns the key, violation count expression). An order may
# have a null customer, but an item with a null order or product is always an orphan.
KEY_CHECKS = {
    "null_customer_id": ("customers", NULL_KEY_ROWS),
    "null_stock_code": ("products", NULL_KEY_ROWS),
    "null_invoice_no": ("orders", NULL_KEY_ROWS),
    "dup_customers": ("customers", DUPLICATE_KEYS),
    "dup_products": ("products", DUPLICATE_KEYS),
    "dup_orders": ("orders", DUPLICATE_KEYS),
    "dup_order_items": ("order_items", DUPLICATE_KEYS),
    "orphan_orders_customers": ("customers", NON_NULL_ORPHANS),
    "orphan_items_orders": ("orders", ALL_ORPHANS),
    "orphan_items_products": ("products", ALL_ORPHANS),
}

# The audit's two business rules, as (table, predicate matching the violating rows).
VALUE_CHECKS = {
    "non_positive_qty": ("order_items", "quantity <= 0"),
    "non_positive_price": ("products", "unit_price <= 0"),
}


def _count_key_occurrences(tables: Tables, table: Table) -> DataFrame:
    child_dfs = [
        df
        for name, df in tables.items()
        if any(fk.parent == table.name for fk in TABLES[name].foreign_keys)
    ]
    occurrences = union_all(
        [tables[table.name].select(*table.key, F.lit(True).alias("holds"))]
        + [
            child_df.select(*table.key, F.lit(False).alias("holds"))
            for child_df in child_dfs
        ]
    )
    return occurrences.groupBy(*table.key).agg(
        F.expr(" OR ".join(f"{column} IS NULL" for column in table.key)).alias(
            "null_key"
        ),
        F.count_if("holds").alias("holders"),
        F.count_if(~F.col("holds")).alias("children"),
    )


def key_findings(tables: Tables, table_names: Iterable[str] = TABLES) -> DataFrame:
    """Return the keys of the given tables that are null, duplicated, or referenced by a child row but missing.

    Each row includes ``table_name``, ``null_key``, and the ``holders`` and ``children`` counts.
    """
    return union_tables(
        {
            name: _count_key_occurrences(tables, TABLES[name]).filter(
                "null_key OR holders != 1"
            )
            for name in table_names
        }
    )


def violations(table_name: str, count_expr: str) -> Column:
    """Return an aggregate expression that sums ``count_expr`` over one table's key findings."""
    return sum_or_zero(F.when(F.col("table_name") == table_name, F.expr(count_expr)))


def unpivot_check_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a single row with one column per check into (check_name, violations, passed) rows."""
    results = counts.unpivot([], counts.columns, "check_name", "violations")
    return results.withColumn("passed", F.col("violations") == 0)


def _count_violations(
    tables: Tables, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return a single row with the violation count of each check. Predicates are pushed down to the scans."""
    violations_df = union_with_label(
        {
            check: tables[name].filter(predicate).select()
            for check, (name, predicate) in checks.items()
        },
        "check",
    )
    return violations_df.agg(
        *(F.count_if(F.col("check") == check).alias(check) for check in checks)
    )


def count_null_keys(tables: Tables) -> DataFrame:
    """Count the rows with a null primary key in customers, products and orders."""
    keys = {name: TABLES[name].key[0] for name in ("customers", "products", "orders")}
    return _count_violations(
        tables, {f"null_{key}": (name, f"{key} IS NULL") for name, key in keys.items()}
    )


def count_non_positive_values(tables: Tables) -> DataFrame:
    """Count zero or negative quantities and prices, ignoring nulls."""
    return _count_violations(tables, VALUE_CHECKS)


def repeated_keys(tables: Tables, table_name: str) -> DataFrame:
    """Return a table's duplicate keys with their row count, ``cnt``. Nulls are treated as equal."""
    return (
        tables[table_name]
        .groupBy(*TABLES[table_name].key)
        .agg(F.count("*").alias("cnt"))
        .filter("cnt > 1")
    )


def count_orphans(tables: Tables, check_name: str) -> DataFrame:
    """Run one of the three orphan checks. ``tables`` only needs to contain the child and parent tables."""
    parent, count_expr = KEY_CHECKS[check_name]
    return key_findings(tables, [parent]).agg(
        violations(parent, count_expr).alias(check_name)
    )


def missing_parents(findings: DataFrame) -> DataFrame:
    """Return the missing customer, product and order keys, each with its orphan count as ``waiting_rows``."""
    missing_df = findings.filter("holders = 0 AND NOT null_key")
    return missing_df.drop("null_key", "holders").withColumnRenamed(
        "children", "waiting_rows"
    )


def audit(tables: Tables, findings: DataFrame) -> DataFrame:
    """Return (check_name, violations, passed) for all twelve checks, given the ``key_findings`` of ``tables``."""
    key_counts = findings.agg(
        *(violations(*check).alias(name) for name, check in KEY_CHECKS.items())
    )
    return unpivot_check_counts(key_counts).unionByName(
        unpivot_check_counts(count_non_positive_values(tables))
    )
