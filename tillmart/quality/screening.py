"""Find the rows in a batch that violate the warehouse's primary key or column length constraints.

Parquet tables do not enforce these constraints, so they are checked here before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.frames import union_all
from tillmart.operators.joins import skew_join
from tillmart.schema import TABLES, TEXT_WIDTHS, Table, Tables, union_tables


def too_long(table: Table) -> Column:
    """Return a predicate matching rows where any string exceeds its maximum length, counting trailing spaces."""
    conditions = (
        f"length({column}) > {TEXT_WIDTHS[column]}"
        for column in table.columns
        if column in TEXT_WIDTHS
    )
    return F.expr(" OR ".join(conditions))


def check_widths(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``reason`` column: too_long if any string exceeds its maximum length, otherwise null."""
    return df.withColumn("reason", F.when(too_long(table), "too_long"))


def summarize_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, with its attribute values and a ``disputed`` flag for null or conflicting keys.

    A key conflicts if any column has multiple distinct values for it, or a mix of nulls and non-nulls; its
    returned attribute values are then not meaningful. Uses a single aggregation with a map-side combine.
    """
    conditions = [
        f"min({c}) < max({c}) OR count({c}) NOT IN (0, count(*))"
        for c in table.attributes
    ]
    conditions += [f"{column} IS NULL" for column in table.key]
    values = (F.min(column).alias(column) for column in table.attributes)
    return df.groupBy(*table.key).agg(
        F.expr(f"({' OR '.join(conditions)}) IS TRUE AS disputed"), *values
    )


def split_by_key_validity(
    df: DataFrame, key_summary: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct rows into those with valid keys and those with null or conflicting keys.

    Both results have a ``reason`` column. ``key_summary`` is the output of ``summarize_keys`` for ``df``;
    only rows with invalid keys are looked up in ``df`` again.
    """
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in table.key))
    # Wrap the join key in a struct for null-safe equality.
    join_key = F.struct(*table.key).alias("key")
    rejected_df = skew_join(
        df.select(join_key, *table.columns),
        key_summary.filter("disputed").select(join_key),
        "key",
        "left_semi",
    )
    return (
        check_widths(key_summary.filter("NOT disputed").drop("disputed"), table),
        rejected_df.drop("key")
        .distinct()
        .withColumn("reason", F.when(has_key, "key_conflict").otherwise("null_key")),
    )


def validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows with a ``reason`` column: null_key, key_conflict, too_long, or null if valid."""
    return union_all(split_by_key_validity(df, summarize_keys(df, table), table))


def get_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows that satisfy the warehouse constraints. Their keys are unique."""
    valid_key_df, _ = split_by_key_validity(df, summarize_keys(df, table), table)
    return valid_key_df.filter("reason IS NULL").drop("reason")


def unfit_rows(batch: Tables) -> DataFrame:
    """Return the invalid rows from all tables in ``batch``, with their rejection reasons."""
    return union_tables(
        {
            name: validate_rows(df, TABLES[name]).filter("reason IS NOT NULL")
            for name, df in batch.items()
        }
    )
