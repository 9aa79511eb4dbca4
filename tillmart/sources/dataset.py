"""Readers for a dataset folder, which stores the tables of each pipeline stage as ``<name>.parquet``.

``invoice_lines`` is the scanned feed, ``feed_files`` the raw file archive, ``staged_<table>`` a
processed batch ready to load, and ``mart_<table>`` a warehouse export. Schemas are explicit, so
opening a table does not trigger a Spark job for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, TABLES, Tables


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def _read(spark: SparkSession, folder: str, table_name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, table_name))


def _read_layer(
    spark: SparkSession, folder: str, layer: str, table_names: tuple[str, ...]
) -> Tables:
    return {
        name: _read(spark, folder, f"{layer}_{name}", TABLES[name].schema)
        for name in table_names or TABLES
    }


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw invoice lines."""
    return _read(spark, folder, "invoice_lines", FEED_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived raw CSV files, one per row."""
    return _read(spark, folder, "feed_files", ARCHIVE_SCHEMA)


def read_staged(spark: SparkSession, folder: str, *table_names: str) -> Tables:
    """Read the given staged tables, or all four by default."""
    return _read_layer(spark, folder, "staged", table_names)


def read_mart(spark: SparkSession, folder: str, *table_names: str) -> Tables:
    """Read the given mart tables, or all four by default."""
    return _read_layer(spark, folder, "mart", table_names)


def read_mart_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a single mart table."""
    return read_mart(spark, folder, table_name)[table_name]
