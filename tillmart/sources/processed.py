"""The processed layer between transform and load: one folder of UTF-8 CSV files per table.

The round trip is lossless, except that empty strings are read back as null.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.frames import run_concurrently, write_and_count
from tillmart.schema import SUMMED_QUANTITY_TYPE, TABLES, Tables
from tillmart.sources.storage import list_entry_numbers, require_path, write_marker

log = logging.getLogger(__name__)

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Set explicitly so that a carriage return inside a value is never treated as a line separator.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the files are not splittable. Cap each at a size one task can handle.
_ROWS_PER_FILE = 2_000_000


def _write_csv(df: DataFrame, path: str) -> None:
    # Quote every field so that an all-null row is not written as an empty line.
    df.write.options(
        **_FORMAT,
        quoteAll=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path, mode="overwrite")


def _get_last_batch_id(spark: SparkSession, folder: str, marker_prefix: str) -> int:
    return max(list_entry_numbers(spark, folder, marker_prefix), default=0)


def write_processed(spark: SparkSession, tables: Tables, folder: str) -> dict[str, int]:
    """Write each table to ``folder/<name>``, overwriting existing output, and return the row count per table.

    Each count is also stored in a ``_row_count`` file next to the table's CSV files. Marker files written before
    the first table and after the last let readers detect an incomplete batch.
    """
    batch_id = _get_last_batch_id(spark, folder, "_begun-") + 1
    write_marker(spark, f"{folder}/_begun-{batch_id}")

    def write_table_csv(name: str) -> int:
        df = tables[name].select(*TABLES[name].columns)
        row_count = write_and_count(
            df, lambda counted_df: _write_csv(counted_df, f"{folder}/{name}")
        )
        write_marker(spark, f"{folder}/{name}/_row_count", row_count)
        return row_count

    row_counts = run_concurrently(spark, write_table_csv, tables)
    write_marker(spark, f"{folder}/_finished-{batch_id}", row_counts)
    log.info("Rows written to %s: %s", folder, row_counts)
    return row_counts


def read_processed(
    spark: SparkSession, folder: str, quantity_type: str = SUMMED_QUANTITY_TYPE
) -> Tables:
    """Read the four tables with their declared schemas. A mismatched header or malformed value fails the read."""
    require_path(spark, folder)
    if (
        not 0
        < _get_last_batch_id(spark, folder, "_finished-")
        == _get_last_batch_id(spark, folder, "_begun-")
    ):
        raise FileNotFoundError(f"No finished batch at {folder}")
    tables = {}
    for name, table in TABLES.items():
        require_path(spark, f"{folder}/{name}")
        reader = spark.read.schema(
            table.with_quantity_type(quantity_type).schema
        ).options(**_FORMAT)
        tables[name] = reader.csv(
            f"{folder}/{name}", multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
    return tables
