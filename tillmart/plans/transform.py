"""Transform job: clean, model and validate raw CSV files to produce the four processed tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.feed.cleaning import TimestampParser
from tillmart.feed.intake import IngestionResult
from tillmart.feed.modelling import DimensionalModel
from tillmart.functions.parsing import day_first_time
from tillmart.operators.frames import small_splits
from tillmart.quality.gate import enforce_quality_gate
from tillmart.schema import TABLES, Tables, union_tables
from tillmart.sources.processed import read_processed, write_processed
from tillmart.sources.raw_csv import RECORD_POSITION, RawScan
from tillmart.sources.storage import make_scratch_folder, scratch_scope, write_tables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


def build_and_validate_tables(
    sales: DataFrame, position_columns: Sequence[str]
) -> Tables:
    """Build the four tables from ``sales`` and enforce the quality gate.

    The tables are materialized first, so the gate validates exactly the rows that will be published.
    """
    spark = sales.sparkSession
    with small_splits(spark):
        tables = write_tables(
            spark,
            DimensionalModel(sales, position_columns).tables(),
            make_scratch_folder(spark, "model"),
        )
        enforce_quality_gate(tables)
    return tables


def _build_preview(tables: Tables, row_counts: dict[str, int]) -> DataFrame:
    """Return the first rows of each table in primary key order, with the table's row count."""
    previews = {}
    for name, df in tables.items():
        preview_df = df.orderBy(*TABLES[name].key).limit(PREVIEW_ROWS)
        previews[name] = preview_df.withColumn(
            "row_count", F.lit(row_counts[name]).cast("bigint")
        )
    return union_tables(previews)


def ingest_raw_files(
    spark: SparkSession, source: str, parse_timestamp: TimestampParser, *, strict: bool
) -> IngestionResult:
    """Read and clean the raw files once. With ``strict``, raise if any file is rejected."""
    scan = RawScan.of_folder(spark, source)
    with small_splits(spark):
        ingestion = IngestionResult.store(
            scan, f"{make_scratch_folder(spark, 'intake')}/rows", parse_timestamp
        )
    if strict:
        RawScan(ingestion.rows).require_all_files()
    return ingestion


def publish_tables(
    ingestion: IngestionResult, tables: Tables, output: str
) -> dict[str, int]:
    """Write the validated ``tables`` and their ingestion reports, and return the row count per table."""
    spark = ingestion.rows.sparkSession
    row_counts = write_processed(spark, tables, output)
    reports = {
        "preview": _build_preview(tables, row_counts),
        "rejected_lines": ingestion.rejected,
        "quarantine": ingestion.quarantine,
    }
    write_tables(spark, reports, output)
    if ingestion.quarantine_count:
        log.warning(
            "Refused %d files and records; see %s/quarantine",
            ingestion.quarantine_count,
            output,
        )
    return row_counts


def run_transform(
    spark: SparkSession,
    source: str,
    output: str,
    parse_timestamp: TimestampParser = day_first_time,
    *,
    strict: bool = False,
) -> Tables:
    """Transform the files in ``source``, write each table as CSV to ``output/<table>`` and return the written tables.

    Also writes ``preview`` (each table's row count and first rows), ``rejected_lines`` (lines dropped during
    cleaning) and ``quarantine`` (rejected files and records). Raises before modifying ``output`` if the
    quality gate fails or, with ``strict``, if any file is rejected.
    """
    with scratch_scope(spark, "transform"):
        ingestion = ingest_raw_files(spark, source, parse_timestamp, strict=strict)
        publish_tables(
            ingestion,
            build_and_validate_tables(ingestion.sales, RECORD_POSITION),
            output,
        )
    return read_processed(spark, output)
