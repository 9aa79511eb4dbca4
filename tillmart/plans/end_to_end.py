"""The end-to-end pipeline: clean, model, validate, publish and load, recording row counts in the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillmart.analytics.reports import Reports
from tillmart.feed.cleaning import TimestampParser, clean
from tillmart.functions.parsing import day_first_time
from tillmart.operators.frames import small_splits
from tillmart.plans.history import StageCounts, recorded_run
from tillmart.plans.transform import (
    build_and_validate_tables,
    publish_tables,
    ingest_raw_files,
)
from tillmart.schema import LINE_COLUMNS, Tables, require_columns
from tillmart.sources.processed import write_processed
from tillmart.sources.raw_csv import RECORD_POSITION
from tillmart.sources.storage import materialize, scratch_scope, write_table
from tillmart.warehouse.ledger import OUTCOMES
from tillmart.warehouse.load import load_batch
from tillmart.warehouse.target import LoadTarget

_FEED_COLUMNS = ("line_id", *LINE_COLUMNS)


def run_from_files(
    source_dir: str,
    warehouse: LoadTarget,
    output_dir: str,
    parse_timestamp: TimestampParser = day_first_time,
    *,
    strict: bool = False,
    by_mark: bool = True,
) -> None:
    """Transform the raw files in ``source_dir`` into ``output_dir/processed`` and load them into the warehouse.

    A quality gate failure raises before any output or warehouse table is modified.
    """
    with recorded_run(warehouse) as counts, scratch_scope(warehouse.spark, "run"):
        ingested = ingest_raw_files(
            warehouse.spark, source_dir, parse_timestamp, strict=strict
        )
        counts.note("read", {"lines": ingested.sale_count + ingested.rejected_count})
        counts.note("clean", {"lines": ingested.sale_count})
        tables = build_and_validate_tables(ingested.sales, RECORD_POSITION)
        counts.note(
            "processed", publish_tables(ingested, tables, f"{output_dir}/processed")
        )
        _load(warehouse, tables, by_mark, counts)


def run_end_to_end(
    feed: DataFrame, warehouse: LoadTarget, output_dir: str, *, by_mark: bool = True
) -> DataFrame:
    """Run the full pipeline on a feed DataFrame and return the revenue by country report.

    Writes ``processed/`` and ``revenue_by_country`` under ``output_dir``. Missing columns or a quality gate
    failure raise before any output or warehouse table is modified.
    """
    feed = require_columns(feed, _FEED_COLUMNS).select(*_FEED_COLUMNS)
    with recorded_run(warehouse) as counts, scratch_scope(warehouse.spark, "run"):
        tables = build_and_validate_tables(
            _materialize_sales(feed, counts), ["line_id"]
        )
        counts.note(
            "processed",
            write_processed(warehouse.spark, tables, f"{output_dir}/processed"),
        )
        _load(warehouse, tables, by_mark, counts)
    return write_table(
        Reports(warehouse.snapshot()).revenue_by_country(),
        f"{output_dir}/revenue_by_country",
    )


def _materialize_sales(feed: DataFrame, counts: StageCounts) -> DataFrame:
    """Write the cleaned feed to a scratch table, recording input and output row counts in the same pass."""
    read_obs = Observation()
    clean_obs = Observation()
    line_count = F.count("*").alias("lines")
    with small_splits(feed.sparkSession):
        sales = materialize(
            clean(feed.observe(read_obs, line_count)).observe(clean_obs, line_count),
            "clean-lines",
        )
    counts.note("read", read_obs.get)
    counts.note("clean", clean_obs.get)
    return sales


def _load(
    warehouse: LoadTarget, tables: Tables, by_mark: bool, counts: StageCounts
) -> None:
    load_counts = load_batch(warehouse, tables, by_mark=by_mark, gated=True).counts
    for outcome in OUTCOMES:
        counts.note(
            outcome, {name: outcomes[outcome] for name, outcomes in load_counts.items()}
        )
    counts.note("rows_after", {name: warehouse.row_count(name) for name in tables})
