"""Persistent run history: row counts for each stage of each pipeline run."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tillmart.sources import storage
from tillmart.warehouse.mark import EMPTY_MARK, as_time
from tillmart.warehouse.target import LoadTarget

log = logging.getLogger(__name__)

_SCHEMA = (
    "table_name string, stage string, row_count bigint, mark timestamp_ntz, run_no int"
)


@dataclass
class StageCounts:
    rows: list[dict] = field(default_factory=list)

    def note(self, stage: str, sizes: Mapping[str, int]) -> None:
        """Record the per-table row counts of a completed stage."""
        log.info("Rows %s: %s", stage, sizes)
        self.rows += [
            {"table_name": name, "stage": stage, "row_count": count}
            for name, count in sizes.items()
        ]


@contextmanager
def recorded_run(target: LoadTarget) -> Iterator[StageCounts]:
    """Collect stage counts and append them to the target's history as a new run on exit, even on failure."""
    spark = target.spark
    counts = StageCounts()
    watermark = target.latest_order_time() or EMPTY_MARK
    try:
        yield counts
    finally:
        if counts.rows:
            run_no = (
                max(
                    storage.list_entry_numbers(spark, f"{target.root}/runs", "run_no="),
                    default=0,
                )
                + 1
            )
            rows = spark.createDataFrame(pa.Table.from_pylist(counts.rows)).withColumn(
                "mark", as_time(watermark)
            )
            rows.coalesce(1).write.parquet(f"{target.root}/runs/run_no={run_no}")


def read_run_history(target: LoadTarget) -> DataFrame:
    """Return (run_no, table_name, stage, row_count, mark), where ``mark`` is the high watermark before the run."""
    storage.make_folder(target.spark, f"{target.root}/runs")
    runs = target.spark.read.schema(_SCHEMA).parquet(f"{target.root}/runs")
    return runs.select("run_no", "table_name", "stage", "row_count", "mark")
