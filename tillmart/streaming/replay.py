"""Backfill a streaming job from stored tables.

Rows are moved into the job's input folder in increments called waves. The job processes each wave and stops, then
resumes from its checkpoint for the next, so a long history never has to be processed in a single batch.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.frames import run_concurrently, small_splits
from tillmart.sources import archive, storage
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.job import StreamJob, read_parquet_stream

WAVES = 3

# Each wave is split into one file per core, subject to this minimum target row count.
_MIN_ROWS_PER_FILE = 20_000

# Splits a table into waves by returning one predicate per wave. Each row must match exactly one.
Schedule = Callable[[DataFrame, int], list[Column]]


def in_delivery_order(lines: DataFrame, waves: int) -> list[Column]:
    """Assign complete deliveries to consecutive, equal-length date ranges. The predicates push down to the scan."""
    delivery_date = F.col("delivered_on")
    min_date, num_days = lines.agg(
        F.min(delivery_date).cast("string"),
        F.datediff(F.max(delivery_date), F.min(delivery_date)) + 1,
    ).first()
    start_dates = (
        F.date_add(F.lit(min_date).cast("date"), (num_days or 0) * wave // waves)
        for wave in range(1, waves)
    )
    lower_bounds = [
        F.lit(True),
        *(delivery_date >= start_date for start_date in start_dates),
        F.lit(False),
    ]
    return [
        current_bound & ~next_bound
        for current_bound, next_bound in pairwise(lower_bounds)
    ]


def in_any_order(rows: DataFrame, waves: int) -> list[Column]:
    """Hash-partition rows into waves of roughly equal size, for jobs that do not depend on arrival order."""
    return [
        F.pmod(F.xxhash64(*rows.columns), F.lit(waves)) == wave for wave in range(waves)
    ]


def _prepare_waves(rows: DataFrame, predicates: list[Column], folder: str) -> None:
    spark = rows.sparkSession
    num_files = len(predicates) * spark.sparkContext.defaultParallelism
    rows_per_file = max(rows.count() // num_files, _MIN_ROWS_PER_FILE)

    def write_wave(wave: int) -> None:
        writer = rows.filter(predicates[wave]).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{folder}/waiting/wave-{wave}")

    run_concurrently(spark, write_wave, range(len(predicates)))
    storage.make_folder(spark, f"{folder}/inbox")


def replay(
    job: StreamJob,
    *tables: DataFrame,
    schedule: Schedule = in_delivery_order,
    waves: int = WAVES,
) -> DataFrame:
    """Replay each of ``tables`` as a separate input stream to ``job`` and return the job's result."""
    spark = job.spark
    inputs = {f"{job.folder}/input-{index}": rows for index, rows in enumerate(tables)}
    # Waves grow with the history, so use small splits to keep the input per task bounded.
    with small_splits(spark):
        for folder, rows in inputs.items():
            _prepare_waves(rows, schedule(rows, waves), folder)
        for wave in range(waves):
            for folder in inputs:
                storage.commit_path(
                    spark,
                    f"{folder}/waiting/wave-{wave}",
                    f"{folder}/inbox/wave-{wave}",
                )
            streams = (
                read_parquet_stream(spark, f"{folder}/inbox", rows.schema)
                for folder, rows in inputs.items()
            )
            job.start(*streams).awaitTermination()
    return job.result()


def replay_files(job: CsvIngest, files: DataFrame, waves: int = WAVES) -> DataFrame:
    """Replay all archived ``files`` through the job's drop folder and return the job's result."""
    for predicate in in_any_order(files.select("file_id"), waves):
        archive.restore_files(files.filter(predicate), job.drop)
        job.start(job.new_files()).awaitTermination()
    return job.result()
