"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.text import MISSING_MARKERS
from tillmart.schema import RAW_COLUMNS, TABLES, Tables

HEADER = ",".join(RAW_COLUMNS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def tables(spark: SparkSession, **rows: Iterable[Sequence]) -> Tables:
    """Create the four mart tables from the given rows. Omitted tables are empty."""
    return {
        name: create_df(spark, table.schema, rows.get(name, ()))
        for name, table in TABLES.items()
    }


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented each time a row is read."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that a directory is unchanged."""
    root = Path(str(directory).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def connect_duckdb(dataset: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(dataset).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def csv_records(content: bytes) -> Iterator[tuple]:
    """Parse a raw file with Python's CSV reader and yield accepted records as (record_no, eight string fields)."""
    records = filter(
        None, csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
    )
    header = [name.strip() for name in next(records, [])]
    if not set(RAW_COLUMNS) <= set(header):
        return
    for record_no, fields in enumerate(records, 1):
        if len(fields) <= len(header):
            values = (
                dict(enumerate(fields)).get(header.index(name)) for name in RAW_COLUMNS
            )
            yield record_no, *(
                None if value in MISSING_MARKERS else value for value in values
            )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of shuffle files ``action`` writes in a local session, including any it cleans up."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(directory.getPath()) for directory in disk_block_manager.localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for directory in local_dirs
            for path in directory.glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), {}
    with ThreadPoolExecutor(1) as pool:
        pending = {future := pool.submit(action)}
        while pending:
            pending = wait(pending, timeout=0.1).not_done
            for path in list_shuffle_files() - existing_files - sizes.keys():
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    future.result()
    return sum(sizes.values())
