"""Utilities for combining, writing and counting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# A scan cannot split a Parquet row group, so the row group size used on write also matters.
SPLIT_SETTINGS = ("spark.sql.files.maxPartitionBytes", "parquet.block.size")

# Sorting or grouping a split takes many times its Parquet size in memory.
SMALL_SPLIT_BYTES = 16 << 20

Key = TypeVar("Key")
Result = TypeVar("Result")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(
    frames: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending a column that identifies each row's source."""
    return union_all(
        frame.select(F.lit(name).alias(label_col), "*")
        for name, frame in frames.items()
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, and a single-row generator still supports whole-stage code generation.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(row)))


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies rows, such as an explode.

    Adaptive query execution (AQE) coalesces partitions based on their size before the fan-out. An
    explicit partition count prevents that.
    """
    return frame.repartition(get_shuffle_partitions(frame), *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size and Parquet row group size at ``SMALL_SPLIT_BYTES``.

    A map-side partial aggregation may hold an entire split in memory. Spark scales splits with the
    table size and measures them in compressed bytes.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for name in SPLIT_SETTINGS:
            if (original_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            elif parse_bytes(original_value) > SMALL_SPLIT_BYTES:
                stack.callback(spark.conf.set, name, original_value)
            else:
                continue
            spark.conf.set(name, SMALL_SPLIT_BYTES)
        yield


def write_and_count(frame: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``frame`` with ``write_fn`` and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(frame.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run one independent Spark action per key concurrently, to make use of idle task slots."""
    keys = list(keys)
    with ThreadPoolExecutor(max_workers=max(len(keys), 1)) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
