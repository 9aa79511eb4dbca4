"""Parquet sinks that provide exactly-once semantics by writing each micro-batch to its own folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.sources import storage


class AppendTable:
    """An append-only table partitioned as ``folder/batch_id=N``. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        storage.make_folder(spark, folder)

    def folder_of(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(self.folder_of(batch_id), mode="overwrite")

    def with_batch_ids(self, first: int = 0) -> DataFrame:
        """Read the rows with ``batch_id >= first`` without listing the files in earlier partitions."""
        batch_ids = storage.list_entry_numbers(self.spark, self.folder, "batch_id=")
        folders = [
            self.folder_of(batch_id) for batch_id in batch_ids if batch_id >= first
        ]
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint").option(
            "basePath", self.folder
        )
        return (
            reader.parquet(*folders)
            if folders
            else reader.parquet(self.folder).limit(0)
        )

    def read(self) -> DataFrame:
        return self.with_batch_ids().drop("batch_id")


def newest(column: str) -> Column:
    """Return the value of ``column`` from the latest batch."""
    return F.max_by(column, "batch_id")


class UpsertTable:
    """A merge-on-read table with one row per ``key``, where each batch writes only the keys it changes.

    Reads merge each key's stored values with ``combine``. By default the latest value wins, which
    gives upsert semantics. Every ``fold_every`` batches the table is compacted into a new base snapshot,
    so a read never merges more than that many batches. Superseded folders are retained for readers until
    the next compaction, then deleted if this run created them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[str], Column] = newest,
        fold_every: int = 32,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.combine = combine
        self.fold_every = fold_every
        self.changes = AppendTable(spark, f"{folder}/changes", schema)
        self._replaced = storage.ManagedFolders(spark)
        self._current = storage.ManagedFolders(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._current.make(self.changes.folder_of(batch_id))
        self.changes.write(df, batch_id)
        if batch_id - self._folded_through() >= self.fold_every:
            next_folders = storage.ManagedFolders(self.spark)
            self.read().write.parquet(
                next_folders.make(f"{self.folder}/base-{batch_id}"), mode="overwrite"
            )
            storage.write_marker(self.spark, f"{self.folder}/_folded-{batch_id}")
            self._replaced.remove()
            self._replaced, self._current = self._current, next_folders

    def read(self) -> DataFrame:
        last_compacted_id = self._folded_through()
        df = self.changes.with_batch_ids(first=last_compacted_id + 1)
        if last_compacted_id >= 0:
            base_df = self.spark.read.schema(self.changes.schema).parquet(
                f"{self.folder}/base-{last_compacted_id}"
            )
            df = df.unionByName(
                base_df.withColumn("batch_id", F.lit(last_compacted_id))
            )
        value_fields = [
            field for field in df.schema if field.name not in (*self.key, "batch_id")
        ]
        return df.groupBy(*self.key).agg(
            *(self.combine(f.name).cast(f.dataType).alias(f.name) for f in value_fields)
        )

    def _folded_through(self) -> int:
        return max(
            storage.list_entry_numbers(self.spark, self.folder, "_folded-"), default=-1
        )
