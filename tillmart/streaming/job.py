"""Base class and shared readers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillmart.sources.storage import scratch_scope

# Serialize query starts, because a query captures the session config when it starts.
_start_lock = Lock()


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age.

    Moving a file preserves its modification time, and by default Spark ignores files more than a week older
    than the newest one.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")


def read_parquet_stream(
    spark: SparkSession, input_folder: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet files under ``input_folder`` as a stream.

    Each micro-batch includes all available files, so a delivery moved in as one complete folder
    is never split across batches.
    """
    return file_stream_reader(spark).schema(schema).parquet(input_folder)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in ``folder``.

    After a failure, Spark retries the unfinished batch with the same ID, so every
    ``write_batch`` implementation must be idempotent.
    """

    output_mode = "append"

    # Session config overrides that apply only to this job's query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may use Spark's state store."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval (e.g. "5 minutes"). If omitted, the query processes all available
        data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._write_and_tidy)
            .trigger(**trigger)
        )
        with _start_lock:
            original_settings = {
                name: self.spark.conf.get(name) for name in self.settings
            }
            self._configure(self.settings)
            try:
                return writer.start()
            finally:
                self._configure(original_settings)

    def _configure(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self.spark.conf.set(name, value)

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark, "batch"):
            self.write_batch(batch_df, batch_id)
