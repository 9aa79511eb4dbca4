"""Deduplicate lines against recent deliveries so that re-sent invoices are not double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.frames import cached
from tillmart.schema import FEED_SCHEMA, LINE_COLUMNS
from tillmart.sources.storage import write_tables
from tillmart.streaming.job import StreamJob
from tillmart.streaming.sinks import AppendTable

_OCCURRENCE_KEY = ["digest", "delivered_on"]


class DropResentLines(StreamJob):
    """Drop a line if a duplicate, whether kept or dropped, was delivered 1 to ``days`` days earlier.

    Deliveries must arrive in order. Spark's built-in deduplication is unsuitable because duplicates
    within a delivery must be kept, and a dropped duplicate restarts the deduplication window. Instead,
    the job stores occurrences (a line's SHA-256 digest and delivery date) as state and evicts them
    once they fall outside the window.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 30):
        super().__init__(spark, folder)
        self.days = days
        self.kept = AppendTable(spark, f"{folder}/lines", FEED_SCHEMA)

    def memory_after(self, batch_id: int) -> DataFrame:
        """Read the deduplication state saved by ``batch_id``, which must be one of the last two batches."""
        reader = self.spark.read.schema("digest binary, delivered_on date")
        return reader.parquet(f"{self._memory_folder(batch_id)}/recent")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*LINE_COLUMNS)), 256))
        with cached(batch_df.withColumn("digest", digest)) as lines, cached(
            self._sightings(lines, batch_id)
        ) as occurrences:
            latest_date = occurrences.agg(F.max("delivered_on")).scalar()
            state_tables = {
                "resent": occurrences.filter(
                    F.col("days_since_copy") <= self.days
                ).select(*_OCCURRENCE_KEY),
                "recent": occurrences.filter(
                    F.datediff(latest_date, "delivered_on") <= self.days
                ).select(*_OCCURRENCE_KEY),
            }
            # Writing the re-sent keys gives the planner their size, so a small set is broadcast to avoid a shuffle.
            resent_keys = write_tables(
                self.spark, state_tables, self._memory_folder(batch_id)
            )["resent"]
            self.kept.write(
                lines.join(resent_keys, _OCCURRENCE_KEY, "left_anti").select(
                    *batch_df.columns
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.kept.read()

    def _sightings(self, lines: DataFrame, batch_id: int) -> DataFrame:
        occurrences = lines.select(*_OCCURRENCE_KEY)
        if batch_id:
            occurrences = occurrences.unionByName(self.memory_after(batch_id - 1))
        # collect_set combines map-side and holds each date once, however many duplicates a line has.
        dates_by_digest = occurrences.groupBy("digest").agg(
            F.sort_array(F.collect_set("delivered_on")).alias("days")
        )
        return dates_by_digest.select(
            "digest", "days", F.posexplode("days").alias("place", "delivered_on")
        ).select(
            *_OCCURRENCE_KEY,
            F.datediff("delivered_on", F.get("days", F.col("place") - 1)).alias(
                "days_since_copy"
            ),
        )

    def _memory_folder(self, batch_id: int) -> str:
        """Alternate between two state folders so that a retried batch can still read the previous batch's state."""
        return f"{self.folder}/memory-{batch_id % 2}"
