"""A clean table and its quarantine, whose lines can be replayed and released once they pass validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.feed.cleaning import TimestampParser, clean, with_rejection_reason
from tillmart.functions.parsing import day_first_time
from tillmart.sources import storage


@dataclass(frozen=True)
class CleanedFeed:
    """Stores sales in ``folder/clean``, and each pass's raw lines and validation results in ``folder/judged``.

    A cleaning pass commits its sales and replaces the quarantine atomically with a single marker file, so every
    line is in exactly one of the two tables even if a pass is interrupted.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def store(
        cls,
        lines: DataFrame,
        folder: str,
        parse_timestamp: TimestampParser = day_first_time,
    ) -> CleanedFeed:
        """Clean ``lines`` and write the result to ``folder``, which must not already contain a feed."""
        feed = cls(lines.sparkSession, folder)
        if feed._passes():
            raise FileExistsError(folder)
        rejected = with_rejection_reason(lines, parse_timestamp).filter(
            "reason IS NOT NULL"
        )
        storage.overwrite(rejected, f"{folder}/judged/pass-0")
        feed._commit(0, clean(lines, parse_timestamp))
        return feed

    def sales(self) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/clean/pass-{pass_id}" for pass_id in self._passes())
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw lines, with the first rule each failed in the latest pass as ``reason``."""
        storage.require_path(self.spark, f"{self.folder}/_passed-0")
        validated = self.spark.read.parquet(
            f"{self.folder}/judged/pass-{self._passes()[-1]}"
        )
        return validated.filter("reason IS NOT NULL").drop("old_reason")

    def replay(self, parse_timestamp: TimestampParser) -> DataFrame:
        """Reprocess the quarantine with a different timestamp parser, and release the lines that are now valid.

        Returns (line_id, old_reason, invoice_date, outcome) per line; the outcome is ``released`` or the new reason.
        """
        quarantined = self.quarantine().withColumnRenamed("reason", "old_reason")
        pass_id = self._passes()[-1] + 1
        validated = storage.write_table(
            with_rejection_reason(quarantined, parse_timestamp),
            f"{self.folder}/judged/pass-{pass_id}",
        )
        self._commit(
            pass_id,
            clean(
                validated.filter("reason IS NULL").drop("old_reason", "reason"),
                parse_timestamp,
            ),
        )
        timestamp = parse_timestamp(F.col("invoice_date"))
        outcome = F.coalesce("reason", F.lit("released"))
        return validated.select(
            "line_id",
            "old_reason",
            timestamp.alias("invoice_date"),
            outcome.alias("outcome"),
        )

    def _commit(self, pass_id: int, sales: DataFrame) -> None:
        storage.overwrite(sales, f"{self.folder}/clean/pass-{pass_id}")
        storage.write_marker(self.spark, f"{self.folder}/_passed-{pass_id}")

    def _passes(self) -> list[int]:
        return storage.list_entry_numbers(self.spark, self.folder, "_passed-")
