"""Parse, cast and validate raw files in a single pass that accounts for every file and record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillmart.feed.cleaning import (
    TimestampParser,
    parse_and_validate_lines,
    cast_integer_columns,
)
from tillmart.functions.parsing import day_first_time
from tillmart.sources.raw_csv import RECORD_POSITION, RawScan
from tillmart.sources.storage import write_table


@dataclass(frozen=True)
class IngestionResult:
    """The persisted rows of a scan, classified as sales, rejected or quarantined, with a count per category."""

    rows: DataFrame
    sale_count: int
    rejected_count: int
    quarantine_count: int

    @classmethod
    def store(
        cls, scan: RawScan, path: str, parse_timestamp: TimestampParser = day_first_time
    ) -> IngestionResult:
        observation = Observation()
        validated = parse_and_validate_lines(
            cast_integer_columns(scan.rows), parse_timestamp
        ).observe(
            observation,
            F.expr("count_if(reason IS NULL AND rejection IS NULL) AS sale_count"),
            F.expr(
                "count_if(reason IS NULL AND rejection IS NOT NULL) AS rejected_count"
            ),
            F.count("reason").alias("quarantine_count"),
        )
        persisted = write_table(validated, path)
        return cls(persisted, **observation.get)

    @property
    def sales(self) -> DataFrame:
        """The valid lines with their source positions."""
        return RawScan(self.rows.filter("rejection IS NULL")).lines

    @property
    def rejected(self) -> DataFrame:
        """The source position and first failed rule of each well-formed record that cleaning rejects."""
        rejected_rows = self.rows.filter("reason IS NULL AND rejection IS NOT NULL")
        return rejected_rows.select(
            *RECORD_POSITION, F.col("rejection").alias("reason")
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected files and over-long records."""
        return RawScan(self.rows).quarantine
