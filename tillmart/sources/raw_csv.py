"""Read raw invoice exports: validate headers, parse records as strings and quarantine invalid input.

Files are ISO-8859-1 encoded and each is parsed using its own header, so column order and extra columns
do not matter. Values are not cast here, which preserves leading zeros. A file named ``<number>_<anything>``
uses that number as its ``file_id``. Files are ordered by ``file_id``, then by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions import csv_text
from tillmart.functions.rules import first_matching_rule
from tillmart.functions.text import null_if_missing, strip_white_space
from tillmart.operators.frames import with_columns_evaluated_once
from tillmart.schema import LINE_COLUMNS, RAW_COLUMNS
from tillmart.sources import records
from tillmart.sources.storage import write_table

# Columns that identify a record's position in the feed.
RECORD_POSITION = ("file_id", "file_name", "record_no")


class RefusedFileError(ValueError):
    """Raised when a raw file cannot be parsed as invoice lines."""


def with_header_check(df: DataFrame, header: Column) -> DataFrame:
    """Add ``column_count``, ``missing_columns`` and ``positions`` (the first 1-based index of each required column)."""
    header_names = F.transform(csv_text.fields(header), strip_white_space)
    header_df = with_columns_evaluated_once(
        df, names=F.coalesce(header_names, F.array())
    )
    return with_columns_evaluated_once(
        header_df,
        column_count=F.size("names"),
        missing_columns=F.array_join(
            F.array_except(F.lit(list(RAW_COLUMNS)), "names"), ","
        ),
        positions=F.array(
            *(F.array_position("names", name).cast("int") for name in RAW_COLUMNS)
        ),
    ).drop("names")


@dataclass(frozen=True)
class RawScan:
    """The result of scanning raw files: one row per record, plus one per rejected file.

    ``reason`` is null for accepted records.
    """

    rows: DataFrame

    @classmethod
    def of_pieces(cls, chunks: DataFrame) -> RawScan:
        return cls(
            _parse_and_validate_records(_number_records(_validate_chunks(chunks)))
        )

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        lines_per_block: int = records.LINES_PER_BLOCK,
    ) -> RawScan:
        """Scan a folder recursively, or a single file. Fails fast if the path does not exist."""
        return cls.of_pieces(records.read_chunks(spark, folder, lines_per_block))

    def land(self, folder: str) -> RawScan:
        """Materialize the scan as Parquet in ``folder/records`` and copy rejected rows to ``folder/quarantine``."""
        materialized_scan = RawScan(write_table(self.rows, f"{folder}/records"))
        write_table(materialized_scan.quarantine, f"{folder}/quarantine")
        return materialized_scan

    @property
    def lines(self) -> DataFrame:
        """The accepted records, with their position and the eight string columns. Missing values are null."""
        return self.rows.filter("reason IS NULL").select(
            *RECORD_POSITION, *LINE_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """Rejected files and malformed records (too many fields or an unclosed quote), each with a reason.

        A rejected file is represented by its header, as record 0.
        """
        return self.rows.filter("reason IS NOT NULL").select(
            *RECORD_POSITION, "reason", "missing_columns", "record"
        )

    @property
    def refused_files(self) -> DataFrame:
        return self.quarantine.filter("record_no = 0").select(
            "file_id", "file_name", "reason", "missing_columns"
        )

    def require_all_files(self) -> None:
        """Raise ``RefusedFileError`` for the first rejected file, if any."""
        if rejected := self.refused_files.orderBy("file_id", "file_name").first():
            raise RefusedFileError(
                f"{rejected.file_name} is refused: {rejected.reason} {rejected.missing_columns}"
            )


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    """Validate each chunk's header and add ``file_id`` and ``refusal``, the file-level rejection reason."""
    rejection_reason = first_matching_rule(
        {
            "unclosed_quote": F.expr("unclosed_quote AND first_record_no = 0"),
            "no_header": F.col("header").isNull(),
            "missing_columns": F.col("missing_columns") != "",
        }
    )
    return with_columns_evaluated_once(
        with_header_check(chunks, F.col("header")),
        file_id=F.regexp_extract("file_name", "(?:^|/)(-?[0-9]+)_[^/]*$", 1).try_cast(
            "bigint"
        ),
        refusal=rejection_reason,
    )


def _number_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into numbered records: the data rows of accepted files and only the header of rejected files."""
    is_accepted = F.col("refusal").isNull()
    selected_records = F.when(is_accepted, F.col("records")).when(
        F.col("first_record_no") == 0, F.slice("records", 1, 1)
    )
    return (
        chunks.select("*", F.posexplode(selected_records).alias("place", "record"))
        .withColumn("record_no", F.col("first_record_no") + F.col("place"))
        .filter((F.col("record_no") > 0) | ~is_accepted)
    )


def _parse_and_validate_records(records_df: DataFrame) -> DataFrame:
    """Extract each record's eight values by header position and set ``reason`` on rejected records."""
    values = (
        null_if_missing(F.expr(f"get(fields, positions[{index}] - 1)")).alias(column)
        for index, column in enumerate(LINE_COLUMNS)
    )
    rejection_rules = {
        "unclosed_quote": F.col("unclosed_quote"),
        "too_many_fields": F.size("fields") > F.col("column_count"),
    }
    quarantined_text = F.when(F.col("reason").isNotNull(), F.col("record")).alias(
        "record"
    )
    return (
        records_df.withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn(
            "reason", F.coalesce("refusal", first_matching_rule(rejection_rules))
        )
        .select(
            *RECORD_POSITION, *values, "reason", "missing_columns", quarantined_text
        )
    )
