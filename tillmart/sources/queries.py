"""Named queries that read and write CSV for a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import union_tables
from tillmart.sources import archive
from tillmart.sources.dataset import read_archive, read_staged
from tillmart.sources.processed import read_processed, write_processed
from tillmart.sources.raw_csv import RawScan
from tillmart.sources.storage import make_scratch_folder


def csv_header_check(spark: SparkSession, dataset: str) -> DataFrame:
    """Check the header of each archived file against the required columns.

    Names are trimmed and matched case-sensitively. Column order, extra columns and data rows are ignored.
    """
    return archive.check_headers(read_archive(spark, dataset))


def repeated_files(spark: SparkSession, dataset: str) -> DataFrame:
    """List the archived files that are byte-for-byte duplicates of an earlier file.

    ``first_file_id`` identifies the original. Transforming both files would double-count every quantity.
    """
    return archive.repeated_files(read_archive(spark, dataset))


def csv_read_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Restore the archived files and read their records as strings, quarantining invalid files and records.

    ``file_id`` and ``record_no`` give each record's position, used downstream to break timestamp ties.
    Missing-value markers are converted to null.
    """
    scratch_folder = make_scratch_folder(spark, "raw")
    landing_folder = archive.restore_files(
        read_archive(spark, dataset), f"{scratch_folder}/drop"
    )
    return (
        RawScan.of_folder(spark, landing_folder)
        .land(scratch_folder)
        .lines.drop("file_name")
    )


def processed_csv_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the staged tables as CSV and read them back with their declared schemas.

    Shows that the CSV round trip between transform and load is lossless, except that empty strings become null.
    """
    folder = make_scratch_folder(spark, "processed")
    write_processed(spark, read_staged(spark, dataset), folder)
    return union_tables(read_processed(spark, folder, quantity_type="int"))
