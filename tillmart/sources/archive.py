"""The file archive: raw CSV files stored as (file_id, file_name, file_bytes) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import csv_text
from tillmart.operators.joins import skew_join
from tillmart.sources.file_io import write_files
from tillmart.sources.raw_csv import with_header_check
from tillmart.sources.records import ENCODING
from tillmart.sources.storage import materialize


def check_headers(archive: DataFrame) -> DataFrame:
    """Return each archived file's column count, missing required columns and ``accepted`` flag."""
    checked_df = with_header_check(
        archive, csv_text.first_record(F.decode("file_bytes", ENCODING))
    )
    is_accepted = (F.col("missing_columns") == "").alias("accepted")
    return checked_df.select(
        "file_id", "file_name", "column_count", "missing_columns", is_accepted
    )


def repeated_files(archive: DataFrame) -> DataFrame:
    """Return the non-empty files that exactly duplicate an earlier file and would double-count quantities.

    Shuffles digests rather than file contents, and finds the first file per digest with an aggregation.
    """
    digest = F.unhex(F.sha2("file_bytes", 256)).alias("digest")
    file_metadata = archive.select(
        "file_id", "file_name", F.length("file_bytes").alias("byte_count"), digest
    )
    digests = materialize(file_metadata.filter("byte_count > 0"), "file-digests")
    originals = digests.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("copies")
    )
    duplicates = skew_join(digests, originals.filter("copies > 1"), "digest").filter(
        "file_id > first_file_id"
    )
    return duplicates.select("file_id", "file_name", "byte_count", "first_file_id")


def restore_files(archive: DataFrame, folder: str) -> str:
    """Restore the archived files to ``folder`` with their content unchanged, and return the folder.

    Files are named ``<file_id>_<file_name>`` to preserve their order and avoid name collisions. A name
    that is not safe on every file system is replaced with ``file.csv``.
    """
    safe_name = F.when(
        F.col("file_name").rlike(r"^[\w.-]{1,196}\.csv\z"), F.col("file_name")
    ).otherwise("file.csv")
    output_name = F.concat_ws("_", "file_id", safe_name)
    write_files(
        archive.select(output_name.alias("name"), F.col("file_bytes").alias("content")),
        folder,
    )
    return folder
