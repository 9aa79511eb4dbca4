"""The extract job: ingest a directory of raw CSV files and profile its row count and missing values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmart.feed.profiling import profile_nulls
from tillmart.schema import LINE_COLUMNS, RAW_COLUMNS
from tillmart.sources.raw_csv import RawScan
from tillmart.sources.storage import write_tables

log = logging.getLogger(__name__)


def run_extract(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Ingest the files in ``source_dir`` and return the record count and missing value count per column.

    Writes this ``profile``, the raw text ``records``, the ``quarantine`` and the list of rejected files
    (``refused_files``) under ``output_dir``.
    """
    landed = RawScan.of_folder(spark, source_dir).land(output_dir)
    lines = landed.lines.select(*LINE_COLUMNS).toDF(*RAW_COLUMNS)
    outputs = write_tables(
        spark,
        {"profile": profile_nulls(lines), "refused_files": landed.refused_files},
        output_dir,
    )
    if rejected_count := outputs["refused_files"].count():
        log.warning(
            "Refused %d files of %s; see %s/refused_files",
            rejected_count,
            source_dir,
            output_dir,
        )
    log.info(
        "Extracted %d records with the columns %s",
        outputs["profile"].first().row_count,
        lines.columns,
    )
    return outputs["profile"]
