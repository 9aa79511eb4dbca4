"""Watch the drop folder and append each new CSV file, cleaned and typed, to a table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.feed.cleaning import TimestampParser
from tillmart.feed.intake import IngestionResult
from tillmart.functions.parsing import day_first_time
from tillmart.sources import records
from tillmart.sources.raw_csv import RawScan
from tillmart.sources.storage import materialize, require_path, make_scratch_folder
from tillmart.streaming.job import StreamJob, file_stream_reader
from tillmart.streaming.sinks import AppendTable

_POSITION_SCHEMA = "file_id bigint, file_name string, record_no bigint"
_LINES_SCHEMA = (
    f"{_POSITION_SCHEMA}, invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id bigint, country string"
)
_QUARANTINE_SCHEMA = (
    f"{_POSITION_SCHEMA}, reason string, missing_columns string, record string"
)


class CsvIngest(StreamJob):
    """Ingest CSV files from ``drop_folder`` into the ``lines`` and ``quarantine`` tables.

    The stream contains the lines of new files. Each file is parsed with its own header, and large files are
    read in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        drop_folder: str,
        timestamp_parser: TimestampParser = day_first_time,
    ):
        super().__init__(spark, folder)
        self.drop = drop_folder
        self.read_time = timestamp_parser
        self.empty_files = AppendTable(
            spark, f"{folder}/empty_files", "file_name string"
        )
        self.lines = AppendTable(spark, f"{folder}/lines", _LINES_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def new_files(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return the job's input stream. Files must be fully written before they appear in the drop folder."""
        require_path(self.spark, self.drop)
        reader = file_stream_reader(self.spark).options(
            **records.TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        return records.with_file_metadata(reader.text(self.drop))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        chunks = records.lines_to_chunks(batch_df, self.drop)
        chunks = chunks.unionByName(
            records.empty_file_chunks(self._new_empty_files(batch_id))
        )
        ingestion = IngestionResult.store(
            RawScan.of_pieces(chunks),
            f"{make_scratch_folder(self.spark, 'intake')}/rows",
            self.read_time,
        )
        self.quarantine.write(ingestion.quarantine, batch_id)
        self.lines.write(ingestion.sales, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        """Record and return unreported empty files. They never appear in a batch, so list the folder to find them."""
        reported = self.empty_files.with_batch_ids().filter(f"batch_id < {batch_id}")
        unreported = records.empty_files(self.spark, self.drop).join(
            reported, "file_name", "left_anti"
        )
        new_empty_files = materialize(unreported, "empty-files")
        if not new_empty_files.isEmpty():
            self.empty_files.write(new_empty_files, batch_id)
        return new_empty_files
