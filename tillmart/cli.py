"""Run the jobs of the order mart. Folders may be on any file system that Spark can reach."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmart.feed.cleaning import TimestampParser
from tillmart.feed.quarantine import CleanedFeed
from tillmart.functions import parsing
from tillmart.named import discover_queries
from tillmart.plans.audit import run_audit
from tillmart.plans.end_to_end import run_from_files
from tillmart.plans.extract import run_extract
from tillmart.plans.history import read_run_history
from tillmart.plans.load import run_amend, run_load
from tillmart.plans.reporting import run_reports
from tillmart.plans.transform import run_transform
from tillmart.quality.gate import QualityGateError
from tillmart.schema import FEED_SCHEMA, SUMMED_QUANTITY_TYPE, TABLES
from tillmart.session import build_session
from tillmart.sources.processed import read_processed
from tillmart.sources.raw_csv import RefusedFileError
from tillmart.sources.storage import require_path, write_table
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.job import read_parquet_stream
from tillmart.streaming.mart_load import MartLoad
from tillmart.warehouse.database import DATABASE_URL_SETTING, Database
from tillmart.warehouse.load import load_held_back
from tillmart.warehouse.tables import ROWS_PER_SEGMENT, Warehouse
from tillmart.warehouse.target import LoadTarget

log = logging.getLogger(__name__)

TIMESTAMP_PARSERS = {
    "day-first": parsing.day_first_time,
    "any-day-first": parsing.make_timestamp_parser(parsing.DAY_FIRST_FORMATS),
    "month-first": parsing.month_first_time,
    "iso": parsing.iso_time,
}

MAX_DISPLAY_ROWS = 30


def date_layouts(argument: str) -> TimestampParser:
    """Resolve ``--dates`` to a timestamp parser from a preset name or pipe-separated formats."""
    return TIMESTAMP_PARSERS.get(argument) or parsing.make_timestamp_parser(
        argument.split("|")
    )


def _build_target(spark: SparkSession, args: Namespace) -> LoadTarget:
    if args.database:
        return Database.from_settings(
            spark, args.warehouse, quantity_type=SUMMED_QUANTITY_TYPE
        )
    return Warehouse(
        spark,
        args.warehouse,
        quantity_type=SUMMED_QUANTITY_TYPE,
        rows_per_segment=args.segment_rows,
    )


def _open_existing_target(spark: SparkSession, args: Namespace) -> LoadTarget:
    """Open a target that must exist, so a mistyped path cannot create an empty warehouse that passes all checks."""
    require_path(spark, args.warehouse)
    return _build_target(spark, args)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the raw CSV files and report their shape and missing values."""
    return run_extract(spark, args.source, args.output)


def transform(spark: SparkSession, args: Namespace) -> None:
    """Clean, model and validate the raw CSV files, and write the four processed tables."""
    run_transform(spark, args.source, args.output, args.dates, strict=args.strict)


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the processed tables into the warehouse."""
    return run_load(
        args.processed, _build_target(spark, args), by_mark=not args.by_key
    ).summary()


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the late-arriving orders and orphan rows deferred by earlier loads."""
    return load_held_back(_open_existing_target(spark, args)).summary()


def amend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update existing customers and products, and replace the items of re-sent invoices."""
    require_path(spark, args.warehouse)
    return run_amend(args.processed, Warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by incremental loads."""
    require_path(spark, args.warehouse)
    warehouse = Warehouse(spark, args.warehouse)
    for table_name in TABLES:
        warehouse.compact(table_name)


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the twelve data quality checks and save the results."""
    layers = {"mart": _open_existing_target(spark, args).snapshot()}
    if args.staged:
        layers["staged"] = read_processed(spark, args.staged)
    return run_audit(spark, layers, args.output)


def reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the nine standard reports."""
    return run_reports(_open_existing_target(spark, args), args.output)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the transform, load, audit and report stages, and record row counts in the warehouse's run history."""
    require_path(spark, args.source)
    target = _build_target(spark, args)
    run_from_files(
        args.source,
        target,
        args.output,
        args.dates,
        strict=args.strict,
        by_mark=not args.by_key,
    )
    run_audit(spark, {"mart": target.snapshot()}, f"{args.output}/audit")
    return run_reports(target, f"{args.output}/reports")


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show row counts per stage for previous runs, most recent first."""
    return read_run_history(_open_existing_target(spark, args)).orderBy(
        "run_no", "table_name", "stage", ascending=[0, 1, 1]
    )


def clean_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a scanned feed into clean and quarantine tables."""
    require_path(spark, args.feed)
    lines = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    return (
        CleanedFeed.store(lines, args.output, args.dates)
        .quarantine()
        .groupBy("reason")
        .count()
    )


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess rows quarantined by clean-feed with different date formats, and release the valid ones."""
    return (
        CleanedFeed(spark, args.output)
        .replay(args.dates)
        .groupBy("old_reason", "outcome")
        .count()
    )


def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Append each new raw CSV file, cleaned and typed, to a table exactly once."""
    job = CsvIngest(spark, args.output, args.source, args.dates)
    job.start(job.new_files(), every=args.every).awaitTermination()


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream invoice lines into the warehouse as new deliveries arrive."""
    job = MartLoad(_build_target(spark, args), args.output, args.dates)
    job.start(
        read_parquet_stream(spark, args.inbox, FEED_SCHEMA), every=args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a dataset folder."""
    result = discover_queries()[args.name](spark, args.dataset)
    return write_table(result, f"{args.save}/{args.name}") if args.save else result


_TARGET_ARGUMENTS = ("warehouse", "--database", "--segment-rows")

_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | None], tuple[str, ...]
] = {
    extract: ("source", "output"),
    transform: ("source", "output", "--dates", "--strict"),
    load: ("processed", *_TARGET_ARGUMENTS, "--by-key"),
    catch_up: _TARGET_ARGUMENTS,
    amend: ("processed", "warehouse"),
    compact: ("warehouse",),
    audit: (*_TARGET_ARGUMENTS, "output", "--staged"),
    reports: (*_TARGET_ARGUMENTS, "output"),
    run: ("source", *_TARGET_ARGUMENTS, "output", "--dates", "--strict", "--by-key"),
    history: _TARGET_ARGUMENTS,
    clean_feed: ("feed", "output", "--dates"),
    replay: ("output", "--dates"),
    stream_files: ("source", "output", "--dates", "--every"),
    stream_load: ("inbox", *_TARGET_ARGUMENTS, "output", "--dates", "--every"),
    query: ("name", "dataset", "--save"),
}

_ARGUMENTS = {
    "source": {"help": "a raw CSV file, or a folder of them"},
    "feed": {"help": "a Parquet table of scanned invoice lines"},
    "processed": {"help": "the output folder of a transform"},
    "inbox": {
        "help": "the folder into which each delivery is moved, as a folder of Parquet files"
    },
    "warehouse": {
        "help": "the folder of the warehouse; with --database, of its load records"
    },
    "output": {"help": "the folder for what the job writes"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(discover_queries()),
        "metavar": "name",
    },
    "dataset": {"help": "a folder with the Parquet tables that the query reads"},
    "--dates": {
        "help": f"how dates are written: {', '.join(TIMESTAMP_PARSERS)}, or layouts such as 'd.M.yyyy[ H:mm]|yyyy/M/d'",
        "type": date_layouts,
        "default": "day-first",
    },
    "--strict": {
        "help": "fail on a file that lacks columns, instead of setting it aside",
        "action": "store_true",
    },
    "--by-key": {
        "help": "also load orders that are not after the high-water mark",
        "action": "store_true",
    },
    "--database": {
        "help": f"use the SQL database that {DATABASE_URL_SETTING} names",
        "action": "store_true",
    },
    "--segment-rows": {
        "help": "rows per segment of a new warehouse",
        "type": int,
        "default": ROWS_PER_SEGMENT,
    },
    "--staged": {"help": "also check this output folder of a transform"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of ending when caught up"
    },
    "--save": {
        "help": "store the whole result as Parquet in this folder, under the query's name"
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if the input is missing or invalid, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    try:
        result = args.job(build_session(f"tillmart {args.job.__name__}"), args)
    except (FileNotFoundError, RefusedFileError, QualityGateError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
