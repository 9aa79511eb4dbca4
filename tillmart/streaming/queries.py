"""Entry points that backfill each streaming job from the tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import SUMMED_QUANTITY_TYPE
from tillmart.sources.dataset import read_archive, read_feed, read_mart, read_staged
from tillmart.sources.storage import make_scratch_folder
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.mart_load import MartLoad
from tillmart.streaming.pairing import OrdersWithItems
from tillmart.streaming.replay import in_any_order, replay, replay_files
from tillmart.streaming.resent import DropResentLines
from tillmart.streaming.totals import (
    DailyRevenue,
    LatestProducts,
    QualityMonitor,
    TopProducts,
)


def stream_csv_ingest(spark: SparkSession, dataset: str) -> DataFrame:
    """Append each CSV file that lands in the drop folder, cleaned and typed, to a table.

    Each file is ingested exactly once, even across restarts. Rejected files are quarantined without stopping the
    stream.
    """
    folder = make_scratch_folder(spark, "stream")
    return replay_files(
        CsvIngest(spark, folder, f"{folder}/drop"), read_archive(spark, dataset)
    ).drop("file_name")


def stream_latest_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain the latest values for each product from lines that arrive out of order.

    A late-arriving line never overwrites newer values, but can fill in a missing description.
    """
    return replay(
        LatestProducts(spark, make_scratch_folder(spark, "stream")),
        read_feed(spark, dataset),
    )


def stream_drop_resent_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Drop lines that duplicate a line delivered 1 to 30 days earlier.

    Re-sent invoices would otherwise be double-counted. Duplicates within a single delivery are kept.
    """
    return replay(
        DropResentLines(spark, make_scratch_folder(spark, "stream")),
        read_feed(spark, dataset),
    )


def stream_daily_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain running revenue by invoice date and country, updated as late lines arrive.

    Uses the price paid and the country on each line. Late data is never dropped.
    """
    return replay(
        DailyRevenue(spark, make_scratch_folder(spark, "stream")),
        read_feed(spark, dataset),
    )


def stream_quality_monitor(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the lines dropped by each cleaning rule, per delivery.

    A spike in any count reveals a broken export on the day it arrives.
    """
    return replay(
        QualityMonitor(spark, make_scratch_folder(spark, "stream")),
        read_feed(spark, dataset),
    )


def stream_orders_with_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Join the staged order headers and items as they arrive on two streams.

    Either side may arrive first, with no limit on the delay. An item is emitted only once its header has arrived.
    """
    staged = read_staged(spark, dataset, "orders", "order_items")
    return replay(
        OrdersWithItems(spark, make_scratch_folder(spark, "stream")),
        *staged.values(),
        schedule=in_any_order,
    )


def stream_top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Maintain a live leaderboard of each country's top products.

    The top three revenue ranks, based on the mart's countries and prices, are republished after each batch.
    """
    job = TopProducts(
        spark,
        make_scratch_folder(spark, "stream"),
        read_mart(spark, dataset, "customers", "products"),
    )
    return replay(job, read_feed(spark, dataset))
