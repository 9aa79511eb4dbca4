"""Named queries on the feed of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.feed import (
    audits,
    cleaning,
    dates,
    deliveries,
    prices,
    profiling,
    returns,
)
from tillmart.feed.modelling import DimensionalModel
from tillmart.feed.quarantine import CleanedFeed
from tillmart.functions.parsing import DAY_FIRST_FORMATS, make_timestamp_parser
from tillmart.schema import LINE_COLUMNS
from tillmart.sources.dataset import read_feed, read_mart, read_mart_table
from tillmart.sources.storage import make_scratch_folder


def feed_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each raw column: row, null, blank and distinct counts, and maximum length.

    Returns one row of exact statistics per column, for sizing columns and detecting changes in the source.
    """
    return profiling.profile_columns(read_feed(spark, dataset), LINE_COLUMNS)


def approx_heavy_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the most frequent customers, products, invoices and countries in the raw feed.

    These are the keys that would skew a join. Every value on at least 1% of the lines is returned with an
    estimated count, using fixed memory.
    """
    return profiling.find_heavy_hitters(
        read_feed(spark, dataset),
        ["customer_id", "stock_code", "invoice_no", "country"],
    )


def clean_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Return typed sales, excluding guest purchases, unparseable dates, cancellations and non-positive amounts.

    This is the input to every model built from the feed. Duplicate lines are retained, as are lines without a
    product or country.
    """
    return cleaning.clean(read_feed(spark, dataset))


def rejected_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine each line that cleaning rejects, with the first validation rule it fails.

    Raw values are preserved so that corrections can be requested from the source. The count per reason is
    also stored.
    """
    return cleaning.quarantine_rejected(
        read_feed(spark, dataset), make_scratch_folder(spark, "quarantine")
    )


def quarantine_replay(spark: SparkSession, dataset: str) -> DataFrame:
    """Reprocess quarantined lines with all day-first date formats, and release those that are now valid.

    Returns one row per line rejected by the strict date rule or any other rule, with its new outcome.
    """
    feed = CleanedFeed.store(
        read_feed(spark, dataset), make_scratch_folder(spark, "feed")
    )
    return feed.replay(make_timestamp_parser(DAY_FIRST_FORMATS))


def model_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the customer dimension with each customer's latest known country.

    Lines are ordered by invoice time, then by position in the feed. Null countries are ignored.
    """
    return DimensionalModel(clean_lines(spark, dataset)).customers()


def model_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the product dimension with each product's latest description and latest price.

    The two may come from different lines, since a line without a description still sets the price.
    """
    return DimensionalModel(clean_lines(spark, dataset)).products()


def model_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the order headers, with one customer and one timestamp per invoice.

    If the lines of an invoice conflict, the earliest line takes precedence.
    """
    return DimensionalModel(clean_lines(spark, dataset)).orders()


def model_order_items(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the order items, with the total quantity per invoice and product.

    Duplicate and redelivered lines count towards the total, and cancellations are not subtracted.
    """
    return DimensionalModel(clean_lines(spark, dataset)).order_items()


def date_format_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile the date formats in each delivery to detect dates that are not day-first.

    Cleaning drops month-first dates that are invalid as day-first, and silently misparses the ``ambiguous`` ones.
    """
    return dates.profile_date_formats(read_feed(spark, dataset))


def repaired_dates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the lines that had month-first or ISO dates, with the corrected day-first string.

    Each date is resolved individually, using the format that puts it closest to, but not after, its delivery date.
    """
    repaired = dates.with_repaired_dates(read_feed(spark, dataset)).filter(
        "date_written IS NOT NULL"
    )
    return repaired.select(
        "line_id", "delivered_on", "date_written", "original_date", "invoice_date"
    )


def invoice_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find invoices with conflicting customers or timestamps, or with duplicate lines.

    The order model merges these lines silently. ``repeated_quantity`` is the number of units the duplicates add.
    """
    return audits.find_invoice_conflicts(clean_lines(spark, dataset))


def stock_code_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find stock codes that would collide under a collation that ignores case and trailing spaces.

    Returns one row per variant in the raw feed or the catalogue. Check this before loading into a SQL database.
    """
    return audits.find_stock_code_collisions(
        read_feed(spark, dataset), read_mart_table(spark, dataset, "products")
    )


def late_deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Count each delivery's new invoices dated before the high-water mark, and report the maximum delay.

    A daily incremental load based on the high-water mark would skip the late and tied invoices.
    """
    return deliveries.count_late_invoices(clean_lines(spark, dataset))


def delivery_volumes(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare daily line counts with a baseline to detect missing, truncated and duplicated deliveries.

    The baseline and its spread come from the previous eight weeks. Duplication is detected by the duplicate line ratio.
    """
    return deliveries.compute_delivery_volumes(read_feed(spark, dataset))


def feed_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile the feed with the mart by invoice.

    ``status`` is not_loaded, equal or different. The other columns show whether the header differs and which
    items differ.
    """
    return audits.reconcile(
        clean_lines(spark, dataset), read_mart(spark, dataset, "orders", "order_items")
    )


def repricing_gap(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare monthly revenue at transaction prices with revenue at the latest prices.

    Mart reports value every item at its product's latest price. ``gap`` is that revenue minus the actual revenue.
    """
    return prices.compute_repricing_gap(clean_lines(spark, dataset))


def product_price_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build each product's price history with validity periods (SCD Type 2).

    Reverting to an earlier price creates a new version. ``valid_to`` is null for the current version.
    """
    return DimensionalModel(clean_lines(spark, dataset)).history(
        "stock_code", "unit_price"
    )


def customer_country_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Build each customer's country history with validity periods (SCD Type 2).

    The customer dimension keeps only the latest country, so it attributes all past revenue to that country.
    """
    return DimensionalModel(clean_lines(spark, dataset)).history(
        "customer_id", "country"
    )


def price_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find lines priced above five times, or below one fifth of, their product's median.

    ``sets_latest_price`` flags the urgent cases, which would become the catalogue price and reprice all past
    sales.
    """
    return prices.find_price_outliers(clean_lines(spark, dataset))


def cancellation_matching(spark: SparkSession, dataset: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses.

    Cancellations do not reference the original sale, so the customer's latest prior purchase of the product is used.
    The sale columns are null if there is no match.
    """
    lines = read_feed(spark, dataset)
    return returns.match_cancellations(
        cleaning.clean(lines), cleaning.cancellations(lines)
    )


def returned_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Allocate cancelled units to earlier sales in FIFO order, capped at each sale's quantity.

    Returns one row per affected sale line, with the units ``returned`` and ``kept``.
    """
    lines = read_feed(spark, dataset)
    return returns.allocate_cancellations(
        cleaning.clean(lines), cleaning.cancellations(lines)
    )


def net_revenue_monthly(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute revenue per month and product, net of cancellations.

    Uses transaction prices. A cancellation counts in the month it occurs, so net revenue can be negative.
    """
    return returns.net_revenue(
        cleaning.get_sales_and_cancellations(read_feed(spark, dataset))
    )
