"""Streaming aggregations over the feed, persisted to tables.

No watermarks are used, because late records must always be counted. State is one row per output
key, and partial aggregation runs before each shuffle, so skewed keys add no overhead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.analytics.reports import get_top_ranked_by_country
from tillmart.analytics.sales import compute_product_totals
from tillmart.feed.cleaning import REJECTION_RULES, clean, with_rejection_reason
from tillmart.feed.modelling import DimensionalModel
from tillmart.functions.aggregates import MONEY_TYPE
from tillmart.functions.periods import day_of
from tillmart.schema import PRODUCTS, Tables
from tillmart.sources import storage
from tillmart.streaming.job import StreamJob
from tillmart.streaming.sinks import AppendTable, UpsertTable


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``folder/table`` after each batch."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestProducts(UpsertJob):
    """Maintain the product dimension and each product's last sale time, regardless of arrival order."""

    schema = f"{PRODUCTS.schema}, last_sold_at timestamp_ntz"
    key = PRODUCTS.key

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return DimensionalModel(clean(stream_df)).products(
            F.max("invoice_date").alias("last_sold_at")
        )


class DailyRevenue(UpsertJob):
    """Aggregate line count, units and revenue by invoice day and country, using each line's price and country."""

    schema = f"sale_day date, country string, line_count bigint, units bigint, revenue {MONEY_TYPE}"
    key = ("sale_day", "country")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_day_and_country = clean(stream_df).groupBy(
            day_of("invoice_date").alias("sale_day"), "country"
        )
        return by_day_and_country.agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price"))
            .cast(MONEY_TYPE)
            .alias("revenue"),
        )


class QualityMonitor(UpsertJob):
    """Count the valid lines and the lines rejected by each cleaning rule, per delivery date."""

    schema = ", ".join(
        [
            "delivered_on date",
            *(
                f"{name} bigint"
                for name in ("line_count", "clean_count", *REJECTION_RULES)
            ),
        ]
    )
    key = ("delivered_on",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reason = F.col("reason")
        by_delivery_date = with_rejection_reason(stream_df).groupBy("delivered_on")
        return by_delivery_date.agg(
            F.count("*").alias("line_count"),
            F.count_if(reason.isNull()).alias("clean_count"),
            *(F.count_if(reason == rule).alias(rule) for rule in REJECTION_RULES),
        )


class TopProducts(StreamJob):
    """Track the products in the top three revenue ranks per country, using the mart's countries and prices.

    Joins run per micro-batch because Spark disables adaptive query execution in stateful plans, which
    would also disable skew handling on the customer key. Each batch increments the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str, dimensions: Tables):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        totals_schema = f"country string, stock_code string, revenue {MONEY_TYPE}"
        self.totals = UpsertTable(
            spark,
            f"{folder}/totals",
            totals_schema,
            ("country", "stock_code"),
            combine=F.sum,
        )
        self.boards = AppendTable(
            spark, f"{folder}/leaderboards", f"{totals_schema}, rnk int"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = (
            clean(batch_df)
            .drop("country")
            .join(self.dimensions["customers"], "customer_id")
        )
        batch_totals_df = compute_product_totals(
            sales_df,
            self.dimensions["products"].filter("unit_price IS NOT NULL"),
            "country",
        )
        self.totals.write(
            batch_totals_df.select(
                "country", "stock_code", F.col("revenue").cast(MONEY_TYPE)
            ),
            batch_id,
        )
        if batch_id > self._published():
            self.boards.write(get_top_ranked_by_country(self.totals.read()), batch_id)
            storage.write_marker(
                self.spark, f"{self.boards.folder}/_published-{batch_id}"
            )

    def result(self) -> DataFrame:
        """Return the latest fully written leaderboard."""
        latest_batch_id = self._published()
        return (
            self.boards.with_batch_ids(first=latest_batch_id)
            .filter(F.col("batch_id") == latest_batch_id)
            .drop("batch_id")
        )

    def _published(self) -> int:
        return max(
            storage.list_entry_numbers(self.spark, self.boards.folder, "_published-"),
            default=-1,
        )
