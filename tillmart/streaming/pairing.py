"""Stream-stream join of order headers and items."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.schema import ORDER_ITEMS, ORDERS
from tillmart.streaming.job import StreamJob
from tillmart.streaming.sinks import AppendTable

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_PAIRS_SCHEMA = f"{ORDER_ITEMS.schema}, customer_id bigint, invoice_date timestamp_ntz"


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class OrdersWithItems(StreamJob):
    """Join each distinct item to each distinct header of its invoice, appending the result once both arrive.

    The join is salted: an invoice's items are spread over ``num_salts`` state partitions, and its header
    is replicated to each of them. ``num_salts`` must not change while a checkpoint is in use.
    ``state_partitions`` is fixed on the first run and defaults to one per core.

    By default either side may arrive arbitrarily late, so all rows stay in the on-disk state store.
    ``patience`` sets a watermark delay (e.g. "60 days") and requires an ``arrived_at`` timestamp on both
    streams. Rows then match only if they arrive within that interval of each other, and are evicted from
    state afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_salts: int = 16,
        patience: str | None = None,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder)
        self.settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            # Use one state store per partition for the join instead of four.
            "spark.sql.streaming.join.stateFormatVersion": "3",
            "spark.sql.shuffle.partitions": str(
                state_partitions or spark.sparkContext.defaultParallelism
            ),
        }
        self.salts = num_salts
        self.patience = patience
        self.pairs = AppendTable(spark, f"{folder}/pairs", _PAIRS_SCHEMA)

    def transform(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        headers = self._once(orders, ORDERS.columns).withColumn(
            "salt", F.explode(F.lit(list(range(self.salts))))
        )
        item_salt = F.pmod(F.hash("stock_code", "quantity"), self.salts)
        items = self._once(items, ORDER_ITEMS.columns).withColumn("salt", item_salt)
        join_condition = (
            "header.invoice_no = item.invoice_no AND header.salt = item.salt"
        )
        if self.patience:
            max_delay = f"INTERVAL '{self.patience}'"
            join_condition += f" AND item.arrived_at BETWEEN header.arrived_at - {max_delay} AND header.arrived_at + {max_delay}"
        joined_df = items.alias("item").join(
            headers.alias("header"), F.expr(join_condition)
        )
        return joined_df.select(
            "item.invoice_no", "stock_code", "quantity", "customer_id", "invoice_date"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _once(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        df = _deduplicate_within_batches(df.filter("invoice_no IS NOT NULL"))
        if self.patience:
            return df.withWatermark(
                "arrived_at", self.patience
            ).dropDuplicatesWithinWatermark(list(columns))
        return df.dropDuplicates(list(columns))
