"""A materialized monthly revenue report, refreshed incrementally after each load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.analytics.reports import Reports
from tillmart.functions.aggregates import MONEY_TYPE
from tillmart.operators.frames import union_all
from tillmart.schema import Tables
from tillmart.sources.storage import materialize, overwrite
from tillmart.warehouse.tables import Warehouse


def _order_month() -> Column:
    """Return the month of ``invoice_date`` as a ``yyyy-MM`` string."""
    return F.expr("left(string(invoice_date), 7)")


@dataclass(frozen=True)
class MonthlyRevenueTable:
    """The revenue report stored in ``folder/monthly_revenue``, partitioned by month."""

    warehouse: Warehouse
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/monthly_revenue"

    def read(self) -> DataFrame:
        revenue_df = self.warehouse.spark.read.schema(
            f"revenue {MONEY_TYPE}, month_start date"
        ).parquet(self.path)
        return revenue_df.select("month_start", "revenue")

    def rebuild(self) -> None:
        """Rebuild the full report and save the items with no matching product. Loads never add such items."""
        mart = self.warehouse.snapshot()
        unpriced_df = mart["order_items"].join(
            mart["products"], "stock_code", "left_anti"
        )
        overwrite(unpriced_df, f"{self.folder}/unpriced_items")
        self._write(mart, "static")

    def refresh(self, inserted: Tables) -> None:
        """Overwrite only the month partitions affected by a load's ``inserted`` rows.

        Affected months are recomputed rather than incremented, so the refresh is idempotent. Only segments
        containing those months' orders and their items are read.
        """
        warehouse = self.warehouse
        months = self._affected_months(inserted)
        dated_segments = (seg for seg in warehouse.segments("orders") if seg.latest)
        segments = [
            seg
            for seg in dated_segments
            if any(seg.earliest[:7] <= month <= seg.latest[:7] for month in months)
        ]
        orders_df = materialize(
            warehouse.read_segments("orders", segments).filter(
                _order_month().isin(months)
            ),
            "orders",
        )
        # Without the rebalance hint, the per-invoice aggregation would prevent this join from splitting skewed partitions.
        items_df = (
            warehouse.read_near("order_items", orders_df)
            .join(orders_df, "invoice_no", "left_semi")
            .hint("rebalance")
        )
        dimensions = {
            table_name: warehouse.read(table_name)
            for table_name in ("customers", "products")
        }
        self._write(
            {**dimensions, "orders": orders_df, "order_items": items_df}, "dynamic"
        )

    def _affected_months(self, inserted: Tables) -> list[str]:
        """Return the months with new orders, new order items, or existing items whose product was just inserted."""
        unpriced_df = self.warehouse.spark.read.parquet(f"{self.folder}/unpriced_items")
        newly_priced_df = unpriced_df.join(
            inserted["products"], "stock_code", "left_semi"
        )
        affected_keys_df = union_all(
            [inserted["orders"], inserted["order_items"], newly_priced_df]
        ).select("invoice_no")
        orders_df = self.warehouse.read_near("orders", affected_keys_df).join(
            affected_keys_df.distinct(), "invoice_no", "left_semi"
        )
        return orders_df.agg(F.collect_set(_order_month())).first()[0]

    def _write(self, mart: Tables, overwrite_mode: str) -> None:
        writer = (
            Reports(mart)
            .monthly_revenue()
            .write.option("partitionOverwriteMode", overwrite_mode)
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="month_start")
