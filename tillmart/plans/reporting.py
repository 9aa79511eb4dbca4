"""The reporting job: publish the nine standard reports from a single warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.analytics.reports import Reports
from tillmart.functions.aggregates import sum_or_zero
from tillmart.operators.frames import union_with_label
from tillmart.schema import Tables
from tillmart.sources.storage import write_tables
from tillmart.warehouse.target import LoadTarget

# Maps each report to the column summed for its control total, which lets consumers verify their copy is complete.
CONTROL_COLUMNS = {
    "row_counts": "row_count",
    "top_products_qty": "total_qty",
    "revenue_by_country": "revenue",
    "top_customers_revenue": "revenue",
    "monthly_revenue": "revenue",
    "monthly_orders": "orders_count",
    "monthly_aov": "avg_order_value",
    "top3_products_per_country": "revenue",
    "customers_most_orders": "orders_count",
}


def publish_reports(mart: Tables, output_dir: str) -> DataFrame:
    """Write each report to ``output_dir/<report>`` and return the row count and control total of the written data."""
    report_builder = Reports.sharing_order_values(mart)
    reports = {name: getattr(report_builder, name)() for name in CONTROL_COLUMNS}
    totals = {
        name: report.agg(
            F.count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[name])
            .cast("decimal(28,2)")
            .alias("control_total"),
        )
        for name, report in write_tables(
            mart["orders"].sparkSession, reports, output_dir
        ).items()
    }
    return union_with_label(totals, "report")


def run_reports(warehouse: LoadTarget, output_dir: str) -> DataFrame:
    """Publish the reports from a snapshot, so they stay consistent with each other during a concurrent load."""
    return publish_reports(warehouse.snapshot(), output_dir)
