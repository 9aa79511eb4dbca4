"""Named warehouse operations on a dataset folder. Each works on its own copy of the mart."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.frames import run_concurrently, union_with_label
from tillmart.schema import TABLES, union_tables
from tillmart.sources.dataset import read_mart, read_staged
from tillmart.sources.storage import materialize, make_scratch_folder
from tillmart.warehouse import sample
from tillmart.warehouse.database import DATABASE_URL_SETTING, Database
from tillmart.warehouse.refresh import MonthlyRevenueTable


def mart_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Write a deterministic 10% customer sample of the mart and return its customers with order and item counts.

    The sample includes all orders, items and products for each sampled customer, so every report can run on it.
    """
    return sample.customer_row_counts(
        sample.write_sample(
            read_mart(spark, dataset), make_scratch_folder(spark, "sample")
        )
    )
