"""The load jobs: load processed tables into the warehouse, or use them to update existing rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.frames import union_with_label
from tillmart.schema import Tables
from tillmart.sources.processed import read_processed
from tillmart.warehouse.amend import merge_dimension, replace_resent_items
from tillmart.warehouse.load import LoadResult, load_batch
from tillmart.warehouse.tables import Warehouse
from tillmart.warehouse.target import LoadTarget


def run_load(
    processed_dir: str,
    target: LoadTarget,
    *,
    by_mark: bool = True,
    read: Callable[[SparkSession, str], Tables] = read_processed,
) -> LoadResult:
    """Load the four tables in ``processed_dir`` into a ``Warehouse`` or a ``Database``.

    ``read`` is the reader function for the directory. The default reads the CSV tables written by the transform job.
    """
    return load_batch(target, read(target.spark, processed_dir), by_mark=by_mark)


def run_amend(processed_dir: str, warehouse: Warehouse) -> DataFrame:
    """Apply the changes in ``processed_dir`` that a regular load ignores, and return counts per table and action."""
    batch = read_processed(warehouse.spark, processed_dir)
    changes = {
        name: merge_dimension(warehouse, name, batch[name])
        for name in ("customers", "products")
    }
    changes["order_items"] = replace_resent_items(warehouse, batch["order_items"])
    return union_with_label(changes).groupBy("table_name", "action").count()
