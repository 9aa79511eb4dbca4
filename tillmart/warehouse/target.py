"""Abstract interface for the storage backends that loads write to."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import TABLES, Table, Tables
from tillmart.warehouse.segments import Keys


class LoadTarget(ABC):
    """A storage backend for the four mart tables. ``root`` is the folder for load records and quarantined rows."""

    def __init__(self, spark: SparkSession, root: str, quantity_type: str):
        self.spark = spark
        self.root = root
        self.quantity_type = quantity_type

    def definition(self, table_name: str) -> Table:
        return TABLES[table_name].with_quantity_type(self.quantity_type)

    @abstractmethod
    def read(self, table_name: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def snapshot(self) -> Tables:
        """Return a snapshot of all tables, isolated from later loads and with no rows orphaned by a load in progress."""

    @abstractmethod
    def append(self, table_name: str, df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table."""

    @abstractmethod
    def row_count(self, table_name: str) -> int:
        """Return a table's row count without reading it into Spark."""

    @abstractmethod
    def latest_order_time(self) -> str | None:
        """Return the maximum ``invoice_date`` as a string without reading the orders into Spark."""

    def locate(self, table_names: Iterable[str], df: DataFrame) -> Keys:
        """Prepare lookup keys from ``df`` so that ``read_near`` calls on several tables can share work."""
        return df

    def read_near(self, table_name: str, lookup_keys: Keys) -> DataFrame:
        """Read the rows whose leading key column matches ``lookup_keys``. The result may include other rows."""
        return self.read(table_name)

    def keys_near(self, table_name: str, lookup_keys: Keys) -> DataFrame:
        """Return the primary key columns of the ``read_near`` result."""
        return self.read_near(table_name, lookup_keys).select(*TABLES[table_name].key)

    def apply_own_rules(self, table_name: str, outcomes_df: DataFrame) -> DataFrame:
        """Mark any additional rows that violate backend-specific constraints as ``unfit``."""
        return outcomes_df
