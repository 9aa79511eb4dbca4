"""Schemas, keys and column length limits for the flat invoice feed and the four mart tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillmart.operators.frames import union_with_label

# DataFrames keyed by table name: any subset of customers, products, orders and order_items.
Tables = Mapping[str, DataFrame]

# Header names required in every raw file, mapped to their column names.
RAW_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
LINE_COLUMNS = tuple(RAW_COLUMNS.values())

# Feed schema after the file scan. line_id is a line's position in the feed and breaks timestamp ties.
FEED_SCHEMA = (
    "line_id bigint, delivered_on date, invoice_no string, stock_code string, description string, "
    "quantity int, invoice_date string, unit_price string, customer_id bigint, country string"
)

# Archived raw files, one per row.
ARCHIVE_SCHEMA = "file_id bigint, file_name string, file_bytes binary"

# Maximum string length of each warehouse column, in code points.
TEXT_WIDTHS = {"invoice_no": 50, "stock_code": 50, "country": 100, "description": 255}

# Data type for quantities summed across lines, since a sum of 32-bit values can overflow an int.
SUMMED_QUANTITY_TYPE = "bigint"

# Column order for results that union several tables.
UNION_COLUMNS = (
    "table_name",
    "invoice_no",
    "stock_code",
    "customer_id",
    "country",
    "description",
    "unit_price",
    "invoice_date",
    "quantity",
)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the parent table's primary key column of the same name."""

    column: str
    parent: str
    violation: str


@dataclass(frozen=True, eq=False)
class Table:
    """A mart table definition: column types, primary key and foreign keys."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that are not part of the primary key."""
        return tuple(column for column in self.types if column not in self.key)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, followed by ``extra_columns``."""
        cast_exprs = (
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.types.items()
        )
        return df.selectExpr(*cast_exprs, *extra_columns)

    def with_quantity_type(self, kind: str) -> Table:
        """Return this table definition with its ``quantity`` column, if any, set to the integer type ``kind``."""
        if "quantity" not in self.types:
            return self
        return replace(self, types={**self.types, "quantity": kind})


CUSTOMERS = Table(
    "customers", {"customer_id": "bigint", "country": "string"}, ("customer_id",)
)
PRODUCTS = Table(
    "products",
    {"stock_code": "string", "description": "string", "unit_price": "decimal(10,2)"},
    ("stock_code",),
)
ORDERS = Table(
    "orders",
    {"invoice_no": "string", "customer_id": "bigint", "invoice_date": "timestamp_ntz"},
    ("invoice_no",),
    (ForeignKey("customer_id", "customers", "unknown_customer"),),
)
ORDER_ITEMS = Table(
    "order_items",
    {"invoice_no": "string", "stock_code": "string", "quantity": "int"},
    ("invoice_no", "stock_code"),
    (
        ForeignKey("invoice_no", "orders", "unknown_order"),
        ForeignKey("stock_code", "products", "unknown_product"),
    ),
)

# Tables in load order: parents before children.
TABLES = {table.name: table for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# The load order grouped into steps. Tables in the same step do not reference each other.
LOAD_STEPS = (("customers", "products"), ("orders",), ("order_items",))


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Trim the column names of ``df``, raising ``MissingColumnsError`` with any missing ``required`` columns."""
    column_names = [name.strip() for name in df.columns]
    missing = [name for name in required if name not in column_names]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}")
    return df.toDF(*column_names)


def union_tables(tables: Tables) -> DataFrame:
    """Union the tables into one DataFrame with a ``table_name`` column, filling missing columns with null."""
    df = union_with_label(tables)
    columns = df.columns
    return df.select(
        *(c for c in UNION_COLUMNS if c in columns),
        *(c for c in columns if c not in UNION_COLUMNS),
    )
