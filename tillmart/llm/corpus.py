"""Helpers for reading corpus tables and passing input columns through operators unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.sources.dataset import table_path

# Composite key that identifies a document within an operator. It is never null and sorts like doc_id.
IDENTITY_COLUMNS = ("doc", "version")

MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset table. A single file may have only one row group, so it is repartitioned across all cores."""
    table = spark.read.parquet(table_path(folder, name))
    if len(table.inputFiles()) == 1:
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def build_identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
    ]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with the whole input row, nested in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``outputs``, replacing any columns of the same name."""
    row = F.col("row")
    for name, column in outputs.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def byte_slices(column: str, step: int, length: int, shortest: int = 1) -> Column:
    """Return an array of slices of ``column``, starting every ``step`` bytes and ``shortest`` to ``length`` bytes long."""
    # Every read of a binary column copies it, so bind it to a lambda variable to read it only once.
    starts = f"sequence(1, length(bytes) - {shortest - 1}, {step})"
    return F.expr(
        f"transform(array({column}), bytes -> transform({starts}, at -> substring(bytes, at, {length})))[0]"
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN components."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))
