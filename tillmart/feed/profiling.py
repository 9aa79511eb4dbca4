"""Profile a table before cleaning: missing values, column widths and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.aggregates import sum_or_zero

# With this many counters, the error of a frequent-items sketch is below 0.1% of its input row count.
SKETCH_COUNTERS = 3000

# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
SKETCH_MERGE_GROUPS = 512


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, casting the values to strings."""
    string_df = df.select(*(F.col(column).cast("string") for column in columns))
    return string_df.unpivot([], list(columns), "column_name", "value")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and rank by null count in a single pass."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.col(column).isNull()).alias(column) for column in df.columns),
    )
    null_counts = totals.unpivot("row_count", df.columns, "column_name", "null_count")
    rank = F.row_number().over(
        Window.partitionBy("row_count").orderBy(F.desc("null_count"), "column_name")
    )
    return null_counts.select(
        "column_name", "row_count", "null_count", rank.alias("null_rank")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts, and its maximum length."""
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    # A placeholder row with a null count keeps each column in the result when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(F.when(F.trim(value) == "", count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0075
) -> DataFrame:
    """Return the values estimated to occur in at least a ``min_support`` fraction of each column's non-null rows.

    Uses fixed-size sketches in a single pass; only the sketches are shuffled. The default threshold finds every
    value that occurs in at least 1% of the rows, and none that occurs in less than 0.5%.
    """
    unpivoted = _unpivot_columns(df, columns).filter("value IS NOT NULL")
    sketches = (
        unpivoted.withColumn(
            "merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {SKETCH_COUNTERS})").alias(
                "sketch"
            ),
            F.count("*").alias("seen"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})").alias("sketch"),
            F.sum("seen").alias("seen"),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {SKETCH_COUNTERS})"))
    return (
        sketches.select(
            "column_name", "seen", estimates.alias("key_value", "estimated_lines")
        )
        .filter(F.col("estimated_lines") >= F.col("seen") * min_support)
        .drop("seen")
    )
