"""Timeliness and completeness checks for feed deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmart.functions.periods import day_of
from tillmart.functions.rules import first_matching_rule
from tillmart.schema import LINE_COLUMNS
from tillmart.warehouse.mark import EMPTY_MARK, as_time

# Approximate standard deviation of the square root of a Poisson count, regardless of its mean.
_MIN_SCALE = 0.5

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826

# A duplicated delivery has half the usual ratio of distinct lines.
_DUPLICATE_DELIVERY_THRESHOLD = 0.6


def count_late_invoices(sales: DataFrame) -> DataFrame:
    """Count the new invoices in each delivery dated before or at the high-water mark of earlier deliveries."""
    first_seen = sales.groupBy("invoice_no").agg(
        F.min(F.struct("delivered_on", "invoice_date")).alias("first")
    )
    invoices = first_seen.select("first.*")
    # One row per calendar day, so the unpartitioned window stays small.
    prior_days_window = Window.orderBy("delivered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        invoices.groupBy("delivered_on")
        .agg(F.max("invoice_date").alias("latest"))
        .select(
            "delivered_on",
            F.coalesce(
                F.max("latest").over(prior_days_window), as_time(EMPTY_MARK)
            ).alias("mark"),
        )
    )
    invoice_date = F.col("invoice_date")
    watermark = F.col("mark")
    return (
        invoices.join(F.broadcast(watermarks), "delivered_on")
        .groupBy("delivered_on", "mark")
        .agg(
            F.count("*").alias("new_invoices"),
            F.count_if(invoice_date < watermark).alias("late_invoices"),
            F.count_if(invoice_date == watermark).alias("tied_invoices"),
            F.max(F.datediff("delivered_on", day_of("invoice_date"))).alias(
                "max_delay_days"
            ),
        )
    )


def compute_delivery_volumes(
    lines: DataFrame,
    lookback_weeks: int = 8,
    low_threshold: float = 2.75,
    high_threshold: float = 4,
) -> DataFrame:
    """Compare line and invoice counts with their baselines for every day from the first delivery to the last.

    The baseline is the median for the same weekday over the previous ``lookback_weeks``. ``status`` is the first match:
    missing, if nothing arrived on a weekday that usually has lines; doubled, if about half the lines are duplicates;
    low or high, if the line or invoice z-score is below ``-low_threshold`` or above ``high_threshold``; otherwise
    normal. A few large invoices often inflate a day's volume, so the upper threshold is more tolerant.
    """
    hash_counts = lines.groupBy(
        "delivered_on", "invoice_no", F.xxhash64(F.to_json(F.struct(*LINE_COLUMNS)))
    ).count()
    # From here on there is one row per calendar day.
    delivery_counts = hash_counts.groupBy("delivered_on").agg(
        F.sum("count").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum(F.col("count") - 1).alias("repeated_lines"),
    )
    day = F.col("delivered_on")
    range_end = F.coalesce(F.date_sub(F.lead(day).over(Window.orderBy(day)), 1), day)
    daily_counts = delivery_counts.withColumn("until", range_end).withColumn(
        "day", F.explode(F.sequence(day, "until"))
    )
    daily_counts = daily_counts.selectExpr(
        "day AS delivered_on",
        *(
            f"IF(day = delivered_on, {name}, 0) AS {name}"
            for name in delivery_counts.columns[1:]
        ),
    )
    for metric in ("line", "invoice"):
        daily_counts = _with_z_score(daily_counts, metric, lookback_weeks)
    duplicate_ratio = F.try_divide("repeated_lines", "line_count")
    baseline_ratio = F.coalesce(
        F.percentile(duplicate_ratio, 0.5).over(_same_weekday_window(lookback_weeks)),
        F.lit(0),
    )
    status = first_matching_rule(
        {
            "missing": F.expr("line_count = 0 AND usual_lines > 0"),
            "doubled": 1 - duplicate_ratio
            <= _DUPLICATE_DELIVERY_THRESHOLD * (1 - baseline_ratio),
            "low": F.least("line_z", "invoice_z") < -low_threshold,
            "high": F.greatest("line_z", "invoice_z") > high_threshold,
        }
    )
    metric_columns = (
        "line_count",
        "usual_lines",
        "invoice_count",
        "usual_invoices",
        "repeated_lines",
    )
    return daily_counts.select(
        "delivered_on", *metric_columns, status.otherwise("normal").alias("status")
    )


def _same_weekday_window(lookback_weeks: int) -> WindowSpec:
    return (
        Window.partitionBy(F.weekday("delivered_on"))
        .orderBy("delivered_on")
        .rowsBetween(-lookback_weeks, -1)
    )


def _with_z_score(
    daily_counts: DataFrame, metric: str, lookback_weeks: int
) -> DataFrame:
    """Add the baseline line or invoice count and ``<metric>_z``, the robust z-score of each day's count.

    To adjust for seasonality, the baseline is scaled by the median actual-to-baseline ratio of the previous seven days.
    A square-root transform stabilises the variance between high- and low-volume days.
    """

    def trailing_median(num_days: int, value: Column) -> Column:
        return F.percentile(value, 0.5).over(
            Window.orderBy("delivered_on").rowsBetween(-num_days, -1)
        )

    count = F.col(f"{metric}_count")
    baseline = F.col(f"usual_{metric}s")
    residual = F.col("gap")
    seasonal_factor = F.coalesce(
        trailing_median(7, F.try_divide(F.nullifzero(count), baseline)), F.lit(1)
    )
    mad = F.coalesce(
        trailing_median(7 * lookback_weeks, F.when(baseline > 0, F.abs(residual))),
        F.abs(residual),
    )
    return (
        daily_counts.withColumn(
            f"usual_{metric}s",
            F.percentile(count, 0.5).over(_same_weekday_window(lookback_weeks)),
        )
        .withColumn("gap", F.sqrt(count) - F.sqrt(baseline * seasonal_factor))
        .withColumn(
            f"{metric}_z",
            residual / F.greatest(_MAD_SCALE_FACTOR * mad, F.lit(_MIN_SCALE)),
        )
    )
