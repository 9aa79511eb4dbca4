"""Build type 2 slowly changing dimension (SCD2) history from events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.ordered import SLICE_COLUMN, SlicedFrame


def _find_runs(events: SlicedFrame, value: str) -> SlicedFrame:
    """Group consecutive events with the same value into runs, numbered from 1 per key and slice."""
    value_changed = ~F.lag(value).over(events.within).eqNullSafe(F.col(value))
    runs = (
        events.by_slice.withColumn("starts_run", value_changed)
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                events.within.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(SLICE_COLUMN, *events.keys, "run", value)
        .agg(F.min(events.order[0]).alias("valid_from"), F.count("*").alias("events"))
    )
    return replace(events, rows=runs, order=("run",))


def build_version_history(
    events: DataFrame, key: str, value: str, order: Sequence[str]
) -> DataFrame:
    """Return (key, version_no, value, valid_from, valid_to, events) for each maximal run of one non-null value.

    ``order`` is the event time column followed by tie-breakers that make it unique. A hot key's events are
    spread across slices. Runs are detected per slice, then merged where they cross a slice boundary.
    """
    non_null_events = events.select(key, *order, value).filter(
        F.col(key).isNotNull() & F.col(value).isNotNull()
    )
    runs = _find_runs(SlicedFrame.cut(non_null_events, [key], order), value)
    summary = runs.summarize(
        F.count("*").alias("runs"),
        F.min_by(value, "run").alias("first_value"),
        F.max_by(value, "run").alias("last_value"),
        F.min("valid_from").alias("first_time"),
    ).withColumn(
        "goes_on",
        F.lag("last_value")
        .over(runs.across)
        .eqNullSafe(F.col("first_value"))
        .cast("int"),
    )
    segments = runs.attach(
        runs.rows.withColumn("next_run_from", F.lead("valid_from").over(runs.within)),
        summary,
        earlier_versions=F.sum(F.col("runs") - F.col("goes_on")).over(runs.across)
        - F.col("runs"),
        next_slice_from=F.lead("first_time").over(runs.across),
    )
    version_no = (F.col("run") + F.coalesce("earlier_versions", F.lit(0))).alias(
        "version_no"
    )
    return segments.groupBy(key, version_no, value).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by(F.coalesce("next_run_from", "next_slice_from"), SLICE_COLUMN).alias(
            "valid_to"
        ),
        F.sum("events").alias("events"),
    )
