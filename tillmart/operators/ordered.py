"""Skew-resistant window calculations over groups of any size.

A regular window processes an entire group in one task. This module range-partitions rows on
(group, order) instead, splitting a large group into consecutive slices. Window functions run within
each slice, and one summary row per slice carries results forward from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmart.operators.frames import cached, get_shuffle_partitions
from tillmart.sources.storage import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame tagged with slice (range partition) IDs. ``order`` is ascending and unique per ``keys`` group."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def cut(
        cls, frame: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedFrame:
        """Range-partition ``frame``. Boundaries are sampled, so slice IDs are materialized to keep them stable."""
        # Cache the input because sampling scans it once or twice before the shuffle.
        with cached(frame) as rows:
            partitioned = rows.repartitionByRange(
                get_shuffle_partitions(rows), *keys, *order
            )
            sliced = materialize(
                partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
            )
        return cls(sliced, tuple(keys), tuple(order))

    @property
    def by_slice(self) -> DataFrame:
        """The rows with one slice per partition, for use with ``within``. Hash partitioning would cause collisions."""
        return self.rows.repartitionById(
            get_shuffle_partitions(self.rows), SLICE_COLUMN
        )

    @property
    def within(self) -> WindowSpec:
        """Window over the ordered rows of one group within one slice."""
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """Window over the ordered slices of one group, for summaries with one row per group and slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def summarize(self, *aggregates: Column) -> DataFrame:
        return self.rows.groupBy(SLICE_COLUMN, *self.keys).agg(*aggregates)

    def attach(
        self, rows: DataFrame, summary: DataFrame, **window_cols: Column
    ) -> DataFrame:
        """Evaluate ``window_cols`` over ``summary`` and join them to the rows of groups that span multiple slices.

        Rows of single-slice groups get nulls. Each slice boundary splits at most one group, so the
        broadcast contains at most two rows per slice, regardless of the number of groups.
        """
        join_keys = (SLICE_COLUMN, *self.keys)
        split_groups = summary.select(
            F.struct(*join_keys).alias("_part"),
            F.count("*").over(Window.partitionBy(*self.keys)).alias("_parts"),
            *(column.alias(name) for name, column in window_cols.items()),
        ).filter("_parts > 1")
        joined = rows.join(
            F.broadcast(split_groups), F.struct(*join_keys) == F.col("_part"), "left"
        )
        return joined.drop("_part", "_parts")

    def running_sums(self, **amounts: Column) -> DataFrame:
        """For each amount, add its cumulative sum as ``<name>`` and its group total as ``<name>_total``."""
        summary = self.summarize(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        local_cols = {}
        cross_slice_cols = {}
        combined_cols = {}
        for name, amount in amounts.items():
            local_cols[name] = F.sum(amount).over(_cumulative_window(self.within))
            local_cols[f"{name}_total"] = F.sum(amount).over(
                _unbounded_window(self.within)
            )
            cross_slice_cols[f"_{name}_before"] = F.sum(name).over(
                _preceding_window(self.across)
            )
            cross_slice_cols[f"_{name}_total"] = F.sum(name).over(
                _unbounded_window(self.across)
            )
            combined_cols[name] = F.col(name) + F.coalesce(f"_{name}_before", F.lit(0))
            combined_cols[f"{name}_total"] = F.coalesce(
                f"_{name}_total", f"{name}_total"
            )
        rows = self.attach(
            self.by_slice.withColumns(local_cols), summary, **cross_slice_cols
        )
        return rows.withColumns(combined_cols).drop(*cross_slice_cols)

    def last_before(self, name: str, value: Column) -> DataFrame:
        """Add a column ``name`` with the last non-null ``value`` from the preceding rows of the group."""
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        summary = self.summarize(F.max_by(value, sort_key).alias(name))
        local = self.by_slice.withColumn(
            name, F.last(value, ignorenulls=True).over(_preceding_window(self.within))
        )
        previous_slice_value = F.last(name, ignorenulls=True).over(
            _preceding_window(self.across)
        )
        rows = self.attach(local, summary, _carried=previous_slice_value)
        return rows.withColumn(name, F.coalesce(name, "_carried")).drop("_carried")


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lower_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group: for each q, the value at rank ceil(q * n) of the n sorted values.

    ``histogram`` has one row per group and distinct ``value``, with its frequency in the ``count`` column.
    """
    running = SlicedFrame.cut(
        histogram.select(*keys, value, count), keys, [value]
    ).running_sums(reached=F.col(count))

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_rank = (
            F.col("reached") * quantile.denominator
            >= F.col("reached_total") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value)))

    return running.groupBy(*keys).agg(
        *(build_quantile_expr(q).alias(name) for name, q in quantiles.items())
    )
