"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a DataFrame that is already partitioned by the join key for a join with skewed data.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
    a shuffle. An aggregate on the join key is not reshuffled, which would leave the hot key in a single
    task. Rebalancing this smaller side allows the partition to be split. It can still be broadcast if
    its runtime size is small enough.
    """
    return aggregated.hint("rebalance")


def skew_join(
    skewed: DataFrame,
    aggregated: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to one that was aggregated by the join key."""
    return skewed.join(
        prepare_for_skew_join(aggregated),
        [on] if isinstance(on, str) else list(on),
        how,
    )
