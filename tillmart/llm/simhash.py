"""SimHash fingerprints (Charikar 2002) as a native Spark aggregate.

Counting votes for all 64 bits dominates the cost, so two optimizations are used. Features are batched seven per row
and their hash bits summed with bitwise full adders. Each 64-bit sum also holds two counters, one per 32-bit lane.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES_PER_ROW = 7
_LANE_LOW_BITS_MASK = 1 << 32 | 1

# Assumes every document has fewer than 2**30 features.
_VOTE_BITS = 30


def _full_adder(a: str, b: str, c: str) -> tuple[str, str]:
    """Return SQL expressions for the bitwise sum and carry of three values."""
    return f"({a} ^ {b} ^ {c})", f"(({a} & {b}) | ({c} & ({a} ^ {b})))"


def _bit_counts(hashes: Sequence[str]) -> list[str]:
    """Return SQL counting set bits per position across seven hashes, as bit planes ``ones``, ``twos`` and ``fours``."""
    (first_sum, first_carry), (second_sum, second_carry) = _full_adder(
        *hashes[:3]
    ), _full_adder(*hashes[3:6])
    ones, last_carry = _full_adder(first_sum, second_sum, hashes[6])
    twos, fours = _full_adder(first_carry, second_carry, last_carry)
    return [f"{ones} AS ones", f"{twos} AS twos", f"{fours} AS fours"]


def fingerprints(
    df: DataFrame,
    keys: Sequence[str],
    length_sql: str,
    feature_sql: Callable[[str], str],
) -> DataFrame:
    """Group by ``keys`` and compute the feature count (``features``) and SimHash (``fingerprint``).

    A fingerprint bit is set if it is set in more than half of the features' XXH64 hashes.

    ``length_sql`` is a SQL expression for the number of feature positions in a row. ``feature_sql`` maps a position
    expression to SQL for the feature text, which must be null wherever there is no feature, including past the end.
    """
    feature_cols = [f"feature_{i}" for i in range(_HASHES_PER_ROW)]
    non_null_mask = " | ".join(
        f"if({name} IS NULL, 0, {1 << i})" for i, name in enumerate(feature_cols)
    )
    hashes = (
        f"if({name} IS NULL, 0L, xxhash64({name})) AS {name}" for name in feature_cols
    )
    partial_counts = (
        df.selectExpr(
            "*",
            f"explode(sequence(0, greatest({length_sql} - 1, 0), {_HASHES_PER_ROW})) AS place",
        )
        .selectExpr(
            *keys,
            *(
                f"{feature_sql(f'(place + {i})')} AS {name}"
                for i, name in enumerate(feature_cols)
            ),
        )
        .selectExpr(*keys, f"bit_count({non_null_mask}) AS present", *hashes)
        .selectExpr(*keys, "present", *_bit_counts(feature_cols))
    )

    def build_votes_sql(bit: int) -> str:
        planes = enumerate(("ones", "twos", "fours"))
        return " | ".join(
            f"shiftleft(shiftright({plane}, {bit}) & {_LANE_LOW_BITS_MASK}, {n})"
            for n, plane in planes
        )

    vote_sums = (
        F.expr(f"coalesce(sum({build_votes_sql(bit)}), 0) AS votes_{bit}")
        for bit in range(32)
    )
    totals = partial_counts.groupBy(*keys).agg(
        F.expr("coalesce(sum(present), 0) AS features"), *vote_sums
    )
    # Bias each vote count so that it reaches 2**30 if and only if it is a strict majority.
    bias = F.expr(
        f"({(1 << _VOTE_BITS) - 1} - shiftright(features, 1)) * {_LANE_LOW_BITS_MASK}"
    )
    bits = (
        f"shiftleft(shiftright(votes_{bit} + boost, {_VOTE_BITS}) & {_LANE_LOW_BITS_MASK}, {bit})"
        for bit in range(32)
    )
    return totals.withColumn("boost", bias).selectExpr(
        *keys, "features", f"{' | '.join(bits)} AS fingerprint"
    )
