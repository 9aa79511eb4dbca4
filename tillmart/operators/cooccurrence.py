"""Exact counts of the item pairs that at least ``min_count`` groups share, for groups of any size.

Pairing up all items of each group would be quadratic in the largest group. Three things prevent that
without losing a pair:

* An item in fewer than ``min_count`` groups is in no such pair, and is dropped first.
* Each item is withheld from its ``min_count - 1`` largest oversized groups (prefix filtering,
  Chaudhuri, Ganti and Kaushik 2006). A pair that shares ``min_count`` groups still meets in the
  smallest of them. The withheld groups are then looked up for just the pairs that met.
* What remains of an oversized group is cut into tiles, so a task only ever pairs two short lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.frames import repartition_for_fanout, union_all
from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize

# The number of items in a tile. A group with more is oversized.
TILE_SIZE = 512


def find_frequent_pairs(
    members: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Rows (a, b, together, count_a, count_b), a < b, from the distinct rows (group, item) of ``members``."""
    members = members.toDF("group", "name")
    frequent = members.groupBy("name").count().filter(F.col("count") >= min_count)
    # Numbers are far cheaper to pair up and count than names. Storing them keeps them fixed.
    items = materialize(
        frequent.withColumn("item", F.monotonically_increasing_id()), "frequent-items"
    )
    members = members.join(items, "name").select("group", "item")
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    oversized = materialize(sizes.filter(F.col("size") > tile_size), "oversized-groups")
    if oversized.isEmpty():
        pairs = _count_in_tiles(members.withColumn("tiles", F.lit(1)))
    else:
        pairs = _count_with_oversized_groups(members, oversized, min_count, tile_size)
    return _with_item_names(pairs.filter(F.col("together") >= min_count), items)


def _with_item_names(pairs: DataFrame, items: DataFrame) -> DataFrame:
    for side in "ab":
        named = items.select(
            F.col("item").alias(side), F.struct("name", "count").alias(f"named_{side}")
        )
        pairs = pairs.join(named, side)
    first = F.least("named_a", "named_b")
    second = F.greatest("named_a", "named_b")
    return pairs.select(
        first["name"].alias("a"),
        second["name"].alias("b"),
        "together",
        first["count"].alias("count_a"),
        second["count"].alias("count_b"),
    )


def _count_in_tiles(members: DataFrame) -> DataFrame:
    """Count pairs within groups that are hashed into ``tiles`` tiles each. Two tiles meet in one cell."""
    cell = ("group", "low", "high")
    placed = (
        members.withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
    )
    cells = (
        repartition_for_fanout(placed, *cell)
        .groupBy(*cell)
        .agg(
            F.collect_list(F.expr("IF(tile = low, item, NULL)")).alias("low_items"),
            F.collect_list(F.expr("IF(tile > low, item, NULL)")).alias("high_items"),
        )
    )
    partners = F.expr(
        "IF(low = high, slice(low_items, place + 2, size(low_items)), high_items)"
    )
    return (
        cells.select("*", F.posexplode("low_items").alias("place", "item"))
        .select("item", F.explode(partners).alias("partner"))
        .groupBy(
            F.least("item", "partner").alias("a"),
            F.greatest("item", "partner").alias("b"),
        )
        .agg(F.count("*").alias("together"))
    )


def _count_with_oversized_groups(
    members: DataFrame, oversized: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    crowded = members.join(oversized, "group")
    # The rank limit is applied before the shuffle too, so an item keeps at most min_count rows per task.
    largest_first = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "group")
    )
    withheld = (
        crowded.withColumn("rank", largest_first)
        .filter(F.col("rank") <= min_count)
        .groupBy("item")
        .agg(
            F.collect_list(F.when(F.col("rank") < min_count, F.col("group"))).alias(
                "withheld"
            ),
            (F.count("*") == min_count).alias("has_more"),
        )
    )
    withheld = materialize(withheld, "withheld-groups")
    remaining = (
        crowded.join(withheld, "item")
        .filter("NOT array_contains(withheld, group)")
        .select("group", "item")
    )
    remaining = materialize(remaining, "remaining-members")
    tiles = remaining.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    ordinary = members.join(oversized, "group", "left_anti").withColumn(
        "tiles", F.lit(1)
    )
    met = _count_in_tiles(union_all([ordinary, skew_join(remaining, tiles, "group")]))
    return _add_withheld_counts(met, withheld, remaining, min_count)


def _add_withheld_counts(
    pairs: DataFrame, withheld: DataFrame, remaining: DataFrame, min_count: int
) -> DataFrame:
    """Add to each pair the groups that hold both items but from which at least one was withheld."""

    def questions(holder: str, other: str) -> Column:
        """The groups withheld from one item that might still hold the other among their remaining members."""
        groups = F.when(
            F.col(f"has_more_{other}"),
            F.array_except(f"withheld_{holder}", f"withheld_{other}"),
        )
        asked = F.transform(
            groups,
            lambda group: F.struct(group.alias("group"), F.col(other).alias("item")),
        )
        return F.coalesce(asked, F.array())

    for side in "ab":
        pairs = pairs.join(
            withheld.toDF(side, f"withheld_{side}", f"has_more_{side}"), side, "left"
        )
    withheld_from_both = F.coalesce(
        F.array_size(F.array_intersect("withheld_a", "withheld_b")), F.lit(0)
    )
    asked = (
        pairs.withColumn("together", F.col("together") + withheld_from_both)
        .withColumn("questions", F.concat(questions("a", "b"), questions("b", "a")))
        .filter(F.col("together") + F.size("questions") >= min_count)
        .select("a", "b", "together", F.inline_outer("questions"))
        # Pairs without a question match nothing, but should not all hash to the same partition.
        .withColumn("item", F.coalesce("item", "b"))
    )
    answered = asked.join(
        remaining.withColumn("found", F.lit(True)), ["group", "item"], "left"
    )
    return answered.groupBy("a", "b").agg(
        (F.max("together") + F.count("found")).alias("together")
    )
