"""Market basket analysis. A basket is the set of products on one invoice, regardless of quantity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.cooccurrence import find_frequent_pairs
from tillmart.operators.frames import repartition_for_fanout
from tillmart.operators.graph import connected_components, page_rank
from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize

# Product pairs that co-occur in fewer baskets than this are treated as noise.
MIN_SHARED_BASKETS = 5


def _pairs(items_df: DataFrame, min_baskets: int) -> DataFrame:
    return find_frequent_pairs(items_df.select("invoice_no", "stock_code"), min_baskets)


def _count_baskets(items_df: DataFrame) -> DataFrame:
    return items_df.agg(F.count_distinct("invoice_no"))


def find_basket_pairs(
    items_df: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    confidence_ab = F.col("together") / F.col("count_a")
    return _pairs(items_df, min_baskets).select(
        F.col("a").alias("code_a"),
        F.col("b").alias("code_b"),
        "together",
        F.col("count_a").alias("baskets_a"),
        F.col("count_b").alias("baskets_b"),
        confidence_ab.alias("confidence_ab"),
        (F.col("together") / F.col("count_b")).alias("confidence_ba"),
        (confidence_ab * _count_baskets(items_df).scalar() / F.col("count_b")).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    items_df: DataFrame, min_baskets: int = 20, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all itemsets found in at least ``min_baskets`` baskets and at least ``min_support`` of all baskets.

    Infrequent products are filtered out before baskets are aggregated for FP-growth. At most
    (mean basket size / ``min_support``) products remain, which bounds the size of even the largest basket.
    """
    min_count = max(
        min_baskets, math.ceil(_count_baskets(items_df).first()[0] * min_support)
    )
    frequent_items_df = materialize(
        items_df.groupBy("stock_code").count().filter(F.col("count") >= min_count),
        "frequent-products",
    )
    baskets = repartition_for_fanout(
        items_df.join(frequent_items_df, "stock_code", "left_semi"), "invoice_no"
    ).groupBy("invoice_no")
    baskets = materialize(
        baskets.agg(F.collect_set("stock_code").alias("items")).select("items"),
        "baskets",
    )
    if basket_count := baskets.count():
        # FP-growth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
        itemsets_df = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    else:
        itemsets_df = baskets.withColumn("freq", F.lit(0).cast("bigint"))
    return itemsets_df.select(
        F.sort_array("items").alias("stock_codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
    )


def product_families(
    items_df: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_jaccard_percent: int = 5,
) -> DataFrame:
    """Return each product with its family's smallest stock code and size.

    A family is a connected component of the co-purchase graph. Two products have an edge if they share at least
    ``min_baskets`` baskets and at least ``min_jaccard_percent`` percent of the baskets containing either.
    """
    union_count = F.col("count_a") + F.col("count_b") - F.col("together")
    edges_df = _pairs(items_df, min_baskets).filter(
        F.col("together") * 100 >= union_count * min_jaccard_percent
    )
    components_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "stock_code"),
        "components",
    )
    families_df = components_df.groupBy("component").agg(
        F.min("stock_code").alias("smallest"), F.count("*").alias("size")
    )
    return (
        items_df.select("stock_code")
        .distinct()
        .join(skew_join(components_df, families_df, "component"), "stock_code", "left")
        .select(
            "stock_code",
            F.coalesce("smallest", "stock_code").alias("family_code"),
            F.coalesce("size", F.lit(1)).alias("family_size"),
        )
    )


def product_centrality(
    items_df: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute PageRank to within 1% on the co-purchase graph, weighting edges by shared basket count."""
    edges_df = _pairs(items_df, min_baskets).select(
        "a", "b", F.col("together").alias("weight")
    )
    return page_rank(edges_df).withColumnRenamed("node", "stock_code")
