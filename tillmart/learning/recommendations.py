"""Recommend products that a customer has not bought yet, using association rules and popularity.

A product's score for a customer is the fraction of all customers who bought it, plus a boost for
co-occurring above its base rate with the products this customer buys. The top scores are exact
without scoring every customer-product pair: only rule targets and the most popular unpurchased
products can be among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.analytics.baskets import find_basket_pairs
from tillmart.operators.frames import (
    run_concurrently,
    get_shuffle_partitions,
    repartition_for_fanout,
    union_all,
)
from tillmart.operators.joins import skew_join
from tillmart.operators.ordered import SlicedFrame
from tillmart.sources.storage import materialize

# Keep a rule a -> b if at least this fraction of the baskets containing a also contain b.
MIN_CONFIDENCE = 0.05

# Pseudo-count added to each antecedent's basket count, to discount rules with low support.
PRIOR_BASKETS = 10

# Number of future purchases the rules apply to. Higher values favour personalisation over popularity.
EXPECTED_FUTURE_PURCHASES = 6

# A customer's popularity ranks are generated in chunks of this size, which can run in different tasks.
_RANKS_PER_RUN = 10_000

# A customer's candidates get one salt bucket (``lane``) per this many purchased products, to spread them across tasks.
_OWNED_PER_LANE = 2_000

_SCORES_PER_TASK = 1_000_000


def mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Return rules (owned, stock_code, gain), where ``gain`` is smoothed confidence minus the target's base rate."""
    directed_rules = F.array(
        F.expr(
            "struct(code_a AS owned, code_b AS stock_code, baskets_a AS baskets, confidence_ab / lift AS usual)"
        ),
        F.expr(
            "struct(code_b AS owned, code_a AS stock_code, baskets_b AS baskets, confidence_ba / lift AS usual)"
        ),
    )
    confidence = F.col("together") / (F.col("baskets") + PRIOR_BASKETS)
    return (
        find_basket_pairs(purchases)
        .select("together", F.inline(directed_rules))
        .filter((confidence >= MIN_CONFIDENCE) & (confidence > F.col("usual")))
        .select("owned", "stock_code", (confidence - F.col("usual")).alias("gain"))
    )


def _compute_purchase_shares(purchases: DataFrame) -> DataFrame:
    """Return each product's ``share`` of a customer's purchases, with the customer's salt bucket count (``lanes``)."""
    purchase_counts = purchases.groupBy("customer_id", "stock_code").agg(
        F.count("*").alias("times")
    )
    num_buckets = F.ceil(F.count("*") / _OWNED_PER_LANE).alias("lanes")
    totals = purchase_counts.groupBy("customer_id").agg(
        F.sum("times").alias("total"), num_buckets
    )
    counts_with_totals = skew_join(purchase_counts, totals, "customer_id")
    return counts_with_totals.selectExpr(
        "customer_id", "stock_code", "times / total AS share", "lanes"
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Rank products by buyer count, returning (stock_code, place, popularity). ``place`` 1 has the most buyers."""
    buyer_counts = purchased.groupBy("stock_code").agg(
        (-F.count("*")).alias("descending")
    )
    ranking = SlicedFrame.cut(
        buyer_counts, [], ["descending", "stock_code"]
    ).running_sums(place=F.lit(1))
    num_customers = purchased.agg(F.count_distinct("customer_id")).scalar()
    return ranking.select(
        "stock_code",
        "place",
        (-F.col("descending") / num_customers).alias("popularity"),
    )


def _salt_expr(column: str) -> str:
    return f"int(pmod(xxhash64({column}), lanes))"


def _generate_candidate_ranks(purchased: DataFrame, count: int) -> DataFrame:
    """Generate ranks 1 to n + ``count`` for a customer who bought n products, so at least ``count`` are unpurchased."""
    max_ranks = purchased.groupBy("customer_id", "lanes").agg(
        (F.count("*") + count).alias("depth")
    )
    chunks = max_ranks.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_RUN)))
    )
    ranks = F.sequence("first", F.least("depth", F.col("first") + _RANKS_PER_RUN - 1))
    return repartition_for_fanout(chunks, "customer_id", "first").select(
        "customer_id", "lanes", F.explode(ranks).alias("place")
    )


def _collect_rule_targets(
    purchased: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Collect rule targets per purchased product and salt bucket. Arrays are far smaller than one row per target."""
    rules_by_product = (
        rules.join(popularity, "stock_code")
        .groupBy(F.col("owned").alias("product"))
        .agg(
            F.collect_list(F.struct("stock_code", "popularity", "gain")).alias("rules")
        )
    )
    # Fixed-point integers (scaled by 1e9) make the sum order-independent, so ties are stable across runs.
    boosts_sql = (
        "transform(targets.gain, gain -> int(floor(share * gain * 1e9))) AS pulls"
    )
    salt = _salt_expr("rule.stock_code")
    return (
        skew_join(
            purchased.withColumnRenamed("stock_code", "product"),
            rules_by_product,
            "product",
        )
        .selectExpr(
            "*",
            f"explode(if(lanes = 1, array(0), array_distinct(transform(rules, rule -> {salt})))) AS lane",
        )
        .selectExpr(
            "*",
            f"if(lanes = 1, rules, filter(rules, rule -> {salt} = lane)) AS targets",
        )
        .selectExpr(
            "customer_id",
            "lane",
            "targets.stock_code AS codes",
            "targets.popularity AS popularities",
            boosts_sql,
        )
    )


def _build_placeholder_targets(products: DataFrame, popularity: str) -> DataFrame:
    """Build single-product rows with no rule boost, matching the schema of ``_collect_rule_targets``."""
    array_exprs = (
        "array(stock_code) AS codes",
        f"array({popularity}) AS popularities",
        "array(0) AS pulls",
    )
    return products.selectExpr(
        "customer_id", f"{_salt_expr('stock_code')} AS lane", *array_exprs
    )


def _estimate_scoring_partitions(purchased: DataFrame, rules: DataFrame) -> int:
    """Estimate how many partitions are needed for each task to aggregate its scores in memory."""
    target_counts = rules.groupBy(F.col("owned").alias("stock_code")).agg(
        F.count("*").alias("targets")
    )
    products = (
        purchased.groupBy("stock_code")
        .count()
        .join(target_counts, "stock_code", "left")
    )
    # Each purchased product adds two more rows: itself and one popularity candidate.
    num_scores = (
        products.selectExpr("sum(count * (zeroifnull(targets) + 2))").first()[0] or 0
    )
    return max(get_shuffle_partitions(purchased), num_scores // _SCORES_PER_TASK)


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer in ``purchases`` (customer_id, invoice_no, stock_code)."""
    purchases = materialize(
        purchases.select("customer_id", "invoice_no", "stock_code"), "purchases"
    )
    purchased = materialize(_compute_purchase_shares(purchases), "owned-products")
    builders = {
        "rules": lambda: mine_association_rules(purchases),
        "popularity": lambda: _rank_by_popularity(purchased),
    }
    rules, popularity = run_concurrently(
        purchased.sparkSession,
        lambda name: materialize(builders[name](), name),
        builders,
    ).values()
    candidates = union_all(
        [
            _build_placeholder_targets(purchased, "0D").withColumn(
                "is_owned", F.lit(True)
            ),
            _collect_rule_targets(purchased, rules, popularity),
            _build_placeholder_targets(
                _generate_candidate_ranks(purchased, count).join(popularity, "place"),
                "popularity",
            ),
        ]
    )
    # Candidates already include their popularity, so the receiving task can score them and keep only the top ones.
    scored = (
        candidates.repartition(
            _estimate_scoring_partitions(purchased, rules), "customer_id", "lane"
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(codes, popularities, pulls)) AS (stock_code, popularity, pull)",
        )
        .groupBy("customer_id", "lane", "stock_code")
        .agg(
            F.sum("pull").alias("pull"),
            F.max("popularity").alias("popularity"),
            F.count("is_owned").alias("owned"),
        )
        .filter("owned = 0 AND stock_code IS NOT NULL")
        .withColumn(
            "score",
            F.col("popularity") + EXPECTED_FUTURE_PURCHASES * (F.col("pull") / 1e9),
        )
    )
    # The rank limit is also applied before the shuffle, so each task emits at most ``count`` rows per customer.
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    )
    return scored.select(
        "customer_id", rank.alias("rnk"), "stock_code", "score"
    ).filter(F.col("rnk") <= count)
