"""Detect orders that deviate from the customer's baseline in size, value or product mix.

Each order is compared with the customer's other orders. The leave-one-out mean and variance are derived
from per-customer sums, so an outlier cannot inflate its own baseline and a customer's orders never need
to be collected in one partition. Both statistics are shrunk towards the population values, more strongly
for customers with fewer orders, so even a first order has a baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.aggregates import MONEY_TYPE, sum_or_zero
from tillmart.operators.joins import skew_join
from tillmart.schema import Tables
from tillmart.sources.storage import materialize

# SQL expression for each feature. Counts and amounts vary multiplicatively, so they are log-transformed.
FEATURES = {
    "size": "ln(item_count)",
    "volume": "ln(1 + greatest(units, 0))",
    "value": "ln(1 + greatest(revenue, 0))",
    "mix": "unfamiliar_items / item_count",
}

# Weight of the population variance, in orders, when smoothing a customer's variance. Prevents a few
# near-identical orders from making every later one look extreme.
_PRIOR_ORDERS = 10

# Lower bounds for the population's within-customer and between-customer variances.
_MIN_VARIANCE = {"size": 0.1, "volume": 0.1, "value": 0.1, "mix": 0.02}

# Down-weight deviations below the baseline, since any customer occasionally orders a single cheap item.
_NEGATIVE_DEVIATION_WEIGHT = 0.5


def _count_novel_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each order's products that the customer bought in no other order. Orders with none are omitted."""
    return (
        items.join(orders, "invoice_no")
        .groupBy("customer_id", "stock_code")
        .agg(
            F.count("*").alias("times_bought"), F.min("invoice_no").alias("invoice_no")
        )
        .filter("times_bought = 1")
        .groupBy("invoice_no")
        .agg(F.count("*").alias("unfamiliar_items"))
    )


def _build_order_features(mart: Tables) -> DataFrame:
    """Compute totals and features for each order that has a customer and at least one item."""
    items = mart["order_items"]
    orders = mart["orders"].filter("customer_id IS NOT NULL")
    totals = (
        items.join(mart["products"], "stock_code", "left")
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("item_count"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(F.col("quantity") * F.col("unit_price"))
            .cast(MONEY_TYPE)
            .alias("revenue"),
        )
    )
    return (
        orders.join(totals, "invoice_no")
        .join(_count_novel_products(items, orders), "invoice_no", "left")
        .fillna(0, "unfamiliar_items")
        .withColumns(
            {feature: F.expr(expression) for feature, expression in FEATURES.items()}
        )
    )


def _with_normalised_mix(orders: DataFrame) -> DataFrame:
    """Centre ``mix`` within cohorts of similar order count, since every product is novel to a new customer."""
    cohorts = orders.groupBy("customer_id").agg(
        F.floor(2 * F.log2(F.count("*"))).alias("experience")
    )
    orders = skew_join(orders, cohorts, "customer_id")
    # Safe to broadcast: at most 128 rows.
    cohort_means = F.broadcast(
        orders.groupBy("experience").agg(F.avg("mix").alias("usual_mix"))
    )
    return (
        orders.join(cohort_means, "experience")
        .withColumn("mix", F.expr("mix - usual_mix"))
        .drop("experience", "usual_mix")
    )


def _compute_population_stats(
    customer_stats: DataFrame,
) -> dict[str, tuple[float, float, float]]:
    """Return (mean of customer means, within-customer variance, between-customer variance) for each feature."""
    stat_exprs = (
        f"""struct(avg({feature}_sum / orders), var_pop({feature}_sum / orders), avg(1 / orders),
            try_divide(sum({feature}_squares - pow({feature}_sum, 2) / orders), sum(orders - 1)))"""
        for feature in FEATURES
    )
    population_stats = {}
    for feature, row in zip(
        FEATURES, customer_stats.selectExpr(*stat_exprs).first(), strict=True
    ):
        mean, variance_of_means, noise_factor, within_var = (
            value or 0.0 for value in row
        )
        between_var = variance_of_means - noise_factor * within_var
        population_stats[feature] = (
            mean,
            max(within_var, _MIN_VARIANCE[feature]),
            max(between_var, _MIN_VARIANCE[feature]),
        )
    return population_stats


def _z_score(
    feature: str, population_mean: float, within_var: float, between_var: float
) -> Column:
    """Return an order's leave-one-out z-score for ``feature``, relative to the customer's other orders."""
    value = F.col(feature)
    other_orders = F.col("orders") - 1
    prior_orders = within_var / between_var
    other_sum = F.col(f"{feature}_sum") - value
    mean = (other_sum + prior_orders * population_mean) / (other_orders + prior_orders)
    sum_sq_dev = (
        F.col(f"{feature}_squares")
        - value * value
        - other_sum * other_sum / F.greatest(other_orders, F.lit(1))
    )
    variance = (sum_sq_dev + _PRIOR_ORDERS * within_var) / (
        F.greatest(other_orders - 1, F.lit(0)) + _PRIOR_ORDERS
    )
    return (value - mean) / F.sqrt(variance * (1 + 1 / (other_orders + prior_orders)))


def score_orders(mart: Tables) -> DataFrame:
    """Compute an anomaly score for each order that has a customer and at least one item.

    ``<feature>_z`` is the signed z-score, ``score`` is the largest weighted deviation and ``reason`` is its feature.
    """
    orders = _with_normalised_mix(
        materialize(_build_order_features(mart), "order-traits")
    )
    sums = (F.expr(f"sum({feature}) AS {feature}_sum") for feature in FEATURES)
    squares = (
        F.expr(f"sum({feature} * {feature}) AS {feature}_squares")
        for feature in FEATURES
    )
    customer_stats = materialize(
        orders.groupBy("customer_id").agg(
            F.count("*").alias("orders"), *sums, *squares
        ),
        "habits",
    )
    z_scores = orders.join(customer_stats, "customer_id").select(
        *(column for column in orders.columns if column not in FEATURES),
        (F.col("orders") - 1).alias("other_orders"),
        *(
            _z_score(feature, *stats).alias(f"{feature}_z")
            for feature, stats in _compute_population_stats(customer_stats).items()
        ),
    )
    scores = {
        feature: f"greatest({feature}_z, -{_NEGATIVE_DEVIATION_WEIGHT} * {feature}_z)"
        for feature in FEATURES
    }
    top_score = F.greatest(
        *(
            F.expr(f"struct({scores[feature]} AS score, '{feature}' AS reason)")
            for feature in FEATURES
        )
    )
    return z_scores.withColumns(
        {"score": top_score["score"], "reason": top_score["reason"]}
    )


def find_anomalous_orders(mart: Tables, threshold: float = 3.5) -> DataFrame:
    """Return the orders whose score from ``score_orders`` is at least ``threshold``."""
    return score_orders(mart).filter(F.col("score") >= threshold)
