"""Predict repeat purchase probability with logistic regression on each customer's order history.

The model is trained on earlier snapshots of all customers, whose outcomes were known before the
prediction date. No data from that date onwards leaks into a feature or a training label.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.analytics.sales import filter_attributable_orders, get_orders_with_revenue
from tillmart.functions.periods import day_of
from tillmart.schema import Tables
from tillmart.sources.storage import materialize

_FEATURES = (
    "ln(recency)",
    "sqrt(recency)",
    "ln(tenure)",
    "ln(earlier_orders)",
    "ln(1 + orders_in_quarter)",
    "ln(1 + orders_in_year)",
    "ln(1 + greatest(revenue, 0) / earlier_orders)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "ln(1 + recency * earlier_orders / (tenure - recency + 30))",
)


def _build_snapshots(
    mart: Tables, as_of: date, horizon_days: int, training_snapshots: int
) -> DataFrame:
    """Compute each customer's metrics and label at ``days_back`` days before ``as_of``, in a single aggregation."""
    offsets = [step * horizon_days for step in range(training_snapshots + 1)]
    orders = (
        filter_attributable_orders(get_orders_with_revenue(mart, "left"))
        .withColumn("days_back", F.explode(F.lit(offsets)))
        .withColumn(
            "age", F.datediff(F.lit(as_of), day_of("invoice_date")) - F.col("days_back")
        )
    )
    metrics = {
        "earlier_orders": "count_if(age > 0)",
        "orders_in_quarter": "count_if(age BETWEEN 1 AND 91)",
        "orders_in_year": "count_if(age BETWEEN 1 AND 365)",
        "recency": "min(age) FILTER (WHERE age > 0)",
        "tenure": "max(age)",
        "revenue": "double(coalesce(sum(revenue) FILTER (WHERE age > 0), 0))",
        "ordered_again": f"bool_or(age <= 0 AND age > -{horizon_days})",
    }
    aggregates = (
        F.expr(expression).alias(name) for name, expression in metrics.items()
    )
    return (
        orders.groupBy("customer_id", "days_back")
        .agg(*aggregates)
        .filter("earlier_orders > 0")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no model object on the executors."""
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_examples):
        # Fall back to the smoothed base rate when the training set is empty or has only one class.
        return F.lit((num_positives + 1) / (num_examples + 2))
    features = [F.expr(feature) for feature in _FEATURES]
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=50).fit(training)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_repeat_purchase(
    mart: Tables, as_of: date, horizon_days: int = 90, *, training_snapshots: int = 4
) -> DataFrame:
    """Predict the ``probability`` of another order within the horizon for customers who ordered before ``as_of``.

    ``ordered_again`` is the outcome recorded in the mart so far, for model evaluation. Training uses
    ``training_snapshots`` snapshots of all customers, 1, 2, ... horizons back; four of 90 days cover each season once.
    """
    snapshots = materialize(
        _build_snapshots(mart, as_of, horizon_days, training_snapshots),
        "customer-snapshots",
    )
    probability = _fit(snapshots.filter("days_back > 0")).alias("probability")
    return snapshots.filter("days_back = 0").select(
        "customer_id", "earlier_orders", "ordered_again", probability
    )
