"""Customer segmentation using k-means on recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.frames import run_concurrently
from tillmart.sources.storage import materialize

_RFM_COLUMNS = ("recency_days", "orders_count", "revenue")


def _with_scaled_features(activity: DataFrame) -> DataFrame:
    """Add ``features``: ln(1 + x) of each RFM column, standardised over all customers."""
    log_features = [
        F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))
        for column in _RFM_COLUMNS
    ]
    stats = activity.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return activity.withColumn("features", array_to_vector(F.array(*scaled)))


def segment_customers(
    activity: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` label to the output of ``customer_activity``.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    activity = materialize(activity, "customer-activity")
    if activity.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    features = _with_scaled_features(activity)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(features)

    models = run_concurrently(activity.sparkSession, fit, range(num_runs)).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
