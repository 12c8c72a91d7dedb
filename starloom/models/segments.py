"""Customer segmentation with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import in_deterministic_order
from starloom.reports.customers import compute_customer_value
from starloom.session import run_in_parallel, materialize

_FEATURES = ("double(recency_days)", "ln(1 + frequency)", "ln(1 + greatest(spend, 0))")


def segment_customers(
    sales: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Add a ``segment`` to ``compute_customer_value``, clustering on standardised recency, log frequency and log spend.

    K-means can converge to a poor local optimum, so it is run with ``n_init`` seeds and the lowest-cost model is kept.
    """
    customers = materialize(
        in_deterministic_order(compute_customer_value(sales), "customer_id")
    )
    stats = customers.agg(
        *[
            F.expr(f"array(avg({feature}), stddev_pop({feature}))")
            for feature in _FEATURES
        ]
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", F.lit(0))
    z_scores = [
        (F.expr(feature) - mean) / std if std else F.lit(0.0)
        for feature, (mean, std) in zip(_FEATURES, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*z_scores)))
    params = {"k": n_segments, "maxIter": 40, "tol": 0.01, "predictionCol": "segment"}
    estimators = [KMeans(seed=seed, **params) for seed in range(n_init)]
    models = run_in_parallel(
        sales.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
