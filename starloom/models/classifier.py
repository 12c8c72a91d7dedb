"""The logistic regression that the churn and the lateness model share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def fit_classifier(examples: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Learn the boolean ``label`` from the SQL expressions ``features``, which must never be null.

    The model comes back as a column expression, so scoring stays in generated code. Without examples of both
    outcomes there is nothing to learn, and every row gets the smoothed share of positive examples.
    """
    values = [F.expr(f"CAST({feature} AS DOUBLE)") for feature in features]
    points = materialize(
        examples.select(
            F.expr(f"CAST({label} AS DOUBLE) AS label"),
            F.array(*values).alias("values"),
        )
    )
    count, positives = points.agg(F.count("*"), F.count_if(F.col("label") > 0)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    learner = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
    model = learner.fit(
        points.select("label", array_to_vector("values").alias("features"))
    )
    log_odds = sum(
        (value * float(weight) for value, weight in zip(values, model.coefficients)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
