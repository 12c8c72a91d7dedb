"""Customer churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.models.classifier import fit_classifier
from starloom.operators.rows import filter_not_null
from starloom.session import materialize

INACTIVITY_DAYS = 60

# Inactivity is most predictive relative to the customer's own visit rate, so one feature estimates missed visits.
_VISITS_PER_DAY = "visits / (tenure - recency + 30)"
_FEATURES = (
    "ln(recency)",
    "ln(tenure)",
    "ln(visits)",
    "ln(1 + recent_visits)",
    f"ln({_VISITS_PER_DAY})",
    f"least(recency * {_VISITS_PER_DAY}, 8)",
)


def _build_churn_features(
    visit_days: DataFrame, as_of: date, quiet_days: int
) -> DataFrame:
    """Build point-in-time features and the subsequent ``churned`` label for customers seen before ``as_of``."""
    visit_ages = visit_days.select(
        "customer_id", F.datediff(F.lit(as_of), "day").alias("age")
    )
    features = visit_ages.groupBy("customer_id").agg(
        F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
        F.expr("max(age) AS tenure"),
        F.expr("count_if(age > 0) AS visits"),
        F.expr(f"count_if(age BETWEEN 1 AND {quiet_days}) AS recent_visits"),
        F.expr(f"count_if(age BETWEEN {1 - quiet_days} AND 0) = 0 AS churned"),
    )
    return features.where("visits > 0")


def backtest_churn(
    sales: DataFrame, as_of: date, quiet_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return each customer's ``churn_probability`` (no payments for ``quiet_days`` from ``as_of``) and actual outcome.

    The model is trained on a snapshot from ``quiet_days`` earlier, whose labels were known by ``as_of``.
    """
    payments = filter_not_null(sales, "customer_id").select(
        "customer_id", F.to_date("payment_date").alias("day")
    )
    visit_days = materialize(payments.distinct())
    train_df = _build_churn_features(
        visit_days, as_of - timedelta(days=quiet_days), quiet_days
    )
    probability = fit_classifier(train_df, "churned", _FEATURES).alias(
        "churn_probability"
    )
    return _build_churn_features(visit_days, as_of, quiet_days).select(
        "customer_id", "churned", probability
    )
