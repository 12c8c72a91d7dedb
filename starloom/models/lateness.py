"""Late return prediction at checkout time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import MICROS_PER_DAY
from starloom.models.classifier import fit_classifier
from starloom.operators.joins import lookup_join
from starloom.reports.rentals import compute_late_days
from starloom.session import materialize

_HISTORY_KEYS = ("customer_id", "film_id", "store_id")

# Smoothing strength: each key's mean is shrunk towards the global mean by this many average pseudo-rentals.
_PRIOR_LOANS = 4


def backtest_lateness(sales: DataFrame, films: DataFrame, as_of: date) -> DataFrame:
    """Return ``late_probability`` and the actual ``is_late`` for rentals from ``as_of``, training on earlier returns.

    Features are the allowed rental duration, the weekday, and mean encodings of the log time to return by customer,
    film and store, centred on the global mean. The encodings are leave-one-out to prevent target leakage.
    """
    rentals = materialize(
        compute_late_days(sales, films).select(
            "payment_id",
            "payment_date",
            *_HISTORY_KEYS,
            "rental_duration",
            F.dayofweek("rental_date").alias("weekday"),
            F.expr("late_days > 0 AS is_late"),
            (F.to_date("rental_date") >= as_of).alias("is_scored"),
            F.when(
                F.to_date("return_date") < as_of,
                F.log1p(F.col("micros_out") / MICROS_PER_DAY),
            ).alias("stay"),
        )
    )
    history = rentals.where("stay IS NOT NULL")
    global_mean = history.agg(F.avg("stay")).first()[0] or 0.0
    features = [
        "ln(1 + greatest(rental_duration, 0L))",
        *(f"weekday = {day}" for day in range(2, 8)),
    ]
    features_df = rentals
    for key in _HISTORY_KEYS:
        key_stats = history.groupBy(key).agg(
            F.sum(F.col("stay") - global_mean).alias("_excess"),
            F.count("*").alias("_loans"),
        )
        loo_excess = F.coalesce("_excess", F.lit(0.0)) - F.coalesce(
            F.col("stay") - global_mean, F.lit(0.0)
        )
        loo_count = F.expr("coalesce(_loans - int(stay IS NOT NULL), 0)")
        encoding = F.when(
            F.col("_loans") > 0, loo_excess / (loo_count + _PRIOR_LOANS)
        ).otherwise(0.0)
        features_df = lookup_join(features_df, key_stats, [key], like=rentals)
        features_df = features_df.withColumn(f"{key}_habit", encoding).drop(
            "_excess", "_loans"
        )
        features.append(f"{key}_habit")
    probability = fit_classifier(
        features_df.where("stay IS NOT NULL"), "is_late", features
    ).alias("late_probability")
    return features_df.where("is_scored").select(
        "payment_id", "payment_date", "is_late", probability
    )
