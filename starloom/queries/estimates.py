"""Sketch and model entry points. Results are approximate, so tests use error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models.churn import backtest_churn
from starloom.models.forecast import backtest_revenue
from starloom.models.lateness import backtest_lateness
from starloom.models.recommendations import recommend_films
from starloom.models.segments import segment_customers
from starloom.operators.rows import union_with_labels
from starloom.operators.sketches import find_heavy_hitters
from starloom.reports.rentals import estimate_rental_time_quantiles
from starloom.reports.summaries import CustomerReach, PaymentBloomFilter
from starloom.session import create_scratch_folder
from starloom.sources.inputs import read_input, read_inputs

HOT_KEY_MIN_SHARE = 0.01
TRAINING_CUTOFF_DATE = date(2007, 10, 1)
FORECAST_START_DATE = date(2007, 11, 12)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with rollup totals, from stored sketches."""
    reach = CustomerReach(spark, create_scratch_folder(spark, "reach").path)
    reach.add(read_input(spark, data_dir, "stored_sale"))
    return reach.estimates()


def approx_rental_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of rental duration per store."""
    return estimate_rental_time_quantiles(read_input(spark, data_dir, "stored_sale"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, films and stores estimated to account for at least 1% of the fact table's rows."""
    sales = read_input(spark, data_dir, "stored_sale")
    hot_keys = {
        key: find_heavy_hitters(sales, key, HOT_KEY_MIN_SHARE)
        for key in ("customer_id", "film_id", "store_id")
    }
    return union_with_labels(hot_keys, "column_name").withColumnRenamed(
        "row_count", "estimated_rows"
    )


def approx_seen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming payment IDs against a stored Bloom filter of the IDs in the fact table."""
    bloom_filter = PaymentBloomFilter(spark, create_scratch_folder(spark, "seen").path)
    bloom_filter.rebuild(read_input(spark, data_dir, "stored_sale"))
    return bloom_filter.screen(read_input(spark, data_dir, "payment_drop"))


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen films per customer, training on rentals before the cutoff date."""
    return recommend_films(
        read_input(spark, data_dir, "stored_sale"), TRAINING_CUTOFF_DATE
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_input(spark, data_dir, "stored_sale"))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability (no rentals for 60 days after the cutoff) and the actual outcome."""
    return backtest_churn(
        read_input(spark, data_dir, "stored_sale"), TRAINING_CUTOFF_DATE
    )


def late_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-return probability and actual outcome for each rental on or after the cutoff date."""
    return backtest_lateness(
        *read_inputs(spark, data_dir, "stored_sale", "film_snapshot"),
        TRAINING_CUTOFF_DATE,
    )


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per store for the four weeks from ``FORECAST_START_DATE``."""
    return backtest_revenue(
        read_input(spark, data_dir, "stored_sale"), FORECAST_START_DATE
    )
