"""Test sketches against exact results and backtest models on holdout data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models.churn import backtest_churn
from starloom.models.forecast import backtest_revenue, forecast_revenue
from starloom.models.lateness import backtest_lateness
from starloom.models.recommendations import recommend_films
from starloom.queries import estimates, reports_sql
from starloom.reports.summaries import CustomerReach, PaymentBloomFilter
from starloom.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_dir,
    connect_duckdb,
    make_df,
)

CUTOFF = pd.Timestamp(estimates.TRAINING_CUTOFF_DATE)


@pytest.fixture
def sample() -> str:
    return data_dir("sf0.01")


@pytest.fixture(params=["sample", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_fact_sales(input_dir: str) -> pd.DataFrame:
    return connect_duckdb(input_dir).execute("FROM stored_sale").df()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_distinct_customers_is_within_tolerance_at_every_grain(spark, folder):
    exact_sql = """SELECT store_id, date_trunc('month', payment_date)::DATE AS month, count(DISTINCT customer_id)
               FROM stored_sale WHERE customer_id IS NOT NULL AND store_id IS NOT NULL
               GROUP BY CUBE (store_id, month)"""
    expected = {
        (store, month): count
        for store, month, count in connect_duckdb(folder).execute(exact_sql).fetchall()
    }
    estimated = {
        row[:2]: row.customers
        for row in estimates.approx_distinct_customers(spark, folder).collect()
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_customer_reach_add_is_idempotent(spark, awkward_dir, tmp_path):
    reach = CustomerReach(spark, str(tmp_path))
    sales = read_input(spark, awkward_dir, "stored_sale")
    reach.add(sales)
    initial_estimates = to_multiset(reach.estimates())
    reach.add(sales.where("store_id = 1"))
    assert to_multiset(reach.estimates()) == initial_estimates


def test_approx_quantiles_are_within_rank_error(spark, folder):
    sales = read_fact_sales(folder).query("return_date >= rental_date")
    rental_hours = (sales.return_date - sales.rental_date) / pd.Timedelta(hours=1)
    rows = estimates.approx_rental_time_quantiles(spark, folder).collect()
    assert sum(row.rentals for row in rows) == len(sales)
    for store, _, *quantile_estimates in rows:
        store_hours = rental_hours[
            sales.store_id.isna() if store is None else sales.store_id.isin([store])
        ]
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            assert (store_hours < estimate - 1e-9).mean() <= quantile + 0.005
            assert (store_hours <= estimate + 1e-9).mean() >= quantile - 0.005


def test_hot_keys_match_exact_counts_at_frequency_threshold(spark, folder):
    sales, expected = read_fact_sales(folder), []
    for column in ("customer_id", "film_id", "store_id"):
        counts = sales[column].value_counts()
        expected += [
            (column, key, count)
            for key, count in counts.items()
            if 100 * count >= counts.sum()
        ]
    assert to_multiset(estimates.approx_hot_keys(spark, folder)) == to_multiset(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    screened = estimates.approx_seen_payments(spark, folder).toPandas()
    stored_ids = set(read_fact_sales(folder).payment_id)
    is_stored = screened.payment_id.isin(stored_ids)
    assert screened.maybe_stored[is_stored].all()
    assert screened.maybe_stored[~is_stored].sum() <= 0.02 * (~is_stored).sum() + 5


def test_bloom_filter_handles_patterned_ids_and_incremental_batches(spark, tmp_path):
    def make_payment_ids(start: int, end: int):
        return spark.range(start, end).select(F.shiftleft("id", 40).alias("payment_id"))

    bloom_filter = PaymentBloomFilter(spark, str(tmp_path))
    bloom_filter.rebuild(make_payment_ids(-40_000, 40_000))
    assert bloom_filter.add(make_payment_ids(40_000, 60_000))
    assert (
        bloom_filter.screen(make_payment_ids(-40_000, 60_000))
        .where("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        bloom_filter.screen(make_payment_ids(60_000, 160_000))
        .where("maybe_stored")
        .count()
        < 1_000
    )
    assert not bloom_filter.add(make_payment_ids(60_000, 60_001))


def test_recommends_up_to_ten_unseen_films_per_customer(spark, folder):
    train_sales = (
        read_fact_sales(folder)
        .dropna(subset=["customer_id", "film_id"])
        .query("payment_date < @CUTOFF")
    )
    customer_groups = (
        estimates.film_recommendations(spark, folder)
        .toPandas()
        .sort_values("film_rank")
        .groupby("customer_id")
    )
    recommendations = dict(list(customer_groups))
    for customer, seen in train_sales.groupby("customer_id").film_id:
        unseen = set(train_sales.film_id) - set(seen)
        if unseen:
            films = recommendations.pop(customer)
            assert list(films.film_rank) == list(range(1, min(10, len(unseen)) + 1))
            assert films.film_id.is_unique and set(films.film_id) <= unseen
            assert (
                films.score.is_monotonic_decreasing and np.isfinite(films.score).all()
            )
    assert not recommendations


def test_recommendations_outperform_popularity_baseline(spark, sample):
    sales = read_fact_sales(sample).dropna(subset=["customer_id", "film_id"])
    train_pairs, holdout_pairs = (
        set(zip(split.customer_id, split.film_id))
        for _, split in sales.groupby(sales.payment_date >= CUTOFF)
    )
    renter_counts = pd.Series([film for _, film in train_pairs]).value_counts()
    popular_films = sorted(
        renter_counts.index, key=lambda film: (-renter_counts[film], film)
    )
    baseline = {
        (customer, film)
        for customer in {customer for customer, _ in train_pairs}
        for film in [
            film for film in popular_films if (customer, film) not in train_pairs
        ][:10]
    }
    recommended = set(
        to_multiset(
            estimates.film_recommendations(spark, sample).select(
                "customer_id", "film_id"
            )
        )
    )
    assert len(recommended & holdout_pairs) > 1.5 * len(baseline & holdout_pairs)


def test_recommendations_are_independent_of_future_sales_and_row_order(
    spark, awkward_dir
):
    sales = read_input(spark, awkward_dir, "stored_sale")
    as_of = estimates.TRAINING_CUTOFF_DATE
    shuffled_train_sales = sales.where(F.to_date("payment_date") < as_of).repartition(
        5, "payment_id"
    )
    first, second = (
        to_multiset(recommend_films(df, as_of, taste_groups=3))
        for df in (sales, shuffled_train_sales)
    )
    assert first == second


def test_customer_segments_form_compact_clusters(spark, sample):
    segments_df = estimates.customer_segments(spark, sample)
    assert_matches_sql(segments_df.drop("segment"), reports_sql.CUSTOMER_VALUE, sample)
    customers = segments_df.toPandas()
    spend = customers.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [customers.recency_days, np.log1p(customers.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.25 * (features**2).sum()
    )


def test_churn_model_has_correct_labels_and_meets_auc_threshold(spark, sample):
    predictions = estimates.customer_churn_model(spark, sample).toPandas()
    sales = read_fact_sales(sample).dropna(subset="customer_id")
    days_since_cutoff = (sales.payment_date - CUTOFF).dt.days
    existing_ids = set(sales.customer_id[days_since_cutoff < 0])
    retained_ids = set(sales.customer_id[days_since_cutoff.between(0, 59)])
    assert dict(zip(predictions.customer_id, predictions.churned)) == {
        customer: customer not in retained_ids for customer in existing_ids
    }
    assert area_under_curve(predictions.churned, predictions.churn_probability) >= 0.8


def test_late_return_model_meets_auc_threshold(spark, sample):
    predictions = estimates.late_return_model(spark, sample).toPandas()
    assert area_under_curve(predictions.is_late, predictions.late_probability) >= 0.74


def test_return_date_does_not_leak_into_lateness_predictions(spark, awkward_dir):
    sales, films = (
        read_input(spark, awkward_dir, name)
        for name in ("stored_sale", "film_snapshot")
    )
    is_scored = f"rental_date >= '{estimates.TRAINING_CUTOFF_DATE}' AND return_date >= rental_date"
    delayed_sales = sales.withColumn(
        "return_date", F.expr(f"return_date + make_dt_interval(if({is_scored}, 30, 0))")
    )
    baseline, all_late = (
        backtest_lateness(df, films, estimates.TRAINING_CUTOFF_DATE).collect()
        for df in (sales, delayed_sales)
    )
    assert all(row.is_late for row in all_late) and not all(
        row.is_late for row in baseline
    )
    assert {row[:2]: row[3] for row in baseline} == pytest.approx(
        {row[:2]: row[3] for row in all_late}
    )


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, sample):
    forecast = estimates.store_revenue_forecast(spark, sample).toPandas()
    sales = read_fact_sales(sample)
    revenue = (
        sales.groupby([sales.store_id, sales.payment_date.dt.date])
        .sale_amount.sum()
        .to_dict()
    )
    squared_errors = {"model": 0.0, "last week": 0.0, "recent mean": 0.0}
    for store, day, actual, predicted in forecast.itertuples(index=False):
        recent_revenue = [
            revenue.get(
                (store, estimates.FORECAST_START_DATE + timedelta(days=offset)), 0
            )
            for offset in range(-28, 0)
        ]
        predictions = [
            predicted,
            recent_revenue[21 + (day - estimates.FORECAST_START_DATE).days % 7],
            np.mean(recent_revenue),
        ]
        assert float(actual) == pytest.approx(revenue.get((store, day), 0), abs=1e-6)
        for name, prediction in zip(squared_errors, predictions):
            squared_errors[name] += (prediction - float(actual)) ** 2
    assert min(squared_errors, key=squared_errors.get) == "model"


def mean_forecast(spark, revenues: list[float]) -> float:
    """Return the mean 28-day forecast for one store, given daily revenues ending the day before the forecast starts."""
    sale_dates = [
        estimates.FORECAST_START_DATE + timedelta(days=offset)
        for offset in range(-len(revenues), 0)
    ]
    daily_revenue = make_df(
        spark, "sale_date date, revenue double", zip(sale_dates, revenues)
    ).withColumn("store_id", F.lit(1))
    return (
        forecast_revenue(daily_revenue, estimates.FORECAST_START_DATE, 28)
        .agg(F.avg("forecast_revenue"))
        .first()[0]
    )


def test_forecast_trend_increases_smoothly_with_history_length(spark):
    rising_revenue = [1000.0 + 10 * offset for offset in range(-90, 0)]
    mean_28d, mean_55d, mean_56d, mean_90d = (
        mean_forecast(spark, rising_revenue[-history_days:])
        for history_days in (28, 55, 56, 90)
    )
    assert (
        mean_55d == pytest.approx(mean_56d, rel=0.01) and mean_28d < mean_56d < mean_90d
    )


def test_forecast_trend_uses_full_history(spark):
    def make_revenue_with_spike(start: int) -> list[float]:
        return [
            9000.0 if start <= offset < start + 7 else 100.0 for offset in range(350)
        ]

    assert mean_forecast(spark, make_revenue_with_spike(0)) != pytest.approx(
        mean_forecast(spark, make_revenue_with_spike(70)), rel=0.01
    )


@pytest.mark.parametrize(
    ("backtest", "start", "outcome"),
    [
        (backtest_churn, estimates.TRAINING_CUTOFF_DATE, "churned"),
        (backtest_revenue, estimates.FORECAST_START_DATE, "actual_revenue"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, sample, backtest, start, outcome
):
    sales = read_input(spark, sample, "stored_sale")
    with_future, without_future = (
        {row[:-1]: row[-1] for row in backtest(df, start).drop(outcome).collect()}
        for df in (sales, sales.where(F.to_date("payment_date") < start))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (estimates.customer_churn_model, 1),
        (estimates.late_return_model, 1),
        (estimates.customer_segments, 4),
        (estimates.store_revenue_forecast, 1e6),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_dir, model, highest
):
    predictions = [row[-1] for row in model(spark, awkward_dir).collect()]
    assert predictions and all(0 <= prediction <= highest for prediction in predictions)
