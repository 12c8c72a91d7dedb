"""Rental reports: late returns, overdue rentals, rental activity, inventory utilization and revenue attribution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    EPOCH,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
)
from starloom.functions.money import round_to_cents, total
from starloom.operators.calendar import batch_dates, fill_missing_days
from starloom.operators.dedup import min_row_per_key
from starloom.operators.intervals import covered_length
from starloom.operators.joins import lookup_join
from starloom.operators.rows import filter_not_null
from starloom.plans.facts import SaleSources
from starloom.plans.star import (
    get_latest_rentals,
    get_latest_film_attributes,
    get_valid_payments,
)

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def get_completed_rentals(sales: DataFrame) -> DataFrame:
    """Keep sales with ``return_date`` at or after ``rental_date`` and add the elapsed time as ``micros_out``."""
    returned = sales.where("return_date >= rental_date")
    return returned.withColumn(
        "micros_out", epoch_micros("return_date") - epoch_micros("rental_date")
    )


def compute_late_days(sales: DataFrame, films: DataFrame) -> DataFrame:
    """Compute ``late_days``, rounded up to whole days, for completed rentals of films with a ``rental_duration``."""
    rental_durations = filter_not_null(
        get_latest_film_attributes(films, "rental_duration"), "rental_duration"
    )
    days_rented = f"(micros_out + {MICROS_PER_DAY - 1}) DIV {MICROS_PER_DAY}"
    rentals = lookup_join(
        get_completed_rentals(sales), rental_durations, ["film_id"], "inner"
    )
    return rentals.withColumn(
        "late_days", F.expr(f"greatest({days_rented} - rental_duration, 0)")
    )


def summarize_late_returns(sales: DataFrame, films: DataFrame) -> DataFrame:
    """Compute the count and share of late returns and the total days late, by store and return month."""
    return (
        compute_late_days(sales, films)
        .groupBy(
            "store_id",
            F.year("return_date").alias("year"),
            F.month("return_date").alias("month"),
        )
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr("count_if(late_days > 0) AS late_count"),
            F.expr("sum(late_days) AS late_days"),
        )
        .withColumn("late_share", F.expr("late_count / return_count"))
    )


def estimate_rental_time_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of rental time in hours for each store."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        F.col("micros_out") / MICROS_PER_HOUR,
        list(quantiles.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        get_completed_rentals(sales)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("rentals"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def daily_rental_activity(sales: DataFrame) -> DataFrame:
    """Count daily checkouts and returns per store, with a running balance of discs on loan at the end of each day."""
    completed_rentals = sales.where(
        "store_id IS NOT NULL AND return_date >= rental_date"
    )
    events = completed_rentals.selectExpr(
        "store_id",
        "stack(2, to_date(rental_date), true, to_date(return_date), false) AS (loan_date, leaves)",
    )
    daily_counts = events.groupBy("store_id", "loan_date").agg(
        F.expr("count_if(leaves) AS checkouts"),
        F.expr("count_if(NOT leaves) AS checkins"),
    )
    on_loan = F.sum(F.expr("checkouts - checkins")).over(
        Window.partitionBy("store_id").orderBy("loan_date")
    )
    return fill_missing_days(daily_counts, "loan_date", ["store_id"]).withColumn(
        "on_loan", on_loan
    )


def _get_batch_date_range(rentals: DataFrame) -> tuple[date, date]:
    """Return the first batch date and the day after the last, as a half-open range."""
    batches = batch_dates(rentals) or [EPOCH]
    return batches[0], batches[-1] + timedelta(days=1)


def utilization(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the share of time rented and the number of idle copies per store and film over the batch date range."""
    start, end = (
        (day - EPOCH).days * MICROS_PER_DAY for day in _get_batch_date_range(rentals)
    )
    intervals = filter_not_null(
        get_latest_rentals(rentals), "inventory_id", "rental_date"
    ).select(
        "inventory_id",
        F.greatest(epoch_micros("rental_date"), F.lit(start)).alias("out"),
        F.least(epoch_micros("return_date"), F.lit(end)).alias("back"),
    )
    hours = F.coalesce(F.col("covered") / MICROS_PER_HOUR, F.lit(0.0))
    return (
        inventory.join(
            covered_length(intervals, "inventory_id", "out", "back"),
            "inventory_id",
            "left",
        )
        .groupBy("store_id", "film_id")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(covered IS NULL) AS idle_copies"),
            F.sum(hours).alias("hours_out"),
        )
        .withColumn(
            "utilization",
            F.col("hours_out") / (F.col("copies") * ((end - start) / MICROS_PER_HOUR)),
        )
    )


def overdue(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Return the rentals that are overdue as of the end of the latest batch date, with their replacement costs."""
    _, as_of_date = _get_batch_date_range(rentals)
    open_rentals = get_latest_rentals(rentals).where("return_date IS NULL")
    with_inventory = lookup_join(
        open_rentals,
        inventory.select("inventory_id", "film_id", "store_id"),
        ["inventory_id"],
        "inner",
    )
    enriched = lookup_join(
        with_inventory,
        get_latest_film_attributes(films, "rental_duration", "replacement_cost"),
        ["film_id"],
        "inner",
    )
    # The cutoff is at midnight, so datediff equals the time since checkout rounded up to whole 24-hour days.
    days_overdue = F.datediff(F.lit(as_of_date), F.to_date("rental_date")).cast(
        "long"
    ) - F.col("rental_duration")
    return enriched.where(days_overdue > 0).select(
        "rental_id",
        "customer_id",
        "film_id",
        "store_id",
        F.expr("rental_date + make_dt_interval(rental_duration) AS due_at"),
        days_overdue.cast("int").alias("days_overdue"),
        round_to_cents("replacement_cost").alias("replacement_cost"),
    )


def revenue_by_inventory_and_staff_store(sources: SaleSources) -> DataFrame:
    """Aggregate payments by the store that owns the disc and the credited store, whose staff took the payment."""
    dedup_order = ["batch_date", "payment_date", "amount", "staff_id", "rental_id"]
    payments = get_valid_payments(sources.payments).select("payment_id", *dedup_order)
    lookups = {
        "rental_id": get_latest_rentals(sources.rentals).select(
            "rental_id", "inventory_id"
        ),
        "inventory_id": sources.inventory.selectExpr(
            "inventory_id", "store_id AS owner_store_id"
        ),
        "staff_id": sources.staff.selectExpr(
            "staff_id", "store_id AS credited_store_id"
        ),
    }
    df = min_row_per_key(payments, ["payment_id"], dedup_order)
    for join_key, lookup in lookups.items():
        df = lookup_join(df, lookup, [join_key], "inner")
    return df.groupBy("owner_store_id", "credited_store_id").agg(
        F.count("*").alias("payments"), total("amount").alias("revenue")
    )
