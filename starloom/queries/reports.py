"""Sales, customer and rental reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dedup import drop_conflicting_keys
from starloom.plans import star
from starloom.plans.facts import classify_valid_payments
from starloom.queries.staging import read_sale_sources
from starloom.reports import customers, rentals, sales
from starloom.reports.places import count_entities_by_city
from starloom.session import materialize
from starloom.sources.inputs import read_input, read_inputs


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_sale")


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate existing fact rows and new sales from the lake by month, store country and film rating."""
    snapshots = [f"{name}_snapshot" for name in ("film", "store", "address", "lookup")]
    films, stores, addresses, lookups = read_inputs(spark, data_dir, *snapshots)
    existing_sales = _read_fact(spark, data_dir)
    classified_payments = classify_valid_payments(
        read_sale_sources(spark, data_dir), existing_sales
    )
    new_sales = materialize(
        star.to_fact_sales(classified_payments.where("outcome = 'loaded'"))
    )
    dimensions = {
        "store": star.flatten_stores_from_addresses(stores, addresses, lookups),
        "film": drop_conflicting_keys(
            star.flatten_films(films, lookups), ["film_id", "insert_date"]
        ),
    }
    return sales.sales_by_dimensions(
        existing_sales.unionByName(new_sales),
        dimensions,
        ["year", "month", "store_country", "film_rating"],
    )


def geography_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses, stores and customers per batch and city."""
    locations = star.resolve_geography(
        *read_inputs(spark, data_dir, "address_snapshot", "lookup_snapshot")
    )
    return count_entities_by_city(
        locations, *read_inputs(spark, data_dir, "store_snapshot", "customer_snapshot")
    )


def sales_by_rating_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the film's current rating."""
    return sales.monthly_by_rating(
        *read_inputs(spark, data_dir, "stored_sale", "film_snapshot")
    )


def sales_by_store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by store country and city."""
    locations = star.get_latest_store_locations(
        *read_inputs(
            spark, data_dir, "store_snapshot", "address_snapshot", "lookup_snapshot"
        )
    )
    return sales.monthly_by_store_location(_read_fact(spark, data_dir), locations)


def sales_by_customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer country and city, using both the location at time of sale and the current one."""
    return sales.by_customer_location(
        *read_inputs(spark, data_dir, "stored_sale", "stored_customer")
    )


def sales_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customers by day, month, quarter and year, with a grand total."""
    return sales.calendar_totals(_read_fact(spark, data_dir))


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by weekday and hour for staff planning."""
    return sales.by_weekday_and_hour(_read_fact(spark, data_dir))


def top_films_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by revenue for each category and quarter."""
    return sales.top_films(
        *read_inputs(spark, data_dir, "stored_sale", "film_snapshot", "lookup_snapshot")
    )


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per store, with rolling 7-day totals, month-to-date totals and growth."""
    return sales.store_trend(_read_fact(spark, data_dir))


def film_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign films to ABC classes by cumulative share of revenue."""
    return sales.revenue_classes(_read_fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_read_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return customers.compute_cohort_activity(_read_fact(spark, data_dir))


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments into visits per customer and store."""
    return customers.visits(_read_fact(spark, data_dir))


def next_film_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each film to the next film the same customer rents."""
    return customers.count_film_transitions(_read_fact(spark, data_dir))


def frequent_film_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of films rented together."""
    return customers.find_frequent_film_sets(_read_fact(spark, data_dir))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by shared emails or addresses to find households and duplicates."""
    return customers.cluster_accounts(read_input(spark, data_dir, "customer_snapshot"))


def cross_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the store that owns the disc and the store credited with the payment."""
    return rentals.revenue_by_inventory_and_staff_store(
        read_sale_sources(spark, data_dir)
    )


def late_returns_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late return rate and days late per store and month."""
    return rentals.summarize_late_returns(
        *read_inputs(spark, data_dir, "stored_sale", "film_snapshot")
    )


def discs_on_loan_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's daily checkouts, returns and discs still on loan at end of day."""
    return rentals.daily_rental_activity(_read_fact(spark, data_dir))


def inventory_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time copies are rented out and the number of idle copies, per store and film."""
    return rentals.utilization(
        *read_inputs(spark, data_dir, "rental_drop", "inventory")
    )


def overdue_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals that are overdue as of the latest batch, with the replacement cost at risk."""
    return rentals.overdue(
        *read_inputs(spark, data_dir, "rental_drop", "inventory", "film_snapshot")
    )
