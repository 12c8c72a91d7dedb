"""Data quality checks on the source tables and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import constraints, rows
from starloom.operators.profile import flag_missing
from starloom.plans import quality
from starloom.plans.marts import dimension_keys
from starloom.queries.staging import create_daily_job
from starloom.schemas import DATED_SOURCES, SOURCE_DOMAINS, STORE_ADDRESS_DOMAINS
from starloom.sources.inputs import read_input, read_inputs


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each batch's addresses to the relational store dimension's types and list the columns that fail to cast."""
    addresses = read_input(spark, data_dir, "address_snapshot")
    distinct_addresses = addresses.select(
        "address_id", "batch_date", *STORE_ADDRESS_DOMAINS
    ).distinct()
    return rows.cast_to_schema(distinct_addresses, STORE_ADDRESS_DOMAINS)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film snapshot rows with missing values, counted by both substring and exact matching."""
    flagged = flag_missing(read_input(spark, data_dir, "film_snapshot")).where(
        "missing_count > 0"
    )
    flag_columns = ["missing_columns", "missing_count", "exact_count"]
    return flagged.select(
        "film_id", "category_id", "batch_date", *flag_columns
    ).distinct()


def nonempty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dated source has at least one row per day."""
    return constraints.daily_row_counts(
        {name: read_input(spark, data_dir, name) for name in DATED_SOURCES}
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source payments that would violate the fact table's primary key."""
    payments = read_input(spark, data_dir, "payment_drop")
    return constraints.primary_key_violations(payments, ["payment_id", "payment_date"])


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment, film and rental IDs that appear in more than one current row."""
    sales, films, rentals = read_inputs(
        spark, data_dir, "stored_sale", "film_snapshot", "rental_drop"
    )
    violations = {
        # Fact rows are distinct if and only if their primary keys are, so read only the key columns.
        "stored_sale": constraints.unique_violations(
            sales.select("payment_id", "payment_date"), "payment_id"
        ),
        "film_snapshot": constraints.unique_violations(
            films, "film_id", current_by="batch_date"
        ),
        "rental_drop": constraints.unique_violations(
            rentals, "rental_id", current_by="batch_date"
        ),
    }
    return rows.union_with_labels(violations, "table_name")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table IDs and dates with no matching dimension row. Load dates are used in place of ``dim_date``."""
    sales = read_input(spark, data_dir, "stored_sale")
    dimensions = read_inputs(
        spark, data_dir, "stored_customer", "film_snapshot", "store_snapshot"
    )
    date_keys = dict.fromkeys(
        ["payment_date", "rental_date", "return_date"], sales.select("insert_date")
    )
    return constraints.foreign_key_violations(
        sales, ["payment_id", "payment_date"], dimension_keys(*dimensions) | date_keys
    )


def star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then count the rows violating each primary and foreign key in the published star schema."""
    job = create_daily_job(spark, data_dir)
    job.catch_up()
    return quality.audit_star(job.mart.tables())


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source values that exceed the length or range limits of the relational warehouse columns."""
    violations = {}
    for name, domains in SOURCE_DOMAINS.items():
        source = read_input(spark, data_dir, name)
        violations[name] = constraints.domain_violations(
            source, domains, key=source.columns[0], by=["batch_date"]
        )
    return rows.union_with_labels(violations, "table_name")


def broken_dimension_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores, customers and films that denormalization would silently drop, and the lookup that failed."""
    snapshots = [
        f"{name}_snapshot"
        for name in ("store", "customer", "film", "address", "lookup")
    ]
    return quality.find_broken_dimension_links(
        *read_inputs(spark, data_dir, *snapshots)
    )


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fact row counts with the same weekday in prior weeks to detect missed or duplicate loads."""
    return quality.detect_volume_anomalies(read_input(spark, data_dir, "stored_sale"))


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that start while the same disc is still recorded as checked out."""
    return quality.find_overlapping_rentals(read_input(spark, data_dir, "rental_drop"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late payments and rental updates arrive in the lake, per batch."""
    event_time_columns = {"payment_drop": "payment_date", "rental_drop": "last_update"}
    events = {
        name: read_input(spark, data_dir, name).select("batch_date", column)
        for name, column in event_time_columns.items()
    }
    return quality.compute_arrival_delays(events)
