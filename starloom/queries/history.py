"""Entry points for snapshot change detection and SCD Type 2 queries on the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import changes, history
from starloom.operators.calendar import batch_dates
from starloom.operators.changes import SnapshotLink
from starloom.operators.rows import union_with_labels, normalize_strings
from starloom.plans.loading import of_batches
from starloom.plans.repairs import compact_dimension
from starloom.plans.star import flatten_customers, resolve_geography
from starloom.queries.staging import create_warehouse
from starloom.schemas import DIM_CUSTOMER
from starloom.sources.inputs import read_input, read_inputs

_CUSTOMER_SOURCES = ("customer_snapshot", "address_snapshot", "lookup_snapshot")


def _read_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_customer")


def _read_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_inputs(spark, data_dir, *_CUSTOMER_SOURCES)
    latest_batch = batch_dates(snapshots[0])[-1:]
    customers, addresses, lookups = (of_batches(df, latest_batch) for df in snapshots)
    return flatten_customers(customers, resolve_geography(addresses, lookups)).drop(
        "insert_date"
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the latest snapshot that have no identical stored version."""
    stored_versions = normalize_strings(_read_customer_versions(spark, data_dir))
    return changes.changed_rows(
        _read_latest_customers(spark, data_dir), stored_versions, "customer_id"
    )


def changed_rows_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's row hash in the latest snapshot with the hashes of the stored versions."""
    stored_versions = normalize_strings(_read_customer_versions(spark, data_dir))
    return changes.compare_fingerprints(
        _read_latest_customers(spark, data_dir), stored_versions, "customer_id"
    )


def changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per batch, the customers to rebuild because their customer, address, city or country record changed."""
    customers, addresses, lookups = read_inputs(spark, data_dir, *_CUSTOMER_SOURCES)
    join_chain = [
        SnapshotLink(
            "customer",
            customers,
            "customer_id",
            "address_id",
            ["first_name", "last_name", "active"],
        ),
        SnapshotLink(
            "address", addresses, "address_id", "city_id", ["address", "district"]
        ),
        SnapshotLink(
            "city",
            lookups.where("kind = 'city'"),
            "lookup_id",
            "country_id",
            ["lookup_name"],
        ),
        SnapshotLink(
            "country",
            lookups.where("kind = 'country'"),
            "lookup_id",
            None,
            ["lookup_name"],
        ),
    ]
    return changes.changed_entities(join_chain)


def snapshot_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, films and stores removed between snapshots, with the date they reappeared, if any."""
    removals = {}
    for entity in ("customer", "film", "store"):
        snapshots = read_input(spark, data_dir, f"{entity}_snapshot").withColumnRenamed(
            f"{entity}_id", "entity_id"
        )
        removals[entity] = changes.snapshot_removals(snapshots, "entity_id")
    return union_with_labels(removals, "entity")


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer."""
    return history.current_versions(
        _read_customer_versions(spark, data_dir), "customer_id"
    )


def scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity interval and an ``is_current`` flag."""
    return history.validity_intervals(
        _read_customer_versions(spark, data_dir), "customer_id"
    )


def scd2_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the customer version valid as of its payment date."""
    sale_columns = ["payment_id", "payment_date", "customer_id", "sale_amount"]
    sales = read_input(spark, data_dir, "stored_sale").select(*sale_columns)
    versions = _read_customer_versions(spark, data_dir).select(
        "customer_id", "insert_date", "active", "city", "country"
    )
    return history.as_of_join(sales, versions, "customer_id", "payment_date")


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its date, old value and new value."""
    return history.change_log(_read_customer_versions(spark, data_dir), "customer_id")


def scd2_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension with consecutive duplicate versions removed."""
    target = create_warehouse(spark, data_dir).table(
        "dim_customer_compacted", DIM_CUSTOMER, sort_by=["customer_id"]
    )
    return compact_dimension(
        _read_customer_versions(spark, data_dir), "customer_id", target
    )


def scd2_month_end_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and new customers by country as of each month end."""
    versions = _read_customer_versions(spark, data_dir)
    counts = history.month_end_census(
        versions, "customer_id", ["country"], active_customers=F.col("active") == 1
    )
    return counts.withColumnsRenamed(
        {"members": "customers", "newcomers": "new_customers"}
    )
