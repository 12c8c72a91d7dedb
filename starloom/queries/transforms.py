"""Individual ETL transformations, each applied to all batches without writing to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.functions import dates
from starloom.operators import calendar, changes, rows
from starloom.plans import star
from starloom.plans.dimensions import get_transaction_timestamps
from starloom.plans.facts import classify_valid_payments
from starloom.queries.staging import read_sale_sources
from starloom.session import materialize
from starloom.sources.inputs import empty_dataframe, read_input, read_inputs


def _read_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.resolve_geography(
        *read_inputs(spark, data_dir, "address_snapshot", "lookup_snapshot")
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payment columns used by the fact table and rename them to match its schema."""
    column_mapping = {
        "payment_id": "payment_id",
        "customer_id": "customer_id",
        "payment_date": "payment_date",
        "amount": "sale_amount",
        "batch_date": "insert_date",
    }
    return rows.project_rename(
        star.cast_payment_amounts(read_input(spark, data_dir, "payment_drop")),
        column_mapping,
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental rows with a non-null ``return_date``."""
    return rows.filter_not_null(
        read_input(spark, data_dir, "rental_drop"), "return_date"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payment rows that contain a null or NaN."""
    return rows.drop_incomplete(read_input(spark, data_dir, "payment_drop"))


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest rental batch date to the undated inventory extract as ``insert_date``."""
    inventory, rentals = read_inputs(spark, data_dir, "inventory", "rental_drop")
    return rows.add_insert_date(
        inventory, max(calendar.batch_dates(rentals), default=dates.EPOCH)
    )


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment rows whose ``payment_id`` is not in the fact table."""
    payments, sales = read_inputs(spark, data_dir, "payment_drop", "stored_sale")
    return changes.filter_new_keys(
        payments,
        changes.prune_by_key_range(sales, payments, "payment_id"),
        ["payment_id"],
    )


def union_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the payment, rental and return timestamps of all complete source rows into one column."""
    return get_transaction_timestamps(
        *read_inputs(spark, data_dir, "payment_drop", "rental_drop")
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates in each batch."""
    return calendar.distinct_dates(union_dates(spark, data_dir), keep=["batch_date"])


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sale's three foreign keys to the date dimension."""
    keys = [
        dates.date_key(f"{role}_date").alias(f"{role}_datekey")
        for role in ("payment", "rental", "return")
    ]
    return read_input(spark, data_dir, "stored_sale").select(
        "payment_id", "payment_date", *keys
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes from each sale's payment date."""
    sales = read_input(spark, data_dir, "stored_sale").select(
        "payment_id", "payment_date"
    )
    return sales.withColumns(dates.calendar_attributes("payment_date"))


def dim_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each batch's films with language and category names, returning one row per film and category."""
    return star.flatten_films(
        *read_inputs(spark, data_dir, "film_snapshot", "lookup_snapshot")
    ).distinct()


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each batch's stores with their address, city and country."""
    return star.flatten_stores_from_addresses(
        *read_inputs(
            spark, data_dir, "store_snapshot", "address_snapshot", "lookup_snapshot"
        )
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each batch's customers with their address, city and country."""
    return star.flatten_customers(
        read_input(spark, data_dir, "customer_snapshot"),
        _read_geography(spark, data_dir),
    )


def cached_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and customer locations per batch, materializing the geography lookup once for both joins."""
    stores, customers = read_inputs(
        spark, data_dir, "store_snapshot", "customer_snapshot"
    )
    geography = materialize(_read_geography(spark, data_dir))
    entities = {
        "store": star.flatten_stores(stores, geography).withColumnRenamed(
            "store_id", "entity_id"
        ),
        "customer": star.flatten_customers(customers, geography).withColumnRenamed(
            "customer_id", "entity_id"
        ),
    }
    return rows.union_with_labels(entities, "entity").select(
        "entity", "entity_id", "city", "country", "insert_date"
    )


def fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact rows for each batch, including any that were already loaded."""
    classified = classify_valid_payments(
        read_sale_sources(spark, data_dir), empty_dataframe(spark, schemas.FACT_SALE)
    )
    return star.to_fact_sales(classified.where("NOT conflict"))
