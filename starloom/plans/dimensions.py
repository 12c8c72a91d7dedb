"""Idempotent loads for the four dimension tables. Each appends only new rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.calendar import (
    with_date_attributes,
    distinct_dates,
    union_dates,
)
from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.history import mark_new_versions
from starloom.operators.rows import (
    drop_incomplete,
    filter_not_null,
    add_insert_date,
    union_all,
)
from starloom.plans.loading import BatchReport, append_new_rows, of_batches
from starloom.plans.quality import find_broken_film_links
from starloom.plans.star import (
    OPTIONAL_COLUMNS,
    flatten_customers,
    flatten_films,
    flatten_stores,
    resolve_compacted_geography,
)
from starloom.schemas import DATE, ID, TEXT, columns
from starloom.session import run_in_parallel, materialize
from starloom.sources.inputs import empty_dataframe
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.warehouse import Warehouse, append_in_bulk


def build_dim_date_from_sales(sales: DataFrame) -> DataFrame:
    """Build the ``dim_date`` rows referenced by existing facts."""
    return with_date_attributes(
        distinct_dates(
            union_dates([(sales, ["payment_date", "rental_date", "return_date"])])
        )
    )


def get_transaction_timestamps(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return the payment, rental and return timestamps of complete source rows, with their ``batch_date``."""
    sources = [
        (drop_incomplete(payments), ["payment_date"]),
        (drop_incomplete(rentals, OPTIONAL_COLUMNS), ["rental_date", "return_date"]),
    ]
    return union_dates(sources, keep=["batch_date"])


def load_dates(
    warehouse: Warehouse,
    payments: DataFrame,
    rentals: DataFrame,
    batches: Sequence[date],
) -> list[BatchReport]:
    """Append transaction dates missing from ``dim_date``, attributing each to the first batch that contains it."""
    dates = distinct_dates(
        of_batches(get_transaction_timestamps(payments, rentals), batches),
        keep=["batch_date"],
    )
    existing = warehouse.dim_date.read().selectExpr("date", "true AS _known")
    is_first = F.col("batch_date") == F.min("batch_date").over(
        Window.partitionBy("date")
    )
    marked = dates.join(existing, "date", "left").withColumn(
        "is_new", is_first & F.isnull("_known")
    )
    return append_new_rows(
        warehouse.dim_date,
        materialize(add_insert_date(with_date_attributes(marked))),
        batches,
    )


def load_scd2_versions(
    table: StoredTable, snapshots: DataFrame, key: str, batches: Sequence[date]
) -> list[BatchReport]:
    """Append snapshot rows that start a new SCD Type 2 version. Expects one row per key and ``insert_date``."""
    return append_new_rows(
        table, materialize(_marked(table, snapshots, key, batches)), batches
    )


def _marked(
    table: StoredTable, snapshots: DataFrame, key: str, batches: Sequence[date]
) -> DataFrame:
    return mark_new_versions(
        snapshots, table.read(), key, min(batches, default=date.min)
    )


def rejected_films_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "rejected_film", columns(batch_date=DATE, film_id=ID, reason=TEXT), BY_BATCH
    )


def load_films(
    warehouse: Warehouse, films: DataFrame, lookups: DataFrame, batches: Sequence[date]
) -> list[BatchReport]:
    """Append new versions to ``dim_film``.

    A film with conflicting rows in a batch (for example, two categories) has no single version for that date.
    It is written to ``rejected_film``, as are rows with an unknown language or category.
    """
    films = of_batches(films, batches)
    lookups = of_batches(lookups, batches)
    # The rows are distinct, so map-side aggregation before the shuffle would only make them wider.
    deduplicated = deduplicate_by_key(
        flatten_films(films, lookups).repartition("film_id"), ["film_id", "insert_date"]
    )
    non_conflicting = deduplicated.where("NOT conflict").select(*schemas.DIM_FILM.names)
    conflicts = deduplicated.where("conflict").select(
        "film_id", "insert_date", "conflict"
    )
    marked = _marked(warehouse.dim_film, non_conflicting, "film_id", batches)
    classified = materialize(union_all([marked, conflicts], fill_missing=True))
    rejects = union_all(
        [
            classified.where("conflict").selectExpr(
                "insert_date AS batch_date", "film_id", "'conflict' AS reason"
            ),
            find_broken_film_links(films, lookups).selectExpr(
                "batch_date", "film_id", "'no_' || missing_link AS reason"
            ),
        ]
    )
    reports, _ = run_in_parallel(
        warehouse.spark,
        lambda: append_new_rows(
            warehouse.dim_film, classified.where("conflict IS NULL"), batches
        ),
        lambda: rejected_films_table(warehouse).replace_batches(batches, rejects),
    )
    return reports


def load_stores_and_customers(
    warehouse: Warehouse,
    stores: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    lookups: DataFrame,
    batches: Sequence[date],
) -> list[BatchReport]:
    """Append new versions to ``dim_store`` and ``dim_customer``, resolving their shared geography once."""
    geography = materialize(
        resolve_compacted_geography(
            of_batches(addresses, batches), of_batches(lookups, batches)
        )
    )
    flat_stores = flatten_stores(of_batches(stores, batches), geography)
    flat_customers = flatten_customers(of_batches(customers, batches), geography)
    store_reports, customer_reports = run_in_parallel(
        warehouse.spark,
        lambda: load_scd2_versions(
            warehouse.dim_store, flat_stores, "store_id", batches
        ),
        lambda: load_scd2_versions(
            warehouse.dim_customer, flat_customers, "customer_id", batches
        ),
    )
    return store_reports + customer_reports


def load_placeholder_customers(
    warehouse: Warehouse, references: Sequence[DataFrame], customers: DataFrame
) -> DataFrame:
    """Insert a placeholder version with null attributes for each late-arriving customer, and return those customers.

    Each DataFrame in ``references`` has two columns: a customer ID and the date it was referenced. The placeholder
    (inferred member) is effective from the earliest reference, so a rerun inserts nothing.
    """
    all_references = filter_not_null(
        union_all(df.toDF("customer_id", "used_on") for df in references), "customer_id"
    )
    customer_versions = [warehouse.dim_customer.read(), add_insert_date(customers)]
    first_versions = (
        union_all(df.select("customer_id", "insert_date") for df in customer_versions)
        .groupBy("customer_id")
        .agg(F.min("insert_date").alias("resolved_on"))
    )
    inferred = materialize(
        all_references.groupBy("customer_id", "used_on")
        .count()
        .join(first_versions, "customer_id", "left")
        .where("resolved_on IS NULL OR used_on < resolved_on")
        .groupBy("customer_id", "resolved_on")
        .agg(F.min("used_on").alias("inferred_on"), F.sum("count").alias("early_uses"))
        .select("customer_id", "inferred_on", "resolved_on", "early_uses")
    )
    placeholders = inferred.selectExpr("customer_id", "inferred_on AS insert_date")
    empty_dim = empty_dataframe(warehouse.spark, schemas.DIM_CUSTOMER)
    append_in_bulk(
        warehouse.dim_customer, union_all([empty_dim, placeholders], fill_missing=True)
    )
    return inferred
