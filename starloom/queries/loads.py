"""Entry points for the star schema loads. Each processes all batches in an isolated warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendar import batch_dates
from starloom.operators.rows import (
    union_with_labels,
    add_insert_date,
    normalize_strings,
)
from starloom.plans import dimensions, facts
from starloom.plans.landing import land_csv_lines
from starloom.plans.loading import of_batches
from starloom.plans.rental_state import merge_rentals, rental_state
from starloom.plans.validation import CSV_SCHEMAS, ValidatedDrop, validate_csv_drop
from starloom.queries.staging import (
    read_appended_rows,
    create_daily_job,
    create_lake,
    create_warehouse,
    read_sale_sources,
)
from starloom.session import run_in_parallel
from starloom.sources.inputs import read_input, read_inputs
from starloom.sources.warehouse import LOAD_BATCH, import_history


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension; ``added_by`` is the batch that inserted each date, or null for pre-existing dates."""
    payments, rentals, sales = read_inputs(
        spark, data_dir, "payment_drop", "rental_drop", "stored_sale"
    )
    warehouse = create_warehouse(spark, data_dir)
    import_history(warehouse.dim_date, dimensions.build_dim_date_from_sales(sales))
    dimensions.load_dates(warehouse, payments, rentals, batch_dates(payments, rentals))
    return warehouse.dim_date.read(layout=True).select(
        "datekey",
        "date",
        "year",
        "month",
        "day",
        "quarter",
        "dayofweek",
        F.col(LOAD_BATCH.name).alias("added_by"),
    )


def load_dim_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film snapshots into an empty film dimension and return all versions."""
    films, lookups = read_inputs(spark, data_dir, "film_snapshot", "lookup_snapshot")
    warehouse = create_warehouse(spark, data_dir)
    dimensions.load_films(warehouse, films, lookups, batch_dates(films, lookups))
    return warehouse.dim_film.read()


def load_dim_store_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store and customer dimensions from the snapshots and return the appended versions."""
    input_names = (
        "store_snapshot",
        "customer_snapshot",
        "address_snapshot",
        "lookup_snapshot",
    )
    snapshots = read_inputs(spark, data_dir, *input_names)
    warehouse = create_warehouse(spark, data_dir, "dim_customer")
    dimensions.load_stores_and_customers(warehouse, *snapshots, batch_dates(*snapshots))
    new_versions = {
        "dim_store": read_appended_rows(warehouse.dim_store).withColumnRenamed(
            "store_id", "entity_id"
        ),
        "dim_customer": read_appended_rows(warehouse.dim_customer).withColumnRenamed(
            "customer_id", "entity_id"
        ),
    }
    tracked_columns = [
        "first_name",
        "last_name",
        "active",
        "address",
        "district",
        "postal_code",
        "city",
        "country",
    ]
    return union_with_labels(new_versions, "dimension").select(
        "dimension", "entity_id", *tracked_columns, "insert_date"
    )


def load_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address history, a table outside the star schema, with the generic SCD Type 2 load."""
    addresses = read_input(spark, data_dir, "address_snapshot")
    staged_addresses = normalize_strings(
        add_insert_date(addresses.drop("last_update"))
    ).distinct()
    dim_address = create_warehouse(spark, data_dir).table(
        "dim_address", staged_addresses.schema, [LOAD_BATCH]
    )
    dimensions.load_scd2_versions(
        dim_address, staged_addresses, "address_id", batch_dates(addresses)
    )
    return dim_address.read()


def load_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into the sales fact table and return the appended rows."""
    sources = read_sale_sources(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir, "fact_sale")
    facts.load_sales(warehouse, sources, batch_dates(sources.payments, sources.rentals))
    return read_appended_rows(warehouse.fact_sale)


def load_fact_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the kiosk CSV files in the lake, validate them and load the cleaned rows into a new fact table."""
    lake = create_lake(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir)
    land_csv_lines(lake, read_input(spark, data_dir, "csv_drop"))
    batches = lake.batches(*CSV_SCHEMAS)
    run_in_parallel(
        spark,
        *[
            partial(validate_csv_drop, lake, file_name, batches)
            for file_name in CSV_SCHEMAS
        ],
    )
    cleaned_dfs = [
        ValidatedDrop.of(lake, file_name).cleaned.read()
        for file_name in ("payment.csv", "rental.csv")
    ]
    sources = facts.SaleSources(
        *cleaned_dfs, *read_inputs(spark, data_dir, "inventory", "staff")
    )
    facts.load_sales(warehouse, sources, batches)
    return warehouse.fact_sale.read()


def load_fact_with_rental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales, allowing payments to match earlier or late-arriving rentals, and return the appended rows."""
    sources = read_sale_sources(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir, "fact_sale")
    return facts.load_sales_with_history(
        warehouse, sources, batch_dates(sources.payments, sources.rentals)
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all incoming payment rows by outcome: loaded, or the reason they were excluded."""
    return facts.reconcile_payments(
        read_sale_sources(spark, data_dir), read_input(spark, data_dir, "stored_sale")
    )


def load_inferred_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return inferred members: placeholders for customers referenced before their records arrive."""
    date_columns = {
        "stored_sale": "insert_date",
        "payment_drop": "batch_date",
        "rental_drop": "batch_date",
    }
    references = [
        read_input(spark, data_dir, name).select("customer_id", column)
        for name, column in date_columns.items()
    ]
    warehouse = create_warehouse(spark, data_dir, "dim_customer")
    return dimensions.load_placeholder_customers(
        warehouse, references, read_input(spark, data_dir, "customer_snapshot")
    )


def upsert_rental_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rental drops batch by batch and return the current row for each rental."""
    rentals = read_input(spark, data_dir, "rental_drop")
    state_table = rental_state(create_warehouse(spark, data_dir))
    for batch in batch_dates(rentals):
        merge_rentals(state_table, of_batches(rentals, [batch]))
    return state_table.read()


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job through the lake's latest batch and return growth metrics per batch and table."""
    job = create_daily_job(spark, data_dir)
    job.catch_up()
    return job.growth()
