"""Temporary lakes, warehouses and databases populated from the input tables."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.daily import DailyJob, import_warehouse
from starloom.plans.facts import SaleSources
from starloom.schemas import CURRENT_EXTRACTS, DATED_SOURCES
from starloom.session import run_in_parallel, create_scratch_folder
from starloom.sources.inputs import read_input, read_inputs
from starloom.sources.jdbc import Database, configured_database, embedded_database
from starloom.sources.lake import Lake
from starloom.sources.table import StoredTable
from starloom.sources.warehouse import LOAD_BATCH, Warehouse, import_history

_HISTORY_INPUT_BY_TABLE = {
    "fact_sale": "stored_sale",
    "dim_customer": "stored_customer",
    "dim_film": "stored_film",
    "dim_store": "stored_store",
}


def create_lake(spark: SparkSession, data_dir: str, *sources: str) -> Lake:
    """Create a temporary lake containing all batches of ``sources``."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    run_in_parallel(
        spark,
        *[
            partial(lake.land, source, read_input(spark, data_dir, source))
            for source in sources
        ],
    )
    return lake


def create_warehouse(
    spark: SparkSession, data_dir: str, *history_tables: str
) -> Warehouse:
    """Create a temporary warehouse and seed ``history_tables`` with rows that predate the lake's first batch."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    history = {
        name: read_input(spark, data_dir, _HISTORY_INPUT_BY_TABLE[name])
        for name in history_tables
    }
    run_in_parallel(
        spark,
        *[
            partial(import_history, warehouse.star[name], df)
            for name, df in history.items()
        ],
    )
    return warehouse


def create_daily_job(spark: SparkSession, data_dir: str) -> DailyJob:
    """Create a daily job with a fully populated lake and a warehouse containing only imported history."""
    warehouse = create_warehouse(spark, data_dir)
    lake, _ = run_in_parallel(
        spark,
        lambda: create_lake(spark, data_dir, *DATED_SOURCES, *CURRENT_EXTRACTS),
        lambda: import_warehouse(
            warehouse, *read_inputs(spark, data_dir, "stored_sale", "stored_customer")
        ),
    )
    return DailyJob(lake, warehouse)


def open_staging_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured by ``spark.starloom.jdbc.*``, falling back to an embedded database."""
    database = configured_database(spark)
    return nullcontext(database) if database else embedded_database(spark)


def read_sale_sources(spark: SparkSession, data_dir: str) -> SaleSources:
    return SaleSources(
        *read_inputs(
            spark, data_dir, "payment_drop", "rental_drop", "inventory", "staff"
        )
    )


def read_appended_rows(table: StoredTable) -> DataFrame:
    """Read the rows appended by batch loads, excluding imported history."""
    return (
        table.read(layout=True)
        .where(f"{LOAD_BATCH.name} IS NOT NULL")
        .select(*table.schema.names)
    )
