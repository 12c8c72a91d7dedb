"""Entry points that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.calendar import batch_dates
from starloom.operators.history import validity_intervals
from starloom.plans.loading import of_batches
from starloom.queries.staging import read_appended_rows, create_lake, create_warehouse
from starloom.session import run_in_parallel, create_scratch_folder
from starloom.sources.inputs import read_input, stream_input
from starloom.streaming import run_until_caught_up, live, loads
from starloom.streaming.matching import payment_matches, stream_matches
from starloom.streaming.validation import LineValidation


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "progress").path


def stream_validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of CSV lines and count the skipped, accepted and rejected lines written to the sinks."""
    validation = LineValidation(spark, create_scratch_folder(spark, "validated").path)
    run_until_caught_up(*validation.writers(stream_input(spark, data_dir, "csv_drop")))
    return validation.line_counts()


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales appended by the streaming load, restarting from its checkpoint after half of the batches."""
    lake, warehouse = run_in_parallel(
        spark,
        lambda: create_lake(spark, data_dir, "rental_drop", "inventory", "staff"),
        lambda: create_warehouse(spark, data_dir, "fact_sale"),
    )
    payments = read_input(spark, data_dir, "payment_drop")
    checkpoint = _create_checkpoint_dir(spark)
    batches = batch_dates(payments)
    for new_batches in filter(
        None, (batches[: len(batches) // 2], batches[len(batches) // 2 :])
    ):
        lake.land("payment_drop", of_batches(payments, new_batches))
        run_until_caught_up(loads.stream_sales(lake, warehouse, checkpoint))
    return read_appended_rows(warehouse.fact_sale)


def stream_unique_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream, keeping the first record received for each payment."""
    target = loads.unique_payments(create_warehouse(spark, data_dir))
    run_until_caught_up(
        loads.stream_deduplicated_payments(
            stream_input(spark, data_dir, "payment_drop"),
            target,
            _create_checkpoint_dir(spark),
        )
    )
    return target.read()


def stream_store_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store and hour, including late-arriving records."""
    totals = live.hourly_sales(create_warehouse(spark, data_dir))
    run_until_caught_up(
        live.stream_hourly_sales(
            stream_input(spark, data_dir, "stored_sale"),
            totals,
            _create_checkpoint_dir(spark),
        )
    )
    return totals.read()


def stream_payment_rental_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the payment and rental streams, matching records that arrive within three days of each other."""
    warehouse = create_warehouse(spark, data_dir)
    payments, rentals = (
        stream_input(spark, data_dir, name) for name in ("payment_drop", "rental_drop")
    )
    run_until_caught_up(
        stream_matches(payments, rentals, warehouse, _create_checkpoint_dir(spark))
    )
    return payment_matches(warehouse).read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's SCD Type 2 history, with version numbers, from the snapshot stream."""
    history = loads.account_history(create_warehouse(spark, data_dir))
    snapshots = stream_input(spark, data_dir, "customer_snapshot")
    run_until_caught_up(
        loads.stream_scd2_history(
            snapshots, "customer_id", history, _create_checkpoint_dir(spark)
        )
    )
    return validity_intervals(history.read(), "customer_id").selectExpr(
        "customer_id",
        "valid_from AS insert_date",
        "version_no",
        "first_name",
        "last_name",
        "active",
        "address_id",
    )


def stream_open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the open rentals, for which no record in the stream has a return date."""
    warehouse = create_warehouse(spark, data_dir)
    run_until_caught_up(
        live.stream_rentals_out(
            stream_input(spark, data_dir, "rental_drop"),
            warehouse,
            _create_checkpoint_dir(spark),
        )
    )
    return live.open_rentals(warehouse).read()
