"""Join the payment and rental streams when either stream may be days ahead of the other.

Spark's stream-stream join keeps all rows for a key in one state partition and cannot split a hot key. Instead,
previously seen rows are stored in a state table partitioned by batch date, and each micro-batch runs a regular batch
join against the few partitions within its match window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.calendar import batch_dates
from starloom.operators.joins import grid_join, hot_key_hashes
from starloom.operators.rows import filter_not_null, union_all
from starloom.schemas import DATE, ID, TIMESTAMP_NTZ, columns
from starloom.session import materialize
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.warehouse import Warehouse

# Shared schema for both streams: ``payment_id`` is set for payments and null for rentals.
_ARRIVAL = columns(
    rental_id=ID,
    batch_date=DATE,
    payment_id=ID,
    inventory_id=ID,
    return_date=TIMESTAMP_NTZ,
)
_MATCH = columns(
    payment_id=ID,
    payment_batch=DATE,
    rental_id=ID,
    rental_batch=DATE,
    inventory_id=ID,
    return_date=TIMESTAMP_NTZ,
)


def payment_matches(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("payment_match", _MATCH)


def new_matches(arrivals_df: DataFrame, max_days: int) -> DataFrame:
    """Return the matches among deduplicated arrivals where at least one side has ``is_new`` set.

    Each payment is exploded to one row per date in its match window, so every joined pair is a new match.
    """
    rental_batch_expr = f"explode(sequence(batch_date - {max_days}, batch_date + {max_days})) AS rental_batch"
    payments_df = arrivals_df.where("payment_id IS NOT NULL").selectExpr(
        "rental_id",
        "payment_id",
        "batch_date AS payment_batch",
        "is_new AS new_payment",
        rental_batch_expr,
    )
    rentals_df = arrivals_df.where("payment_id IS NULL").selectExpr(
        "rental_id",
        "batch_date AS rental_batch",
        "inventory_id",
        "return_date",
        "is_new AS new_rental",
    )
    join_keys = ["rental_id", "rental_batch"]
    hot_hashes = hot_key_hashes(payments_df, join_keys) + hot_key_hashes(
        rentals_df, join_keys
    )
    join_inputs = [
        (payments_df.where("new_payment"), rentals_df),
        (payments_df.where("NOT new_payment"), rentals_df.where("new_rental")),
    ]
    return union_all(
        grid_join(left_df, right_df, join_keys, hot_hashes)
        for left_df, right_df in join_inputs
    )


def stream_matches(
    payments_df: DataFrame,
    rentals_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_days: int = 3,
) -> DataStreamWriter:
    """Return a stream writer that appends distinct payment-rental matches at most ``max_days`` apart by batch date."""
    match_table = payment_matches(warehouse)
    state_table = warehouse.table("match_arrival", _ARRIVAL, BY_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        offsets = [timedelta(days=days) for days in range(-max_days, max_days + 1)]
        window_dates = {
            day + offset for day in batch_dates(batch_df) for offset in offsets
        }
        state_df = state_table.read_batches(window_dates).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = state_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        arrivals_df = materialize(
            combined_df.groupBy(*_ARRIVAL.names).agg(
                F.bool_and("is_new").alias("is_new")
            )
        )
        # Commit the batch ID with the matches so the append is idempotent if a micro-batch is replayed.
        commit_metadata = {"increment": f"{checkpoint_dir}#{batch_id}"}
        if match_table.notes() != commit_metadata:
            match_table.append(new_matches(arrivals_df, max_days), commit_metadata)
        state_table.append(arrivals_df.where("is_new"))

    streams = [
        filter_not_null(payments_df, "rental_id", "payment_id").select(
            "rental_id", "batch_date", "payment_id"
        ),
        filter_not_null(rentals_df, "rental_id").select(
            "rental_id", "batch_date", "inventory_id", "return_date"
        ),
    ]
    return (
        union_all(streams, fill_missing=True)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
