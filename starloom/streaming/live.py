"""Tables maintained incrementally from streams whose rows may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import hour_start
from starloom.operators.changes import filter_new_keys, prune_by_key_range
from starloom.operators.dedup import max_row_per_key
from starloom.operators.rows import filter_not_null
from starloom.reports import measures
from starloom.schemas import COUNT, DATE, ID, TIMESTAMP_NTZ, TOTAL, columns
from starloom.session import materialize
from starloom.sources.table import Partition, StoredTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming import foreach_batch_writer


def hourly_sales(warehouse: Warehouse) -> StoredTable:
    schema = columns(
        store_id=ID, hour_start=TIMESTAMP_NTZ, sale_count=COUNT, revenue=TOTAL
    )
    sale_month = Partition("sale_month", DATE, "trunc(to_date(hour_start), 'month')")
    return warehouse.table("hourly_sales", schema, [sale_month])


def stream_hourly_sales(
    sales_df: DataFrame, target: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Aggregate sales by store and clock hour and upsert the totals into ``target``.

    No watermark is set because late-arriving sales must always count; state holds one row per store and hour.
    """

    def upsert(updates_df: DataFrame) -> None:
        updates_df = materialize(updates_df)
        affected_partitions = target.partitions_of(updates_df)
        combined_df = target.read(only=affected_partitions).unionByName(updates_df)
        # Counts only increase, so the row with the highest count is the latest.
        target.replace_partitions(
            affected_partitions,
            max_row_per_key(combined_df, ["store_id", "hour_start"], ["sale_count"]),
        )

    hourly_df = sales_df.groupBy(
        "store_id", hour_start("payment_date").alias("hour_start")
    ).agg(*measures.sales_aggregates())
    return foreach_batch_writer(hourly_df, checkpoint, upsert).outputMode("update")


def open_rentals(warehouse: Warehouse) -> StoredTable:
    schema = columns(
        rental_id=ID,
        inventory_id=ID,
        customer_id=ID,
        out_since=TIMESTAMP_NTZ,
        last_batch=DATE,
    )
    return warehouse.table("open_rental", schema)


def stream_rentals_out(
    rentals_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Maintain the ``open_rental`` table of rentals that have not been returned.

    A return closes a rental permanently, even if its checkout arrives later, so closed rental IDs are appended to a
    separate table. Only the open rentals, a few days of data, are ever rewritten.
    """
    open_table = open_rentals(warehouse)
    closed_table = warehouse.table(
        "closed_rental", columns(rental_id=ID), sort_by=["rental_id"]
    )

    def merge_batch(batch_df: DataFrame) -> None:
        updates_df = filter_not_null(batch_df, "rental_id").selectExpr(
            "rental_id",
            "inventory_id",
            "customer_id",
            "rental_date AS out_since",
            "batch_date AS last_batch",
            "return_date IS NOT NULL AS returned",
        )
        combined_df = (
            open_table.read()
            .withColumn("returned", F.lit(False))
            .unionByName(updates_df)
        )
        merged_df = combined_df.groupBy("rental_id").agg(
            *[
                F.min(name).alias(name)
                for name in ("inventory_id", "customer_id", "out_since")
            ],
            *[F.max(name).alias(name) for name in ("last_batch", "returned")],
        )
        pending_df = materialize(
            filter_new_keys(
                merged_df,
                prune_by_key_range(closed_table.read(), combined_df, "rental_id"),
                ["rental_id"],
            )
        )
        # Write closed rentals first so that a failure between the two writes cannot lose a return.
        closed_table.append(pending_df.where("returned"))
        open_table.overwrite(pending_df.where("NOT returned"))

    return foreach_batch_writer(rentals_df, checkpoint, merge_batch)
