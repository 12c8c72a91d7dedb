"""Current-state table with one row per rental, upserted from the daily drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.changes import prune_by_key_range
from starloom.operators.dedup import max_row_per_key
from starloom.operators.rows import filter_not_null
from starloom.plans.star import RENTAL_RECENCY_ORDER
from starloom.schemas import DATE, RENTAL_DROP, columns
from starloom.sources.table import Partition, StoredTable
from starloom.sources.warehouse import Warehouse


def rental_state(warehouse: Warehouse) -> StoredTable:
    """Return the rental state table, partitioned by the batch in which each rental first appeared.

    Rentals are returned within days, so old partitions are rarely rewritten.
    """
    schema = columns(RENTAL_DROP, first_batch=DATE)
    return warehouse.table(
        "rental_state", schema, [Partition("first_batch", DATE)], sort_by=["rental_id"]
    )


def merge_rentals(state_table: StoredTable, rentals: DataFrame) -> None:
    """Upsert rentals, rewriting only the partitions that contain an incoming rental.

    The latest version is kept regardless of its source, so merging is idempotent and independent of batch order.
    """
    incoming = filter_not_null(rentals, "rental_id").withColumn(
        "first_batch", F.col("batch_date")
    )
    existing_in_range = prune_by_key_range(state_table.read(), incoming, "rental_id")
    matched = existing_in_range.join(
        incoming.select("rental_id").distinct(), "rental_id", "left_semi"
    )
    affected_partitions = state_table.partitions_of(matched)
    candidates = state_table.read(only=affected_partitions).unionByName(incoming)
    merged = max_row_per_key(
        candidates,
        ["rental_id"],
        RENTAL_RECENCY_ORDER,
        first_batch=F.min("first_batch"),
    )
    state_table.replace_partitions(affected_partitions, merged)
