"""Streaming loads for sources that deliver complete batches in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom import schemas
from starloom.operators.calendar import batch_dates
from starloom.operators.changes import filter_new_keys, prune_by_key_range
from starloom.operators.dedup import min_row_per_key
from starloom.operators.history import mark_new_versions
from starloom.operators.rows import add_insert_date, normalize_strings
from starloom.plans.facts import SaleSources, load_sales
from starloom.plans.star import get_valid_payments
from starloom.schemas import DATE, ID, INT, TEXT, columns
from starloom.sources.lake import Lake
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.warehouse import LOAD_BATCH, Warehouse
from starloom.streaming import foreach_batch_writer


def stream_sales(
    lake: Lake, warehouse: Warehouse, checkpoint: str, timeout_seconds: float = 0
) -> DataStreamWriter:
    """Load ``fact_sale`` as payment batches land. A batch's rentals must land before its payments.

    Expired batches are skipped. Each micro-batch waits up to ``timeout_seconds`` for open landings; after that the
    stream fails, and a restart retries the same micro-batch.
    """

    def load_batch(batch_df: DataFrame) -> None:
        lake.require_complete(
            "payment_drop",
            "rental_drop",
            "inventory",
            "staff",
            patience=timeout_seconds,
        )
        batches = [day for day in batch_dates(batch_df) if day >= lake.horizon()]
        source_dfs = (
            lake.read(source, batches) for source in ("payment_drop", "rental_drop")
        )
        load_sales(
            warehouse,
            SaleSources(*source_dfs, lake.read("inventory"), lake.read("staff")),
            batches,
        )

    return foreach_batch_writer(lake.arrivals("payment_drop"), checkpoint, load_batch)


def unique_payments(warehouse: Warehouse) -> StoredTable:
    schema = columns(schemas.PAYMENT, batch_date=DATE)
    return warehouse.table("unique_payment", schema, BY_BATCH, sort_by=["payment_id"])


def stream_deduplicated_payments(
    payments_df: DataFrame, target: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate valid payments and append the first delivered record of each to ``target``.

    The target table serves as the deduplication state. Unlike watermarked state it never expires, so duplicates are
    dropped however late they arrive, and unlike a state store it does not have to fit on the executors.
    """

    def append_new_payments(batch_df: DataFrame) -> None:
        deduped_df = min_row_per_key(
            get_valid_payments(batch_df),
            ["payment_id"],
            ["batch_date", "payment_date", "amount"],
        )
        target.append(
            filter_new_keys(
                deduped_df,
                prune_by_key_range(target.read(), batch_df, "payment_id"),
                ["payment_id"],
            )
        )

    return foreach_batch_writer(payments_df, checkpoint, append_new_payments)


def account_history(warehouse: Warehouse) -> StoredTable:
    schema = columns(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        active=INT,
        address_id=ID,
        insert_date=DATE,
    )
    return warehouse.table(
        "account_history", schema, [LOAD_BATCH], sort_by=["customer_id"]
    )


def stream_scd2_history(
    snapshots_df: DataFrame, key: str, target: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain SCD Type 2 history for the snapshot columns in the ``target`` schema."""

    def append_versions(batch_df: DataFrame) -> None:
        normalized_df = normalize_strings(
            add_insert_date(batch_df).select(*target.schema.names)
        ).distinct()
        target.append(
            mark_new_versions(normalized_df, target.read(), key).where("is_new")
        )

    return foreach_batch_writer(snapshots_df, checkpoint, append_versions)
