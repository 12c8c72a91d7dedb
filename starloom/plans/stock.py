"""Stock fact table: daily inventory movements per store and film."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_array
from starloom.plans.loading import of_batches
from starloom.schemas import COUNT, DATE, ID, columns
from starloom.sources.lake import Lake
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.warehouse import Warehouse

SOURCE = "inventory_snapshot"

_STOCK_KEY = ("store_id", "film_id")

# Ways an inventory item can enter or leave the stock of a (store, film) pair.
_MOVEMENT_TYPES = ("listed", "moved_in", "moved_out", "delisted")
_MEASURES = ("opening", *_MOVEMENT_TYPES, "closing")


def fact_stock(warehouse: Warehouse) -> StoredTable:
    schema = columns(
        batch_date=DATE, store_id=ID, film_id=ID, **dict.fromkeys(_MEASURES, COUNT)
    )
    return warehouse.table(
        "fact_stock", schema, BY_BATCH, sort_by=["store_id", "film_id"]
    )


def load_stock(lake: Lake, warehouse: Warehouse, batches: Sequence[date]) -> None:
    """Append stock movements for batches not yet in the fact table. A batch with no movements writes nothing.

    Each batch is compared with the previous snapshot in the lake, so it must be loaded before that snapshot expires.
    """
    fact_table = fact_stock(warehouse)
    landed = lake.batches(SOURCE)
    loaded = fact_table.batches()
    pending = [day for day in landed if day in batches and day not in loaded]
    if not pending:
        return
    if pending[0] == landed[0] and any(day < pending[0] for day in loaded):
        raise ValueError(
            f"The snapshot before {pending[0]} has left the lake, so that day's movements are unknown."
        )
    snapshot_dates = landed[
        max(landed.index(pending[0]) - 1, 0) : landed.index(pending[-1]) + 1
    ]
    fact_table.append(
        of_batches(
            compute_stock_movements(lake.read(SOURCE, snapshot_dates), snapshot_dates),
            pending,
        )
    )


def compute_stock_movements(snapshots: DataFrame, batches: Sequence[date]) -> DataFrame:
    """Return one row per batch, store and film with stock movements, assuming zero stock before the first batch.

    Only movements are counted. Stock levels are their running total, so unchanged items add no aggregation state.
    """
    batch_dates = date_array(batches)
    batch_number = F.array_position(batch_dates, F.col("batch_date")).cast("int")
    items = snapshots.select("inventory_id", batch_number.alias("number"), *_STOCK_KEY)
    # An item has one (store, film) per batch, so apart from duplicate rows the batch count bounds the window size.
    item_window = Window.partitionBy("inventory_id").orderBy("number", *_STOCK_KEY)

    def classify_movement(offset: int, absent_label: str, moved_label: str) -> Column:
        gap = F.lead("number", offset).over(item_window) - F.col("number")
        same_store, same_film = (
            F.lead(name, offset).over(item_window).eqNullSafe(F.col(name))
            for name in _STOCK_KEY
        )
        return (
            F.when(gap.isin(0, offset) & same_store & same_film, None)
            .when(gap == offset, moved_label)
            .otherwise(absent_label)
        )

    classified = items.withColumns(
        {
            "came": classify_movement(-1, "listed", "moved_in"),
            "went": classify_movement(1, "delisted", "moved_out"),
        }
    )
    events = classified.selectExpr(
        *_STOCK_KEY, "stack(2, number, came, number + 1, went) AS (number, event)"
    )
    net_change = F.expr("listed + moved_in - moved_out - delisted")
    closing = F.sum(net_change).over(Window.partitionBy(*_STOCK_KEY).orderBy("number"))
    return (
        events.where(f"event IS NOT NULL AND number <= {len(batches)}")
        .groupBy("number", *_STOCK_KEY)
        .agg(
            *[
                F.count_if(F.col("event") == movement).alias(movement)
                for movement in _MOVEMENT_TYPES
            ]
        )
        .withColumns({"opening": closing - net_change, "closing": closing})
        .select(
            F.try_element_at(batch_dates, "number").alias("batch_date"),
            *_STOCK_KEY,
            *_MEASURES,
        )
    )
