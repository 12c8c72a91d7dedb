"""Loads for the sales fact table. Each payment is appended once; rejected payments are stored with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.text import concat_matching_names
from starloom.operators.changes import filter_new_keys, prune_by_key_range
from starloom.operators.dedup import (
    deduplicate_by_key,
    min_row_per_key,
    drop_conflicting_keys,
)
from starloom.operators.history import as_of_join
from starloom.operators.joins import lookup_join
from starloom.operators.rows import absent_value_flags, add_insert_date, union_all
from starloom.plans.loading import BatchReport, append_new_rows, of_batches
from starloom.plans.star import (
    to_fact_sales,
    cast_payment_amounts,
    get_valid_rentals,
    get_valid_payments,
    join_inventory,
    join_staff_store,
)
from starloom.schemas import COUNT, DATE, ID, TIMESTAMP_NTZ, TEXT, columns
from starloom.session import run_in_parallel, materialize
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.warehouse import Warehouse

_DELIVERY_KEY = ["batch_date", "payment_id"]
_PAYMENT_OUTCOME_SCHEMA = columns(
    schemas.PAYMENT, batch_date=DATE, outcome=TEXT, copies=COUNT
)


class SaleSources(NamedTuple):
    """The four source tables of the sales fact."""

    payments: DataFrame
    rentals: DataFrame
    inventory: DataFrame
    staff: DataFrame

    def of_batches(self, batches: Sequence[date]) -> SaleSources:
        return self._replace(
            payments=of_batches(self.payments, batches),
            rentals=of_batches(self.rentals, batches),
        )


def classify_valid_payments(
    sources: SaleSources, existing_sales: DataFrame
) -> DataFrame:
    """Return one row per batch and valid payment, left-joined to the other sources, with its load ``outcome``.

    The outcome is ``conflict``, ``already_loaded`` (in ``existing_sales`` or loaded by an earlier batch),
    ``no_rental``, ``no_inventory``, ``no_staff`` or ``loaded``, whichever applies first.
    """
    payments = deduplicate_by_key(get_valid_payments(sources.payments), _DELIVERY_KEY)
    rentals = join_inventory(
        get_valid_rentals(sources.rentals), sources.inventory, like=sources.rentals
    )
    with_rental = lookup_join(
        payments, rentals, ["batch_date", "rental_id"], like=sources.payments
    )
    enriched = join_staff_store(with_rental, sources.staff, like=sources.payments)
    existing_ids = prune_by_key_range(
        existing_sales, sources.payments, "payment_id"
    ).selectExpr("payment_id", "true AS _stored")
    loadable_on = F.expr("if(NOT conflict AND unmatched IS NULL, batch_date, NULL)")
    outcome = """CASE WHEN conflict THEN 'conflict'
                      WHEN _stored OR _loaded_on < batch_date THEN 'already_loaded'
                      ELSE coalesce(unmatched, 'loaded') END"""
    return (
        enriched.join(existing_ids.distinct(), "payment_id", "left")
        .withColumn(
            "_loaded_on", F.min(loadable_on).over(Window.partitionBy("payment_id"))
        )
        .withColumn("outcome", F.expr(outcome))
        .drop("_stored", "_loaded_on")
    )


def classify_all_payments(payments: DataFrame, classified: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to every input payment row; each output row represents ``copies`` input rows.

    Adds two outcomes to those of ``classify_valid_payments``: ``invalid``, and ``repeat`` for exact duplicates
    beyond the first occurrence.
    """
    typed_payments = cast_payment_amounts(payments).withColumn(
        "copies", F.lit(1).cast("long")
    )
    is_valid = concat_matching_names(absent_value_flags(typed_payments)) == ""
    conflicts = classified.where("conflict").select(*_DELIVERY_KEY, "outcome")
    non_conflicting = classified.where("NOT conflict")
    reject_reason = F.when(is_valid, F.col("outcome")).otherwise("invalid")
    outcome_dfs = [
        lookup_join(typed_payments, conflicts, _DELIVERY_KEY)
        .withColumn("outcome", reject_reason)
        .where("outcome IS NOT NULL"),
        non_conflicting.where("copies > 1").withColumns(
            {"outcome": F.lit("repeat"), "copies": F.expr("copies - 1")}
        ),
        non_conflicting.withColumn("copies", F.lit(1).cast("long")),
    ]
    return union_all(df.select(*_PAYMENT_OUTCOME_SCHEMA.names) for df in outcome_dfs)


def reconcile_payments(sources: SaleSources, existing_sales: DataFrame) -> DataFrame:
    """Return the row count and total amount per batch and outcome; counts sum to each batch's input row count."""
    outcomes = classify_all_payments(
        sources.payments, materialize(classify_valid_payments(sources, existing_sales))
    )
    total_amount = F.sum(F.expr("if(outcome = 'invalid', NULL, amount * copies)")).cast(
        schemas.TOTAL
    )
    return outcomes.groupBy("batch_date", "outcome").agg(
        F.sum("copies").alias("row_count"), total_amount.alias("total_amount")
    )


def rejected_payments_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("rejected_payment", _PAYMENT_OUTCOME_SCHEMA, BY_BATCH)


def load_sales(
    warehouse: Warehouse, sources: SaleSources, batches: Sequence[date]
) -> list[BatchReport]:
    """Append new payments whose rental arrived in the same batch to ``fact_sale``.

    Invalid, conflicting and unmatched payments go to ``rejected_payment``. Redeliveries of loaded payments are
    ignored, even if they contain corrections.
    """
    sources = sources.of_batches(batches)
    classified = materialize(
        classify_valid_payments(sources, warehouse.fact_sale.read())
    )
    sales = to_fact_sales(
        classified.where("NOT conflict").withColumn(
            "is_new", F.expr("outcome = 'loaded'")
        ),
        "is_new",
    )
    outcomes = classify_all_payments(sources.payments, classified)
    rejects = outcomes.where("outcome NOT IN ('loaded', 'already_loaded', 'repeat')")
    reports, _ = run_in_parallel(
        warehouse.spark,
        lambda: append_new_rows(warehouse.fact_sale, sales, batches),
        lambda: rejected_payments_table(warehouse).replace_batches(batches, rejects),
    )
    return reports


def rental_history(warehouse: Warehouse) -> StoredTable:
    schema = columns(
        batch_date=DATE,
        rental_id=ID,
        inventory_id=ID,
        rental_date=TIMESTAMP_NTZ,
        return_date=TIMESTAMP_NTZ,
    )
    return warehouse.table("rental_history", schema, BY_BATCH, sort_by=["rental_id"])


def unloaded_payments_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of first deliveries not in ``fact_sale``: pending (``no_rental``) or permanently rejected."""
    return warehouse.table(
        "unloaded_payment", columns(schemas.PAYMENT, batch_date=DATE, unmatched=TEXT)
    )


def load_sales_with_history(
    warehouse: Warehouse, sources: SaleSources, batches: Sequence[date]
) -> DataFrame:
    """Like ``load_sales``, but a payment can match a rental from an earlier batch or wait for a late-arriving one.

    Returns the appended sales with their ``days_waited``. Only a payment's first valid delivery is used. It is
    joined to the rental's version as of that batch or, for a late-arriving rental, to its first version.
    """
    sources = sources.of_batches(batches)
    history = rental_history(warehouse)
    unloaded = unloaded_payments_table(warehouse)

    def get_unloaded_payments() -> DataFrame:
        incoming = drop_conflicting_keys(
            get_valid_payments(sources.payments), _DELIVERY_KEY
        )
        candidates = union_all([unloaded.read(), incoming], fill_missing=True)
        earliest = min_row_per_key(
            candidates, ["payment_id"], ["batch_date", F.isnull("unmatched")]
        )
        ids = union_all(
            df.select("payment_id") for df in (unloaded.read(), sources.payments)
        )
        return materialize(
            filter_new_keys(
                earliest,
                prune_by_key_range(warehouse.fact_sale.read(), ids, "payment_id"),
                ["payment_id"],
            )
        )

    unloaded_payments, _ = run_in_parallel(
        warehouse.spark,
        get_unloaded_payments,
        lambda: history.replace_batches(batches, get_valid_rentals(sources.rentals)),
    )
    rejects = unloaded_payments.where("unmatched != 'no_rental'")
    pending = unloaded_payments.where(
        "unmatched IS NULL OR unmatched = 'no_rental'"
    ).drop("unmatched")
    candidate_rentals = prune_by_key_range(history.read(), pending, "rental_id")
    rental_versions = add_insert_date(
        join_inventory(candidate_rentals, sources.inventory, like=sources.rentals)
    )
    enriched = materialize(
        join_staff_store(
            as_of_join(pending, rental_versions, "rental_id", "batch_date"),
            sources.staff,
            pending,
        )
    )

    loaded_on = F.greatest("batch_date", "version_date")
    with_load_date = enriched.withColumns(
        {"batch_date": loaded_on, "days_waited": F.datediff(loaded_on, "batch_date")}
    )
    sales = to_fact_sales(with_load_date, "days_waited")
    # Write the fact table first: if the job fails between writes, the next run drops loaded payments from the pending set.
    warehouse.fact_sale.append(sales)
    unloaded.overwrite(
        rejects.unionByName(
            enriched.where("unmatched IS NOT NULL").select(*rejects.columns)
        )
    )
    return sales
