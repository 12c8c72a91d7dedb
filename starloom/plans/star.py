"""Transform normalised sources into star schema rows. Snapshots are always joined within the same ``batch_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.money import round_to_cents
from starloom.operators.day_sets import join_packed, join_within_days, unpack_days
from starloom.operators.dedup import max_row_per_key, drop_conflicting_keys
from starloom.operators.joins import lookup_join
from starloom.operators.rows import (
    drop_incomplete,
    filter_not_null,
    project_rename,
    add_insert_date,
    normalize_strings,
)

# An open rental has no return date; all other transaction columns are required.
OPTIONAL_COLUMNS = ("return_date",)

# Sort order for the versions of a rental; the greatest is the latest.
RENTAL_RECENCY_ORDER = (
    "last_update",
    "batch_date",
    "return_date",
    "rental_date",
    "inventory_id",
    "customer_id",
)


def get_lookup(lookups: DataFrame, kind: str) -> DataFrame:
    """Return one lookup type per batch as ``<kind>_id`` and the normalised name ``<kind>``; cities keep ``country_id``."""
    column_mapping = {
        "batch_date": "batch_date",
        "lookup_id": f"{kind}_id",
        "lookup_name": kind,
    }
    if kind == "city":
        column_mapping["country_id"] = "country_id"
    return normalize_strings(
        project_rename(lookups.where(F.col("kind") == kind), column_mapping)
    ).distinct()


def resolve_geography(addresses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per batch and address with a matching city and country."""
    return unpack_days(resolve_compacted_geography(addresses, lookups))


def resolve_compacted_geography(addresses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Like ``resolve_geography``, but return a single row for all days on which an address is identical."""
    cities = get_lookup(lookups, "city").join(
        get_lookup(lookups, "country"), ["batch_date", "country_id"]
    )
    cleaned_addresses = normalize_strings(
        addresses.select(
            "batch_date", "address_id", "address", "district", "postal_code", "city_id"
        )
    )
    return join_packed(cleaned_addresses, city_id=cities.drop("country_id"))


def flatten_films(films: DataFrame, lookups: DataFrame) -> DataFrame:
    """Flatten film snapshots to the ``dim_film`` schema, one row per snapshot row with a matching language and category."""
    prices = {
        name: round_to_cents(name) for name in ("rental_rate", "replacement_cost")
    }
    lookups_by_key = {
        f"{kind}_id": get_lookup(lookups, kind) for kind in ("language", "category")
    }
    flattened = join_within_days(
        normalize_strings(films.drop("last_update")).withColumns(prices),
        **lookups_by_key,
    )
    return add_insert_date(flattened).select(*schemas.DIM_FILM.names)


def flatten_stores(stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Flatten store snapshots to the ``dim_store`` schema.

    Return one row per batch and store whose address is in ``locations`` (see ``resolve_geography``).
    """
    store_keys = stores.select("batch_date", "store_id", "address_id")
    return add_insert_date(join_within_days(store_keys, address_id=locations)).select(
        *schemas.DIM_STORE.names
    )


def flatten_customers(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Flatten customer snapshots to the ``dim_customer`` schema.

    Return one row per batch and customer whose address is in ``locations`` (see ``resolve_geography``).
    """
    cleaned_customers = normalize_strings(
        customers.select(
            "batch_date",
            "customer_id",
            "first_name",
            "last_name",
            "active",
            "address_id",
        )
    )
    return add_insert_date(
        join_within_days(cleaned_customers, address_id=locations)
    ).select(*schemas.DIM_CUSTOMER.names)


def get_latest_film_attributes(films: DataFrame, *attributes: str) -> DataFrame:
    """Return each film's ``attributes`` from its latest snapshot, breaking ties by the lowest ``category_id``."""
    required_cols = dict.fromkeys(["film_id", "batch_date", "category_id", *attributes])
    latest = max_row_per_key(
        films.select(*required_cols),
        ["film_id"],
        ["batch_date", F.bitwise_not("category_id")],
    )
    return latest.select("film_id", *attributes)


def flatten_stores_from_addresses(
    stores: DataFrame, addresses: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Run ``flatten_stores``, resolving only the few store addresses. Use when customers are not also flattened."""
    store_addresses = lookup_join(
        addresses, stores.select("address_id").distinct(), ["address_id"], "left_semi"
    )
    return flatten_stores(stores, resolve_geography(store_addresses, lookups))


def get_latest_store_locations(
    stores: DataFrame, addresses: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each store's ``city`` and ``country`` from the latest batch in which its address resolves."""
    locations = flatten_stores_from_addresses(stores, addresses, lookups).select(
        "store_id", "insert_date", "city", "country"
    )
    return max_row_per_key(locations, ["store_id"], ["insert_date"]).drop("insert_date")


def cast_payment_amounts(payments: DataFrame) -> DataFrame:
    """Round payment amounts to the nearest cent. Invalid amounts become null."""
    return payments.withColumn("amount", round_to_cents("amount"))


def get_valid_payments(payments: DataFrame) -> DataFrame:
    return drop_incomplete(cast_payment_amounts(payments))


def get_valid_rentals(rentals: DataFrame) -> DataFrame:
    """Return one row per batch and rental, dropping incomplete rows and then keys with conflicting rows."""
    valid = drop_conflicting_keys(
        drop_incomplete(rentals, OPTIONAL_COLUMNS), ["batch_date", "rental_id"]
    )
    return valid.select(
        "batch_date", "rental_id", "inventory_id", "rental_date", "return_date"
    )


def get_latest_rentals(rentals: DataFrame) -> DataFrame:
    """Return the latest version of each rental, regardless of arrival order."""
    versions = filter_not_null(rentals, "rental_id").select(
        "rental_id", *RENTAL_RECENCY_ORDER
    )
    return max_row_per_key(versions, ["rental_id"], RENTAL_RECENCY_ORDER)


def join_inventory(
    rentals: DataFrame, inventory: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join rentals to inventory, adding ``film_id`` and ``has_disc`` (true if matched, otherwise null)."""
    inventory_lookup = inventory.selectExpr(
        "inventory_id", "film_id", "true AS has_disc"
    )
    return lookup_join(rentals, inventory_lookup, ["inventory_id"], like=like)


def join_staff_store(
    payments: DataFrame, staff: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join payments to staff, adding ``store_id`` and ``unmatched``.

    ``payments`` must be complete and include the rental columns from ``join_inventory`` (null if there is no rental).
    The store comes from the staff member who took the payment, not the inventory item. ``unmatched`` identifies the
    first failed lookup (``no_rental``, ``no_inventory``, ``no_staff``) and is null for a fully matched sale.
    """
    staff_lookup = staff.selectExpr("staff_id", "store_id", "true AS has_clerk")
    unmatched_reason = """CASE WHEN inventory_id IS NULL THEN 'no_rental'
                        WHEN has_disc IS NULL THEN 'no_inventory'
                        WHEN has_clerk IS NULL THEN 'no_staff' END"""
    joined = lookup_join(payments, staff_lookup, ["staff_id"], like=like)
    return joined.withColumn("unmatched", F.expr(unmatched_reason)).drop(
        "has_disc", "has_clerk"
    )


def to_fact_sales(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Project fully matched payments to the ``fact_sale`` schema, followed by ``extra_cols``."""
    sales = add_insert_date(payments.where("unmatched IS NULL")).withColumnRenamed(
        "amount", "sale_amount"
    )
    return sales.select(*schemas.FACT_SALE.names, *extra_cols)
