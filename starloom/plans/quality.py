"""Domain-specific data quality checks: key integrity, volume anomalies, late-arriving data and overlapping rentals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.calendar import fill_missing_days
from starloom.operators.constraints import foreign_key_violations
from starloom.operators.intervals import blocked_intervals
from starloom.operators.joins import lookup_join
from starloom.operators.rows import filter_not_null, union_with_labels
from starloom.plans.star import get_latest_rentals, get_lookup
from starloom.schemas import PRIMARY_KEYS
from starloom.sources.lake import REPLAY_DAYS

_NO_BROKEN_LINK = "CAST(NULL AS STRUCT<missing_link: STRING, missing_id: BIGINT>)"


def _check_link(child: DataFrame, link: str, parent: DataFrame) -> DataFrame:
    """Check the foreign key ``<link>_id`` within each batch and record the first unresolved reference in ``broken``.

    An existing failure in ``child`` takes precedence, then a failure of this key, then one inherited from ``parent``.
    """
    key = f"{link}_id"
    child_failure, parent_failure = (
        "broken" if "broken" in df.columns else _NO_BROKEN_LINK
        for df in (child, parent)
    )
    parent_keys = parent.selectExpr(
        "batch_date", key, "true AS _found", f"{parent_failure} AS _beyond"
    )
    link_failure = f"if(_found, _beyond, named_struct('missing_link', '{link}', 'missing_id', {key}))"
    joined = lookup_join(child, parent_keys, ["batch_date", key])
    return joined.withColumn(
        "broken", F.expr(f"coalesce({child_failure}, {link_failure})")
    ).drop("_found", "_beyond")


def _select_broken_links(checked: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_not_null(checked, "broken")
        .select("batch_date", *keys, "broken.*")
        .distinct()
    )


def find_broken_film_links(films: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return films with an unknown language or category, along with ``missing_link`` and ``missing_id``."""
    checked = films.select(
        "batch_date", "film_id", "language_id", "category_id"
    ).distinct()
    for kind in ("language", "category"):
        checked = _check_link(checked, kind, get_lookup(lookups, kind))
    return _select_broken_links(checked, "film_id")


def find_broken_dimension_links(
    stores: DataFrame,
    customers: DataFrame,
    films: DataFrame,
    addresses: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Return the stores, customers and films dropped by flattening, each with its first unresolved foreign key."""
    cities = _check_link(
        get_lookup(lookups, "city"), "country", get_lookup(lookups, "country")
    )
    locations = _check_link(
        addresses.select("batch_date", "address_id", "city_id").distinct(),
        "city",
        cities,
    )
    entities = {
        "store": stores.selectExpr("batch_date", "store_id AS entity_id", "address_id"),
        "customer": customers.selectExpr(
            "batch_date", "customer_id AS entity_id", "address_id"
        ),
    }
    address_violations = _select_broken_links(
        _check_link(
            union_with_labels(entities, "entity").distinct(), "address", locations
        ),
        "entity",
        "entity_id",
    )
    film_violations = find_broken_film_links(films, lookups).withColumnRenamed(
        "film_id", "entity_id"
    )
    return address_violations.unionByName(
        film_violations.withColumn("entity", F.lit("film"))
    )


def get_foreign_key_targets(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the valid values for each of the fact table's six foreign keys."""
    ids = {
        f"{name}_id": tables[f"dim_{name}"].select(f"{name}_id")
        for name in ("customer", "film", "store")
    }
    return ids | dict.fromkeys(
        ["payment_date", "rental_date", "return_date"],
        tables["dim_date"].select("date"),
    )


def count_primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows whose primary key contains a null or is duplicated, as ``bad_rows`` per ``table_name``."""
    violation_counts = {}
    for name, df in tables.items():
        key_counts = df.groupBy(*PRIMARY_KEYS[name]).count()
        violations = key_counts.where(
            " OR ".join(
                ["count > 1", *(f"{column} IS NULL" for column in PRIMARY_KEYS[name])]
            )
        )
        violation_counts[name] = violations.selectExpr(
            "coalesce(sum(count), 0) AS bad_rows"
        )
    return union_with_labels(violation_counts, "table_name")


def audit_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows violating each primary key in the star schema and each of the fact table's six foreign keys."""
    targets = get_foreign_key_targets(tables)
    count_exprs = [
        F.count_if(F.col("column_name") == name).alias(f"foreign key {name}")
        for name in targets
    ]
    fk_violations = foreign_key_violations(tables["fact_sale"], [], targets)
    fk_counts = fk_violations.agg(F.lit("fact_sale").alias("table_name"), *count_exprs)
    pk_counts = count_primary_key_violations(tables).selectExpr(
        "table_name", "'primary key' AS constraint_name", "bad_rows"
    )
    return pk_counts.unionByName(
        fk_counts.unpivot("table_name", None, "constraint_name", "bad_rows")
    )


def detect_volume_anomalies(sales: DataFrame) -> DataFrame:
    """Compare each day's loaded row count with the median for the same weekday over the previous four weeks.

    ``status`` is ``low`` below half the median, ``high`` above twice the median, and ``unknown`` in the first four weeks.
    """
    daily = sales.groupBy(F.col("insert_date").alias("batch_date")).agg(
        F.count("*").alias("row_count")
    )
    weekday_window = Window.partitionBy(F.dayofweek("batch_date")).orderBy("batch_date")
    counts = F.sort_array(
        F.collect_list("row_count").over(weekday_window.rowsBetween(-4, -1))
    )
    status = """CASE WHEN expected_rows IS NULL THEN 'unknown'
                     WHEN row_count < expected_rows / 2 THEN 'low'
                     WHEN row_count > expected_rows * 2 THEN 'high'
                     ELSE 'normal' END"""
    return (
        fill_missing_days(daily, "batch_date")
        .withColumn(
            "expected_rows", F.when(F.size(counts) == 4, (counts[1] + counts[2]) / 2)
        )
        .withColumn("status", F.expr(status))
    )


def compute_arrival_delays(
    events: Mapping[str, DataFrame], replay_days: int = REPLAY_DAYS
) -> DataFrame:
    """Summarise the delay in days from event to ingestion. Each DataFrame has two columns: batch date and event time."""
    all_events = union_with_labels(
        {name: df.toDF("batch_date", "event") for name, df in events.items()},
        "table_name",
    )
    delays = all_events.groupBy(
        "table_name",
        "batch_date",
        F.expr("datediff(batch_date, to_date(event)) AS delay"),
    ).count()
    lateness = f"""CASE WHEN delay IS NULL THEN 'unknown'
                        WHEN delay < 0 THEN 'future'
                        WHEN delay = 0 THEN 'on_time'
                        WHEN delay <= {replay_days} THEN 'late'
                        ELSE 'beyond_replay' END AS lateness"""
    return delays.groupBy("table_name", "batch_date", F.expr(lateness)).agg(
        F.sum("count").alias("row_count"),
        F.count("delay").alias("event_days"),
        F.max("delay").alias("max_delay"),
    )


def find_overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Return rentals that start while the same inventory item is still recorded as rented out."""
    latest_rentals = filter_not_null(
        get_latest_rentals(rentals), "inventory_id", "rental_date"
    )
    return blocked_intervals(
        latest_rentals, "inventory_id", "rental_id", "rental_date", "return_date"
    )
