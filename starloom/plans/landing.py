"""Ingest CSV files into the data lake."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.csv_lines import IS_DATA_LINE
from starloom.operators.rows import union_with_labels
from starloom.plans.validation import CSV_DROPS, CSV_SCHEMAS
from starloom.schemas import CURRENT_EXTRACTS, DATE, ID, TIMESTAMP_NTZ, TEXT, columns
from starloom.session import run_in_parallel
from starloom.sources.csv_files import read_csv_lines, read_csv_multiline, read_header
from starloom.sources.lake import Lake
from starloom.sources.table import StoredTable

log = logging.getLogger(__name__)

LOOKUP_KINDS = ("city", "country", "category", "language")

# Schemas of the thirteen operational database tables, with columns in CSV export order.
EXPORT_SCHEMAS = {
    "payment": CSV_DROPS["payment_export.csv"].schema,
    "rental": CSV_DROPS["rental_export.csv"].schema,
    "inventory": schemas.INVENTORY,
    "staff": schemas.STAFF,
    "film": schemas.FILM,
    "film_category": columns(film_id=ID, category_id=ID, last_update=TIMESTAMP_NTZ),
    "customer": schemas.CUSTOMER,
    "address": schemas.ADDRESS,
    "store": schemas.STORE,
    "city": columns(city_id=ID, city=TEXT, country_id=ID, last_update=TIMESTAMP_NTZ),
    "country": columns(country_id=ID, country=TEXT, last_update=TIMESTAMP_NTZ),
    "category": columns(category_id=ID, name=TEXT, last_update=TIMESTAMP_NTZ),
    "language": columns(language_id=ID, name=TEXT, last_update=TIMESTAMP_NTZ),
}

# A film export may have an extra category_id column. A non-null value takes precedence over film_category.
FILM_WITH_CATEGORY_SCHEMA = columns(schemas.FILM, category_id=ID)


def land_csv_files(lake: Lake, lines: DataFrame) -> None:
    """Land kiosk payment and rental files from numbered lines, packed but otherwise unchanged, including headers."""

    def land(file_name: str) -> None:
        lake.land_files(
            file_name, lines.where(F.col("file_name") == file_name), packed=True
        )

    with lake.delivery("the kiosks' files"):
        run_in_parallel(
            lake.spark, *[partial(land, file_name) for file_name in CSV_SCHEMAS]
        )


def land_csv_lines(
    lake: Lake, lines: DataFrame, file_names: Iterable[str] = tuple(CSV_SCHEMAS)
) -> None:
    """Compact the unparsed data lines of many small kiosk files into date-partitioned CSV files with headers."""

    def land(file_name: str) -> None:
        data_lines = lines.where(F.col("file_name") == file_name).where(IS_DATA_LINE)
        lake.land_lines(file_name, CSV_SCHEMAS[file_name].names, data_lines)

    run_in_parallel(lake.spark, *[partial(land, file_name) for file_name in file_names])


def malformed_records_table(lake: Lake, table_name: str) -> StoredTable:
    """Return the table that stores malformed export records as text. Undated exports have a null ``batch_date``."""
    return lake.findings(
        f"{table_name}.csv",
        "malformed",
        columns(batch_date=DATE, record=TEXT, reason=TEXT),
    )


def land_export(lake: Lake, export_dir: str, batch_date: date | None = None) -> None:
    """Land a CSV export of the operational database, with one ``<export_dir>/<table>.csv`` file or directory per table.

    The export covers one ``batch_date``. Omit it if the dated tables have ``batch_date=...`` subdirectories.
    Payments and rentals land as raw lines for the daily job to validate. The other tables are parsed here: a header
    mismatch fails the ingestion, and malformed records go to ``malformed_records_table``. The daily job will not run
    until the entire export has landed.
    """

    def with_batch_date(df: DataFrame) -> DataFrame:
        use_existing_date = batch_date is None and "batch_date" in df.columns
        return (
            df
            if use_existing_date
            else df.withColumn("batch_date", F.lit(batch_date).cast("date"))
        )

    def read_valid_records(name: str) -> DataFrame:
        path = f"{export_dir}/{name}.csv"
        has_category = (
            name == "film"
            and read_header(lake.spark, path) == FILM_WITH_CATEGORY_SCHEMA.names
        )
        df = read_csv_multiline(
            lake.spark,
            path,
            FILM_WITH_CATEGORY_SCHEMA if has_category else EXPORT_SCHEMAS[name],
        )
        return _quarantine_malformed(
            with_batch_date(df), malformed_records_table(lake, name)
        )

    def read_lookup(kind: str) -> DataFrame:
        id_col, name_col, *_ = EXPORT_SCHEMAS[kind].names
        return read_valid_records(kind).withColumnsRenamed(
            {id_col: "lookup_id", name_col: "lookup_name"}
        )

    def land_drop(name: str) -> None:
        lake.land_files(
            f"{name}_export.csv",
            with_batch_date(read_csv_lines(lake.spark, [f"{export_dir}/{name}.csv"])),
            packed=True,
        )

    def land_table(name: str) -> None:
        lake.land(
            name if name in CURRENT_EXTRACTS else f"{name}_snapshot",
            read_valid_records(name),
        )

    with lake.delivery(f"the export of {batch_date or export_dir}"):
        run_in_parallel(
            lake.spark,
            *[partial(land_drop, name) for name in ("payment", "rental")],
            *[
                partial(land_table, name)
                for name in (*CURRENT_EXTRACTS, "customer", "address", "store")
            ],
            lambda: lake.land(
                "film_snapshot",
                _join_categories(
                    read_valid_records("film"), read_valid_records("film_category")
                ),
            ),
            lambda: lake.land(
                "lookup_snapshot",
                union_with_labels(
                    {kind: read_lookup(kind) for kind in LOOKUP_KINDS}, "kind"
                ),
            ),
        )


def _quarantine_malformed(
    records: DataFrame, quarantine_table: StoredTable
) -> DataFrame:
    """Quarantine records with the wrong field count or no parsable ID (the first column), and return the rest."""
    reason = F.when(F.isnotnull("malformed"), "wrong number of cells").when(
        F.isnull(records.columns[0]), "no id"
    )
    record = F.coalesce("malformed", F.to_json(F.struct(*records.columns)))
    malformed = records.select(
        "batch_date", record.alias("record"), reason.alias("reason")
    ).where("reason IS NOT NULL")
    if not malformed.isEmpty():
        log.warning(
            "Some exported records are malformed; see %s.", quarantine_table.path
        )
        quarantine_table.replace_partitions(
            quarantine_table.partitions_of(malformed), malformed
        )
    return records.where(reason.isNull()).drop("malformed")


def _join_categories(films: DataFrame, film_categories: DataFrame) -> DataFrame:
    inline_category = (
        F.col("category_id") if "category_id" in films.columns else F.lit(None).cast(ID)
    )
    bridge = film_categories.selectExpr(
        "batch_date", "film_id", "true AS takes_links", "category_id AS link"
    ).distinct()
    join_keys = bridge.columns[:3]
    # Repartition by the join keys so that deduplicating and joining the films share one shuffle.
    joined = (
        films.withColumn("takes_links", inline_category.isNull())
        .repartition(*join_keys)
        .distinct()
        .join(bridge, join_keys, "left")
    )
    return joined.withColumn("category_id", F.coalesce(inline_category, "link"))
