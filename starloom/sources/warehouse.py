"""The warehouse written by load jobs and the data mart queried by analysts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.sources.files import Journal
from starloom.sources.table import Partition, StoredTable

# Partition by load batch so that one batch can be replaced without rewriting the others.
LOAD_BATCH = Partition("load_batch", schemas.DATE, "insert_date")
PAYMENT_HALF = Partition(
    "payment_half",
    schemas.TEXT,
    "lpad(year(payment_date), 4, '0') || if(month(payment_date) <= 6, 'h1', 'h2')",
)

# The batch in which a validated sale was published to the mart.
RELEASE_BATCH = Partition("release_batch", schemas.DATE)


def half_year(day: date) -> str:
    """Return the ``payment_half`` partition value for a payment date."""
    return f"{day.year:04d}h{1 if day.month <= 6 else 2}"


class Warehouse:
    """A star schema of four dimension tables and one fact table, stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.dim_date = self.table("dim_date", schemas.DIM_DATE, [LOAD_BATCH])
        self.dim_film = self.table(
            "dim_film", schemas.DIM_FILM, [LOAD_BATCH], sort_by=["film_id"]
        )
        self.dim_store = self.table(
            "dim_store", schemas.DIM_STORE, [LOAD_BATCH], sort_by=["store_id"]
        )
        self.dim_customer = self.table(
            "dim_customer", schemas.DIM_CUSTOMER, [LOAD_BATCH], sort_by=["customer_id"]
        )
        self.fact_sale = self.table(
            "fact_sale",
            schemas.FACT_SALE,
            [PAYMENT_HALF, LOAD_BATCH],
            sort_by=["payment_id"],
        )

    @property
    def star(self) -> dict[str, StoredTable]:
        """The five star schema tables, keyed by name, in load order."""
        tables = (
            self.dim_date,
            self.dim_film,
            self.dim_store,
            self.dim_customer,
            self.fact_sale,
        )
        return {table.name: table for table in tables}

    def read_star(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.star.items()}

    def table(
        self,
        name: str,
        schema: StructType,
        partitions: Sequence[Partition] = (),
        **table_options: Any,
    ) -> StoredTable:
        """Return a table under the warehouse root. Jobs also use this for their own reject and state tables."""
        return StoredTable(
            self.spark, f"{self.root}/{name}", schema, partitions, **table_options
        )

    def recreate_star(self) -> None:
        """Drop the star schema tables, fact table first, and recreate them empty. Other tables are unaffected."""
        for table in reversed(self.star.values()):
            table.drop()
        for table in self.star.values():
            table.create()


def append_in_bulk(table: StoredTable, rows: DataFrame) -> None:
    """Bulk append rows that belong to no lake batch, using a null ``load_batch`` to avoid small daily partitions.

    Files are clustered by the table's sort key, so loads can skip most files and repairs rewrite only a few.
    """
    clustered_df = (
        rows.repartitionByRange(*table.sort_by, "insert_date")
        if table.sort_by
        else rows
    )
    replace(table, rebalance=False).append(
        clustered_df.withColumn(LOAD_BATCH.name, F.lit(None).cast("date"))
    )


def import_history(table: StoredTable, rows: DataFrame) -> None:
    """Initialize a star schema table with historical rows loaded before the lake's first batch."""
    if table.folders():
        raise ValueError(
            f"{table.name} already holds rows; reset the warehouse before importing history."
        )
    append_in_bulk(table, rows)
    table.create()


class Mart:
    """A snapshot of the star schema as of the last fully successful batch.

    A release pins one version of each warehouse table. Data files are immutable, so publishing copies no data,
    and all five tables advance atomically. A release that ran key checks exposes a version of the mart's own
    ``checked_sales`` instead of the warehouse fact table, and limits the dimensions to the validated batch or earlier.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._releases = Journal(warehouse.spark, f"{warehouse.root}/_releases")
        self.checked_sales = warehouse.table(
            "mart/fact_sale",
            schemas.FACT_SALE,
            [PAYMENT_HALF, RELEASE_BATCH],
            sort_by=["payment_id"],
            rebalance=False,
        )

    def versions(self) -> dict[str, int]:
        """Return the published version of each table, or 0 (the empty table) before the first release."""
        return self._latest()["versions"]

    def checked(self) -> dict[str, Any] | None:
        """Return the current release's validation metadata, if any."""
        return self._latest()["checked"]

    def release(self, validation: dict[str, Any] | None = None) -> None:
        """Publish the current warehouse state. ``validation`` holds the checked ``batch`` and sales ``version``."""
        versions = {
            name: table.version() for name, table in self._warehouse.star.items()
        }
        if (release := {"versions": versions, "checked": validation}) != self._latest():
            self._releases.add(release)

    def tables(
        self, paid_from: datetime | None = None, paid_before: datetime | None = None
    ) -> dict[str, DataFrame]:
        """Read all five tables from the same release.

        The fact table includes ``payment_half`` for partition pruning. If either bound is given, it is filtered to
        the sales paid in that range, and only the overlapping half-year partitions are read.
        """
        release = self._latest()
        star_tables = self._warehouse.star
        star_dfs = {
            name: star_tables[name].read(version, layout=True)
            for name, version in release["versions"].items()
        }
        if validation := release["checked"]:
            batch_filter = f"{LOAD_BATCH.name} IS NULL OR {LOAD_BATCH.name} <= DATE '{validation['batch']}'"
            star_dfs = {name: df.where(batch_filter) for name, df in star_dfs.items()}
            star_dfs["fact_sale"] = self.checked_sales.read(
                validation["version"], layout=True
            )
        star_dfs["fact_sale"] = _filter_by_payment_date(
            star_dfs["fact_sale"], paid_from, paid_before
        )
        return {
            name: df.drop(LOAD_BATCH.name, RELEASE_BATCH.name)
            for name, df in star_dfs.items()
        }

    def reclaimable_folders(self) -> list[str]:
        """List star schema folders unused by this release or any later version. Call only while no load is running."""
        pinned_versions = [
            (self._warehouse.star[name], version)
            for name, version in self.versions().items()
        ]
        pinned_versions.append(
            (
                self.checked_sales,
                (self.checked() or {}).get("version", self.checked_sales.version()),
            )
        )
        return [
            folder
            for table, version in pinned_versions
            for folder in table.retired_folders(version)
        ]

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the sales paid between the dates, inclusive, reading only the overlapping half-year partitions."""
        bounds = (
            datetime.combine(day, time.min)
            for day in (start_date, end_date + timedelta(days=1))
        )
        return self.tables(*bounds)["fact_sale"].select(*schemas.FACT_SALE.names)

    def _latest(self) -> dict[str, Any]:
        return {
            "versions": dict.fromkeys(self._warehouse.star, 0),
            "checked": None,
        } | self._releases.latest()


def _filter_by_payment_date(
    sales_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        sales_df = sales_df.where(
            f"payment_date >= TIMESTAMP_NTZ '{start}' AND {PAYMENT_HALF.name} >= '{half_year(start)}'"
        )
    if end:
        last_half = half_year(end - timedelta.resolution)
        sales_df = sales_df.where(
            f"payment_date < TIMESTAMP_NTZ '{end}' AND {PAYMENT_HALF.name} <= '{last_half}'"
        )
    return sales_df
