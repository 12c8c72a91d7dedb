"""Daily job that loads the lake's dated folders into the star schema and releases it to the mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_array
from starloom.functions.money import total
from starloom.operators.rows import union_with_labels, union_all
from starloom.plans.changed_entities import ChangedEntityLoad
from starloom.plans.checked_release import CheckedRelease
from starloom.plans.dimensions import (
    build_dim_date_from_sales,
    load_dates,
    load_films,
    load_stores_and_customers,
)
from starloom.plans.facts import SaleSources, load_sales
from starloom.plans.loading import BatchReport
from starloom.plans.run_log import Progress, RunLog
from starloom.plans.validation import (
    CSV_DROPS,
    TYPED_DROPS,
    read_cleaned_rows,
    validate_deliveries,
)
from starloom.schemas import CURRENT_EXTRACTS, DATED_SOURCES
from starloom.session import run_in_parallel
from starloom.sources.lake import Lake
from starloom.sources.warehouse import LOAD_BATCH, Mart, Warehouse, import_history

log = logging.getLogger(__name__)

Task = Callable[[Sequence[date]], list[BatchReport]]

RELEASE_TASK = "release_mart"

SOURCES = (*DATED_SOURCES, *CSV_DROPS)


def import_warehouse(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> None:
    """Bootstrap a warehouse from legacy facts and customer versions, and release them to the mart."""
    run_in_parallel(
        warehouse.spark,
        lambda: import_history(warehouse.fact_sale, sales),
        lambda: import_history(warehouse.dim_customer, customers),
        lambda: import_history(warehouse.dim_date, build_dim_date_from_sales(sales)),
    )
    Mart(warehouse).release()


def reset_warehouse(warehouse: Warehouse) -> None:
    """Truncate the star schema and the mart and reset all progress, so the next run starts from the oldest batch."""
    RunLog(warehouse).record("reset", "started", lambda _: Progress())
    warehouse.recreate_star()
    Mart(warehouse).release()


class DailyJob:
    """Loads a warehouse from a lake. All state between runs is persisted to storage.

    With ``check_keys``, every batch is released by a ``CheckedRelease``. With ``changed_only``, the dimensions are
    loaded by a ``ChangedEntityLoad``, which produces the same versions.
    """

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        check_keys: bool = False,
        changed_only: bool = False,
    ) -> None:
        self.lake = lake
        self.warehouse = warehouse
        self.mart = Mart(warehouse)
        self.log = RunLog(warehouse)
        self.check_keys = check_keys
        self.changed_only = changed_only

    def run(self, batch_date: date) -> list[BatchReport]:
        """Load the warehouse and the mart up to ``batch_date``.

        History must be loaded in order, so earlier pending batches are included in the same pass, and an
        interrupted run is resumed. Completed tasks are skipped. Any failure is logged and re-raised, and leaves
        the mart unchanged.

        Nothing is loaded while a landing is incomplete. A batch, or one of its sources, that lands after its date
        was loaded is rejected and requires a ``replay``. A source that delivers no data is not an error.
        """
        self._complete_rewind()
        landed = self._landed(batch_date)
        due_batches = self._due_batches(landed, batch_date)
        if not due_batches:
            log.info("No batch is due.")
            return []

        self.log.record(
            "run", "started", lambda progress: progress.with_taken(due_batches, landed)
        )
        reports = []
        for stage in self._stages():
            steps = [
                partial(self._perform, name, task, due_batches)
                for name, task in stage.items()
            ]
            reports += [
                report
                for result in run_in_parallel(self.warehouse.spark, *steps)
                for report in result
            ]
        return reports

    def catch_up(self) -> list[BatchReport]:
        """Run up to the latest batch that has landed."""
        return self.run(date.max)

    def replay(
        self, from_date: date, exclude: Collection[date] = ()
    ) -> list[BatchReport]:
        """Roll back all batches from ``from_date`` onward and reload them from the lake.

        Use this after a corrected or late-arriving delivery, or to skip the bad batches in ``exclude``. Later
        batches are replayed too, because their output depends on previously loaded data. The mart serves the
        previous release until the replay completes.
        """
        if from_date < self.lake.horizon():
            raise ValueError(
                f"Batches before {self.lake.horizon()} have left the lake and cannot be replayed."
            )
        if any(day < from_date for day in exclude):
            raise ValueError("Only replayed batches can be left out.")
        self.lake.require_complete(*SOURCES, *CURRENT_EXTRACTS)
        self._complete_rewind()
        prior_progress = self.log.progress()
        skipped = [
            *(day for day in prior_progress.skipped if day < from_date),
            *exclude,
        ]
        self.log.record(
            "rewind",
            "started",
            lambda progress: replace(progress, rewinding=from_date, skipped=skipped),
        )
        reports = self.run(prior_progress.last_taken)
        if not reports and from_date <= prior_progress.last_taken:
            # All rolled-back batches were excluded, so the rollback has not been released to the mart yet.
            self._release([self.log.progress().reached(RELEASE_TASK)])
        return reports

    def growth(self) -> DataFrame:
        """Return ``rows_added``, ``rows_total`` and (fact only) ``amount_added`` per batch and star schema table."""
        table_dfs = {}
        for name, table in self.warehouse.star.items():
            df = table.read(layout=True)
            amount_cols = [column for column in df.columns if column == "sale_amount"]
            table_dfs[name] = df.selectExpr(
                f"{LOAD_BATCH.name} AS batch_date", "true AS is_row", *amount_cols
            )
        batch_dates = self.warehouse.spark.range(1).select(
            F.explode(date_array(self.lake.batches(*SOURCES)))
        )
        batch_spine = union_with_labels(
            dict.fromkeys(table_dfs, batch_dates.toDF("batch_date")), "table_name"
        )
        amount = F.when(
            F.col("table_name") == self.warehouse.fact_sale.name, total("sale_amount")
        )
        added = (
            union_all(
                [union_with_labels(table_dfs, "table_name"), batch_spine],
                fill_missing=True,
            )
            .groupBy("batch_date", "table_name")
            .agg(F.count("is_row").alias("rows_added"), amount.alias("amount_added"))
        )
        rows_total = F.sum("rows_added").over(
            Window.partitionBy("table_name").orderBy(F.asc_nulls_first("batch_date"))
        )
        totals = added.select(
            "batch_date",
            "table_name",
            "rows_added",
            rows_total.alias("rows_total"),
            "amount_added",
        )
        return totals.where("batch_date IS NOT NULL")

    def _landed(self, batch_date: date) -> dict[str, list[date]]:
        """Return each source's batch dates. All landings must be complete unless ``batch_date`` is already released."""
        landed = {source: self.lake.batches(source) for source in SOURCES}
        if batch_date > self.log.progress().reached(RELEASE_TASK):
            self.lake.require_complete(*SOURCES, *CURRENT_EXTRACTS)
        return landed

    def _due_batches(
        self, landed: Mapping[str, Sequence[date]], batch_date: date
    ) -> list[date]:
        progress = self.log.progress()
        high_watermark = max(progress.finished.values(), default=date.min)
        deliveries = sorted(
            (day, source)
            for source, days in landed.items()
            for day in days
            if day not in progress.skipped
        )
        for day, source in deliveries:
            if day <= high_watermark and day not in progress.taken:
                raise ValueError(
                    f"Batch {day} landed after later ones were loaded; replay from that date."
                )
            if day <= high_watermark and day not in progress.sources.get(source, [day]):
                raise ValueError(
                    f"The {source} of {day} landed after that batch was loaded; replay from that date."
                )
        last_released = progress.reached(RELEASE_TASK)
        end_date = max(batch_date, progress.last_taken)
        return (
            []
            if batch_date <= last_released
            else sorted(
                {day for day, _ in deliveries if last_released < day <= end_date}
            )
        )

    def _stages(self) -> list[dict[str, Task]]:
        """Return each stage's tasks by name. Tasks within a stage are independent and run in parallel."""
        incremental = ChangedEntityLoad(self.lake, self.warehouse)
        return [
            {
                f"validate_{source}": partial(validate_deliveries, self.lake, source)
                for source in TYPED_DROPS
            },
            {
                "load_dim_date": self._load_dates,
                "load_dim_film": (
                    incremental.load_films if self.changed_only else self._load_films
                ),
                "load_dim_store_customer": (
                    incremental.load_residents
                    if self.changed_only
                    else self._load_residents
                ),
            },
            {"load_fact_sale": self._load_sales},
            {RELEASE_TASK: self._release},
        ]

    def _perform(
        self, name: str, task: Task, due_batches: Sequence[date]
    ) -> list[BatchReport]:
        watermark = self.log.progress().reached(name)
        batches = [day for day in due_batches if day > watermark]
        if not batches:
            return []
        try:
            reports = task(batches)
        except Exception as error:
            self.log.record(
                name,
                "failed",
                batches=batches,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        details = {
            "batches": batches,
            "reports": [asdict(report) for report in reports],
        }
        self.log.record(
            name,
            "succeeded",
            lambda progress: progress.with_finished(name, batches[-1]),
            **details,
        )
        return reports

    def _complete_rewind(self) -> None:
        from_date = self.log.progress().rewinding
        if from_date:
            for table in reversed(self.warehouse.star.values()):
                table.replace_where(F.col(LOAD_BATCH.name) >= from_date)
            ChangedEntityLoad(self.lake, self.warehouse).forget()
            self.log.record("rewind", "succeeded", Progress.rewound)

    def _cleaned_drops(self, batches: Sequence[date]) -> list[DataFrame]:
        return [read_cleaned_rows(self.lake, source, batches) for source in TYPED_DROPS]

    def _load_dates(self, batches: Sequence[date]) -> list[BatchReport]:
        return load_dates(self.warehouse, *self._cleaned_drops(batches), batches)

    def _load_films(self, batches: Sequence[date]) -> list[BatchReport]:
        snapshots = [
            self.lake.read(f"{name}_snapshot", batches) for name in ("film", "lookup")
        ]
        return load_films(self.warehouse, *snapshots, batches)

    def _load_residents(self, batches: Sequence[date]) -> list[BatchReport]:
        snapshots = [
            self.lake.read(f"{name}_snapshot", batches)
            for name in ("store", "customer", "address", "lookup")
        ]
        return load_stores_and_customers(self.warehouse, *snapshots, batches)

    def _load_sales(self, batches: Sequence[date]) -> list[BatchReport]:
        sources = SaleSources(
            *self._cleaned_drops(batches),
            self.lake.read("inventory"),
            self.lake.read("staff"),
        )
        return load_sales(self.warehouse, sources, batches)

    def _release(self, batches: Sequence[date]) -> list[BatchReport]:
        if self.check_keys:
            for batch in batches:
                CheckedRelease(self.warehouse).release(batch)
        else:
            self.mart.release()
        return []
