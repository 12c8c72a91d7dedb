"""The data lake: one date partition per source and batch, retained for two weeks for replay.

::

    <lake>/payment_drop/batch_date=2007-12-20/copy=raw/               immutable raw data
    <lake>/payment_drop/batch_date=2007-12-20/copy=payment_cleaned/   rows that passed validation
    <lake>/payment.csv/batch_date=2007-12-20/...                      same layout for CSV sources
    <lake>/inventory/                                                 current extract, not partitioned by date
    <lake>/quality/payment_drop/rejected/                             rejected rows and data quality metrics
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.calendar import batch_dates
from starloom.schemas import (
    CSV_DROP,
    CURRENT_EXTRACTS,
    DATE,
    ID,
    INPUT_TABLES,
    TEXT,
    columns,
)
from starloom.sources.csv_files import (
    CSV_OPTIONS,
    PACKED_LINE,
    read_csv_lines,
    scan_lines,
)
from starloom.sources.files import Folder, Journal, TemporaryFolder
from starloom.sources.inputs import empty_dataframe
from starloom.sources.table import BY_BATCH, PARQUET_OPTIONS, Partition, StoredTable

REPLAY_DAYS = 14

# Files with more lines than this are split into parts so that no single task writes the whole file.
_LINES_PER_PART = 2_000_000

# One input split of these sources holds tens of millions of narrow rows, too many to sort by batch in task memory.
_DENSE_SOURCES = ("inventory_snapshot",)
_ROWS_PER_TASK = 2_000_000

_SCANNED_LINE = columns(
    line_text=TEXT,
    file_path=TEXT,
    split_start=ID,
    position=ID,
    file_id=ID,
    batch_date=DATE,
)


class IncompleteDeliveryError(RuntimeError):
    """Raised when a delivery has started but not completed, so a batch may be missing rows."""


class Lake:
    def __init__(self, spark: SparkSession, root: str | Folder) -> None:
        self.spark = spark
        self._folder = root if isinstance(root, Folder) else Folder(spark, root)
        self.root = self._folder.path
        self._retention = Journal(spark, f"{self.root}/_retention")
        self._deliveries = Journal(spark, f"{self.root}/_deliveries")

    def batches(self, *sources: str) -> list[date]:
        """Return the sorted dates for which any of the sources has a complete, unexpired batch."""
        landed = {
            day
            for source in sources
            for day in self._on_storage(source) - self._unfinished(source)
        }
        cutoff_date = self.horizon()
        return sorted(day for day in landed if day >= cutoff_date)

    @contextmanager
    def delivery(self, name: str) -> Iterator[None]:
        """Land several sources as one delivery. On failure, it stays open until one with the same name succeeds."""
        self._deliveries.add({"open": sorted({*self._open_deliveries(), name})})
        yield
        self._deliveries.add(
            {"open": [other for other in self._open_deliveries() if other != name]}
        )

    def require_complete(self, *sources: str, patience: float = 0) -> None:
        """Raise if any delivery, or a landing for any of ``sources``, is still open after ``patience`` seconds."""
        deadline = time.monotonic() + patience
        while names := [
            *self._open_deliveries(),
            *(source for source in sources if self._landings(source).latest()),
        ]:
            if time.monotonic() >= deadline:
                raise IncompleteDeliveryError(
                    f"Not completely landed: {', '.join(names)}. Land it again or abandon it."
                )
            time.sleep(1)

    def abandon_landings(self) -> None:
        """Abandon all failed landings and treat their data as not delivered."""
        for source in (
            name.partition("/")[0] for name in self._folder.glob("*/_landings")
        ):
            if self._landings(source).latest():
                self._require_whole_folders(source)
                self._landings(source).add({})
        self._deliveries.add({"open": []})

    def land(self, source: str, df: DataFrame) -> None:
        """Ingest a source: write dated rows to their batch partitions, or overwrite a current extract.

        Existing batches are skipped, so landing is idempotent. New batches become readable only after the whole
        write completes. A failed landing stays open until its batches have landed or, if it failed before reading
        their dates, until the source next lands; use ``delivery`` to cover that case.
        Only dense sources are shuffled; otherwise each Spark partition writes one file per batch it contains.
        """
        if source in CURRENT_EXTRACTS:
            self._landings(source).add({"there_before": []})
            self._extract(source).overwrite(df)
            self._landings(source).add({})
        else:
            self._land_batches(
                source,
                df.select(*INPUT_TABLES[source].names),
                "parquet",
                PARQUET_OPTIONS,
            )

    def land_files(
        self, source: str, lines_df: DataFrame, packed: bool = False
    ) -> None:
        """Ingest CSV files (``file_id``, ``batch_date``, ``line_no``, ``line_text``) with their text unchanged.

        Each file is written to ``file=<id>``. Every part of a large file starts with the header, empty if missing.
        With ``packed``, files are instead compacted into shared Parquet files of numbered lines, so that read and
        write costs scale with data size rather than file count.
        """
        file_keys = ["batch_date", "file"]
        keyed_df = lines_df.selectExpr(
            "*", "file_id AS file", f"line_no div {_LINES_PER_PART} AS part"
        )
        header_expr = F.expr(
            "coalesce(min(if(line_no = 1, line_text, NULL)), '') AS line_text"
        )
        if packed:
            # Null out the text of data lines first so that each task can deduplicate a file to one or two rows.
            candidates_df = keyed_df.selectExpr(
                *file_keys,
                "1 AS line_no",
                "if(line_no = 1, line_text, NULL) AS line_text",
            )
            headers_df = (
                candidates_df.distinct().groupBy(*file_keys, "line_no").agg(header_expr)
            )
            numbered_df = headers_df.unionByName(
                keyed_df.where("line_no != 1").select(*headers_df.columns)
            )
            self._land_batches(
                source,
                numbered_df.to(columns(PACKED_LINE, batch_date=DATE)),
                "parquet",
                PARQUET_OPTIONS,
            )
            return
        file_headers_df = keyed_df.groupBy(*file_keys).agg(
            header_expr, F.collect_set("part").alias("parts")
        )
        headers_df = file_headers_df.selectExpr(
            *file_keys, "explode(parts) AS part", "NULL AS line_no", "line_text"
        )
        parts_df = headers_df.unionByName(
            keyed_df.where("line_no != 1").select(*headers_df.columns)
        )
        self._land_batches(
            source, parts_df, "text", {}, folders=["file", "part"], order="line_no"
        )

    def land_lines(
        self, file_name: str, header: Iterable[str], lines_df: DataFrame
    ) -> None:
        """Write data lines (``batch_date``, ``line_text``) verbatim to evenly sized CSV files.

        Each line is written as a single unquoted field, so the delimiter is a sequence that no line contains.
        """
        verbatim_options = {
            "sep": "\x1f\x1e\x1d",
            "quote": "",
            "escape": "",
            "escapeQuotes": "false",
            "comment": "\n",
        }
        csv_df = lines_df.select(
            "batch_date", F.col("line_text").alias(",".join(header))
        )
        self._land_batches(
            file_name,
            csv_df.hint("rebalance", "batch_date"),
            "csv",
            CSV_OPTIONS | verbatim_options,
        )

    def read(self, source: str, batches: Collection[date] | None = None) -> DataFrame:
        """Read a source's raw data with its declared schema, scanning only the partitions for ``batches``."""
        if source in CURRENT_EXTRACTS:
            return self._extract(source).read()
        schema = INPUT_TABLES[source]
        folders = self._raw_folders(source, batches)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{source}"
        )
        return reader.parquet(*folders).select(*schema.names)

    def read_lines(
        self, file_name: str, batches: Collection[date] | None = None
    ) -> DataFrame:
        """Read the CSV files landed under ``file_name`` as numbered lines."""
        schema = columns(CSV_DROP, file_path=TEXT)
        folders = self._raw_folders(file_name, batches)
        if not folders:
            return empty_dataframe(self.spark, schema)
        lines_df = read_csv_lines(self.spark, folders)
        return lines_df.withColumn("file_name", F.lit(file_name)).select(*schema.names)

    def scan_lines(self, source: str, batches: Collection[date]) -> DataFrame:
        """Read CSV lines without line numbers, which avoids copying the data; see ``csv_files.scan_lines``."""
        folders = self._raw_folders(source, batches)
        return (
            scan_lines(self.spark, folders)
            if folders
            else empty_dataframe(self.spark, _SCANNED_LINE)
        )

    def arrivals(self, source: str) -> DataFrame:
        """Return a stream of the ``batch_date`` of every row that lands for a source.

        Use it only to identify batches to load. Rows may belong to an open landing or an expired batch, so each
        micro-batch must call ``require_complete`` and then ``read`` its batches.
        """
        options = {"basePath": f"{self.root}/{source}", "ignoreMissingFiles": "true"}
        reader = self.spark.readStream.schema(
            columns(INPUT_TABLES[source], copy=TEXT)
        ).options(**options)
        return reader.parquet(f"{self.root}/{source}/batch_date=*/copy=raw").select(
            "batch_date"
        )

    def cleaned_copy(
        self, source: str, name: str, schema: StructType, **table_options: Any
    ) -> StoredTable:
        """Return the table for a source's cleaned data, stored next to the raw data in each batch partition."""
        partitions = (*BY_BATCH, Partition("copy", TEXT, f"'{name}'"))
        return StoredTable(
            self.spark, f"{self.root}/{source}", schema, partitions, **table_options
        )

    def findings(self, source: str, name: str, schema: StructType) -> StoredTable:
        """Return a table of a source's validation results, partitioned by batch."""
        return StoredTable(
            self.spark, f"{self.root}/quality/{source}/{name}", schema, BY_BATCH
        )

    def horizon(self) -> date:
        """Return the retention cutoff: the earliest batch date that has not expired."""
        return date.fromisoformat(
            self._retention.latest().get("expired_before", date.min.isoformat())
        )

    def expire(self, today: date, keep_days: int = REPLAY_DAYS) -> list[str]:
        """Expire the batches dated more than ``keep_days`` before ``today`` and return their folders.

        Expired raw and cleaned data can no longer be read or replayed. Folders are deleted only from a temporary
        lake created by this run; otherwise cleanup is left to the storage lifecycle rules.
        """
        cutoff_date = today - timedelta(days=keep_days)
        if cutoff_date > self.horizon():
            self._retention.add({"expired_before": cutoff_date})
        expired = [
            name
            for name in self._folder.glob("*/batch_date=*")
            if _parse_batch_date(name) < cutoff_date
        ]
        for source in {name.partition("/")[0] for name in expired}:
            cleaned_table = StoredTable(self.spark, f"{self.root}/{source}", columns())
            cleaned_table.replace_batches(
                [_parse_batch_date(name) for name in expired], None
            )
        if isinstance(self._folder, TemporaryFolder):
            for name in expired:
                self._folder.remove(name)
        return [f"{self.root}/{name}" for name in expired]

    def _extract(self, source: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{source}", CURRENT_EXTRACTS[source]
        )

    def _raw_folders(self, source: str, batches: Collection[date] | None) -> list[str]:
        days = [
            day for day in self.batches(source) if batches is None or day in batches
        ]
        return [f"{self.root}/{source}/batch_date={day}/copy=raw" for day in days]

    def _open_deliveries(self) -> list[str]:
        return self._deliveries.latest().get("open", [])

    def _landings(self, source: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{source}/_landings")

    def _on_storage(self, source: str) -> set[date]:
        return {
            _parse_batch_date(name)
            for name in self._folder.glob(f"{source}/batch_date=*/copy=raw")
        }

    def _unfinished(self, source: str) -> set[date]:
        """Return the batch dates of an uncommitted landing, whose folders may be missing files."""
        existing_batches = self._landings(source).latest().get("there_before")
        if existing_batches is None:
            return set()
        return self._on_storage(source) - {
            date.fromisoformat(day) for day in existing_batches
        }

    def _land_batches(
        self,
        source: str,
        df: DataFrame,
        file_format: str,
        options: Mapping[str, str],
        folders: Sequence[str] = (),
        order: str | None = None,
    ) -> None:
        """Write new batches, subpartitioned by ``folders``. The ``order`` column sorts each file and is not written."""
        self._require_whole_folders(source)
        journal = self._landings(source)
        existing_batches = sorted(self._on_storage(source))
        # Batches from a failed landing stay pending so that landing other dates does not mark it complete.
        pending_batches = journal.latest().get("owed", [])
        journal.add({"there_before": existing_batches, "owed": pending_batches})
        pending_batches = sorted({*pending_batches, *map(str, batch_dates(df))})
        journal.add({"there_before": existing_batches, "owed": pending_batches})

        partition_cols = ["batch_date", "copy", *folders]
        # A literal ``copy`` would be optimized out of the sort, making the writer re-sort without ``order``.
        copy_col = F.when(F.isnotnull("batch_date"), "raw")
        new_df = df.where(~F.col("batch_date").isin(existing_batches)).withColumn(
            "copy", copy_col
        )
        if order:
            new_df = (
                new_df.repartition("batch_date", *folders)
                .sortWithinPartitions(*partition_cols, order)
                .drop(order)
            )
        elif source in _DENSE_SOURCES:
            new_df = new_df.repartitionByRange(
                new_df.count() // _ROWS_PER_TASK + 1, "batch_date", new_df.columns[0]
            )
        (
            new_df.write.format(file_format)
            .options(**options)
            # A unique attempt ID keeps this write from committing files staged by a crashed write.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .partitionBy(*partition_cols)
            .mode("append")
            .save(f"{self.root}/{source}")
        )
        pending_batches = sorted(
            set(pending_batches) - set(map(str, self._on_storage(source)))
        )
        journal.add({"owed": pending_batches} if pending_batches else {})

    def _require_whole_folders(self, source: str) -> None:
        if partial_folders := sorted(
            f"{self.root}/{source}/batch_date={day}" for day in self._unfinished(source)
        ):
            raise IncompleteDeliveryError(
                f"A landing stopped halfway; remove {', '.join(partial_folders)} first."
            )


def _parse_batch_date(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[1].removeprefix("batch_date="))
