"""Shared helpers for incremental loads.

Each load takes a sequence of batch dates. A nightly run passes one date. Multiple dates, such as in a backfill after
an outage or a replay, are loaded in a single pass with the same result as loading them sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Counts of rows produced and written for one batch and table."""

    table: str
    batch_date: date
    yielded: int
    written: int


def of_batches(df: DataFrame, batches: Sequence[date]) -> DataFrame:
    return df.where(F.col("batch_date").isin(list(batches)))


def build_batch_reports(
    table_name: str, counts_df: DataFrame, batches: Sequence[date]
) -> list[BatchReport]:
    """Build reports from (batch, yielded, written) rows. An empty batch logs a warning but does not fail."""
    counts = {batch_date: row_counts for batch_date, *row_counts in counts_df.collect()}
    for batch_date in sorted(set(batches) - set(counts)):
        log.warning("Batch %s yields no rows for %s.", batch_date, table_name)
    return [
        BatchReport(table_name, batch_date, *counts.get(batch_date, (0, 0)))
        for batch_date in batches
    ]


def append_new_rows(
    table: StoredTable, flagged: DataFrame, batches: Sequence[date]
) -> list[BatchReport]:
    """Append the rows flagged ``is_new``, skipping the write if there are none. ``flagged`` is read twice."""
    reports = build_batch_reports(
        table.name,
        flagged.groupBy("insert_date").agg(F.count("*"), F.count_if("is_new")),
        batches,
    )
    if any(report.written for report in reports):
        table.append(flagged.where("is_new"))
    return reports
