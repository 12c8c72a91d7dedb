"""Date range partitioning, so that each declared range can be read independently."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.schemas import TEXT
from starloom.sources.table import Partition, StoredTable

UNROUTED = "unrouted"


class DateRange(NamedTuple):
    """A named date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: date
    end: date


def range_partitioned_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    ranges: Sequence[DateRange],
) -> StoredTable:
    """Return a table partitioned by ``range_name``. Rows outside every range go to the ``unrouted`` partition."""
    _check_ranges(ranges)
    when_clauses = " ".join(
        f"WHEN to_date(`{column}`) >= DATE '{start}' AND to_date(`{column}`) < DATE '{end}' THEN '{name}'"
        for name, start, end in ranges
    )
    range_partition = Partition(
        "range_name", TEXT, f"CASE {when_clauses} ELSE '{UNROUTED}' END"
    )
    return StoredTable(spark, path, schema, [range_partition], rebalance=False)


def _check_ranges(ranges: Sequence[DateRange]) -> None:
    names = [name for name, _, _ in ranges]
    if (
        not names
        or len({*names, UNROUTED}) <= len(names)
        or not all(re.fullmatch(r"\w+", name) for name in names)
    ):
        raise ValueError(
            f"Ranges need distinct one-word names other than {UNROUTED!r}; got {names}."
        )
    for name, start, end in ranges:
        if start >= end:
            raise ValueError(f"Range {name} is empty.")
    for earlier, later in pairwise(
        sorted(ranges, key=lambda date_range: date_range.start)
    ):
        if earlier.end > later.start:
            raise ValueError(f"Ranges {earlier.name} and {later.name} overlap.")
