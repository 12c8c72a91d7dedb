"""Operators for extracting calendar dates and filling gaps in daily series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, date_key
from starloom.operators.rows import filter_not_null, union_all
from starloom.session import materialize


def batch_dates(*dfs: DataFrame, column: str = "batch_date") -> list[date]:
    """Return the sorted distinct batch dates across the DataFrames. Safe to collect: at most one row per day."""
    dates_df = filter_not_null(
        union_all(df.select(column) for df in dfs), column
    ).distinct()
    return sorted(row[0] for row in dates_df.collect())


def union_dates(
    sources: Sequence[tuple[DataFrame, Sequence[str]]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given timestamp columns into a single ``moment`` column, keeping nulls and duplicates.

    ``role`` holds the source column name. Each source is scanned once, regardless of how many columns it contributes.
    """
    return union_all(
        df.unpivot(list(keep), list(timestamp_cols), "role", "moment")
        for df, timestamp_cols in sources
    )


def distinct_dates(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distinct calendar dates (``date``) in the ``moment`` column per combination of ``keep`` columns."""
    return (
        filter_not_null(df, "moment")
        .select(*keep, F.to_date("moment").alias("date"))
        .distinct()
    )


def with_date_attributes(dates_df: DataFrame) -> DataFrame:
    """Add the date key and calendar attributes for each ``date``."""
    return dates_df.withColumns(
        {"datekey": date_key("date"), **calendar_attributes("date")}
    )


def fill_missing_days(
    daily: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and day from each key's first date to its last, zero-filling missing measures.

    ``daily`` must have at most one row per key and day, and all its other columns must be numeric.
    """
    daily = materialize(daily)
    date_ranges = daily.groupBy(*keys).agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("_days")
    )
    measures = [field for field in daily.schema if field.name not in (*keys, date_col)]
    return (
        date_ranges.select(*keys, F.explode("_days").alias(date_col))
        .join(daily, [*keys, date_col], "left")
        .withColumns(
            {
                field.name: F.coalesce(field.name, F.lit(0).cast(field.dataType))
                for field in measures
            }
        )
    )
