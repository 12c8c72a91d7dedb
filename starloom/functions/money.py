"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import MONEY, TOTAL


def round_to_cents(column_name: str) -> Column:
    """Round an amount to cents, half away from zero. Return null if it is NaN, infinite or out of range."""
    return F.col(column_name).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum a monetary column, treating nulls and empty groups as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)
