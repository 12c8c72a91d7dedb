"""Sale count and revenue measures shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.money import total


def sales_aggregates() -> list[Column]:
    """Return ``sale_count`` and ``revenue`` aggregates for fact rows. Refunds are included; null amounts count as 0."""
    return [F.count("*").alias("sale_count"), total("sale_amount").alias("revenue")]


def subtotal_aggregates() -> list[Column]:
    """Return aggregates that roll up ``sale_count`` and ``revenue`` from pre-aggregated rows."""
    return [F.sum("sale_count").alias("sale_count"), total("revenue").alias("revenue")]
