"""Predicates for detecting missing values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Placeholder strings that upstream exporters write for null.
NULL_MARKERS = ("None", "NULL")


def is_absent(value: Column, data_type: DataType) -> Column:
    """Check for null, or NaN in a floating-point column."""
    return (
        value.isNull() | F.isnan(value)
        if isinstance(data_type, (FloatType, DoubleType))
        else value.isNull()
    )


def is_missing(value: Column, data_type: DataType, exact: bool = False) -> Column:
    """Check for null, NaN, or a string that is empty or contains a null marker. ``exact`` requires a full match."""
    if not isinstance(data_type, StringType):
        return is_absent(value, data_type)
    marker_checks = [
        value == marker if exact else value.contains(marker) for marker in NULL_MARKERS
    ]
    return reduce(or_, marker_checks, value.isNull() | (value == ""))


def is_missing_cell(cell: Column) -> Column:
    """Check whether an unparsed CSV cell is missing, including the literal string ``NaN``."""
    return is_missing(cell, StringType()) | (cell == "NaN")
