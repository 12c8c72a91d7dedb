"""Casts to the column types declared in a relational warehouse, such as ``varchar(50)`` or ``smallint``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from starloom.functions.cells import matches_pattern

# Maximum number of digits guaranteed to fit in each integer type.
_MAX_SAFE_DIGITS = {"smallint": 4, "int": 9, "bigint": 18}


def max_text_length(declared_type: str) -> int | None:
    """Return the length limit of a ``char(n)`` or ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def cast_to_declared_type(
    value: Column, source_type: DataType, declared_type: str
) -> Column:
    """Cast a value from ``source_type`` to ``declared_type``. Values that do not fit become null, never truncated.

    A string is cast to an integer only if it is a numeric code: plain digits, optionally with the ``.0`` suffix left
    by an upstream floating-point conversion.
    """
    max_length = max_text_length(declared_type)
    if max_length is not None:
        return F.when(F.length(value) <= max_length, value.cast("string"))
    if isinstance(source_type, StringType) and declared_type in _MAX_SAFE_DIGITS:
        is_numeric_code = matches_pattern(
            value, rf"[0-9]{{1,{_MAX_SAFE_DIGITS[declared_type]}}}(\.0)?"
        )
        return F.when(
            is_numeric_code, F.substring_index(value, ".", 1).try_cast(declared_type)
        )
    return value.try_cast(declared_type)
