"""Splitting raw CSV lines into cells and parsing each cell strictly.

Spark's own CSV parser is lenient in ways that corrupt keys and monetary amounts: it reads ``7.0`` as null in an integer
column, ``"4,99"`` as 499 and a bare date as a timestamp. Here a cell either matches the expected format or becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Any integer with this many digits fits in 64 bits; one more digit may overflow.
MAX_SAFE_DIGITS = 18

# Accepted text formats for each type.
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DOUBLE_PATTERN = rf"{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?|NaN"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# Matches one cell and its trailing comma. Possessive quantifiers prevent backtracking on long lines.
_CELL_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'


def matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_cells(line: Column) -> Column:
    """Split a line on commas outside double quotes. Quotes are preserved; ``unwrap_cell`` removes them."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def unwrap_cell(cell: Column) -> Column:
    """Strip a cell's enclosing quotes, then trim surrounding spaces."""
    unquoted = F.regexp_replace(cell, r'(?s)\A"(.*)"\z', "$1")
    return F.trim(F.when(cell.startswith('"'), unquoted).otherwise(cell))


def parse_cell(
    cell: Column, data_type: DataType, max_digits: int = MAX_SAFE_DIGITS
) -> Column:
    """Parse a cell as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        is_integer = matches_pattern(cell, rf"-?[0-9]{{1,{max_digits}}}(\.0)?")
        return F.when(is_integer, F.substring_index(cell, ".", 1).try_cast(data_type))
    patterns = {
        DecimalType: DECIMAL_PATTERN,
        DoubleType: rf"{DOUBLE_PATTERN}|-?Infinity",
        DateType: rf"{DATE_PATTERN}({TIME_PATTERN})?",
        TimestampNTZType: DATE_PATTERN + TIME_PATTERN,
    }
    if type(data_type) not in patterns:
        raise TypeError(f"CSV cells cannot be read as {data_type.simpleString()}.")
    return F.when(
        matches_pattern(cell, patterns[type(data_type)]), cell.try_cast(data_type)
    )


def candidate_types(cell: Column) -> dict[str, Column]:
    """Map each inferable type, narrowest first, to a check that a non-missing cell parses as that type."""
    return {
        "bigint": matches_pattern(cell, rf"-?[0-9]{{1,{MAX_SAFE_DIGITS}}}"),
        "double": matches_pattern(cell, DOUBLE_PATTERN),
        "timestamp": parse_cell(cell, DateType()).isNotNull(),
    }
