"""Date and time arithmetic on dates and timestamps without a time zone.

``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` depend on the session time zone, so they shift values at
daylight saving transitions. The functions in this module do not.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_key(timestamp: Column | str) -> Column:
    """Return the date dimension key: seconds from 1970-01-01 to the start of the day, as a 64-bit integer."""
    return F.unix_date(F.to_date(timestamp)).cast("long") * SECONDS_PER_DAY


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the year, month, day of month, quarter and day of week (1 is Sunday)."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "quarter": F.quarter(day),
        "dayofweek": F.dayofweek(day),
    }


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return the calendar months since January 1970. Subtract two results to get a difference in months."""
    return (F.year(timestamp) - 1970) * 12 + F.month(timestamp) - 1


def month_from_number(number: Column | str) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return F.add_months(F.lit(EPOCH), number)


def hour_start(timestamp: Column | str) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )


def epoch_micros(column_name: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    seconds_sql = (
        f"CAST(`{column_name}` - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return F.expr(f"CAST({seconds_sql} * 1000000 AS BIGINT)")


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")
