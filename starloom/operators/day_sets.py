"""Bitmask packing for daily snapshots, so that a row repeated across many days is joined only once.

A packed row replaces ``batch_date`` with ``_span``, a 64-day bucket, and ``_days``, a bitmask of the days it appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join


def pack_days(df: DataFrame) -> DataFrame:
    """Pack identical daily rows into one row per span. Already packed input is returned unchanged."""
    if "_days" in df.columns:
        return df
    day_mask = F.expr("bit_or(shiftleft(1L, unix_date(batch_date) & 63)) AS _days")
    return _with_span(df).groupBy("_span", *df.drop("batch_date").columns).agg(day_mask)


def unpack_days(packed_df: DataFrame) -> DataFrame:
    """Expand to one row per ``batch_date``. A row's copies are adjacent, so they compress well in a later shuffle."""
    exploded_df = packed_df.selectExpr("*", "explode(sequence(0, 63)) AS _day").where(
        "getbit(_days, _day) = 1"
    )
    batch_date = F.expr("date_from_unix_date(_span * 64 + _day) AS batch_date")
    return exploded_df.select(batch_date, *packed_df.drop("_span", "_days").columns)


def join_within_days(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Inner-join the distinct rows of ``df`` to each lookup on ``batch_date`` and the join key named by its keyword.

    The lookups may be packed; ``df`` and the result are not.
    """
    return unpack_days(join_packed(df, **lookups))


def join_packed(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Join like ``join_within_days``, but leave the result packed for use as a lookup in another join."""
    joined_df = pack_days(df)
    for key, lookup_df in lookups.items():
        packed_df = pack_days(lookup_df).withColumnRenamed("_days", "_lookup_days")
        matched_df = lookup_join(
            joined_df, packed_df, ["_span", key], "inner", like=_with_span(df)
        )
        joined_df = (
            matched_df.withColumn("_days", F.expr("_days & _lookup_days"))
            .drop("_lookup_days")
            .where("_days != 0")
        )
    return joined_df


def _with_span(df: DataFrame) -> DataFrame:
    return df.withColumn("_span", F.expr("shiftright(unix_date(batch_date), 6)"))
