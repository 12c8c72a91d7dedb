"""Sessionization, overlap detection and interval coverage, each computed in one sweep-line pass per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import epoch_micros
from starloom.operators.ordered import OrderedRows, max_of, min_of, sum_of
from starloom.session import materialize

_MAX_LONG = 2**63 - 1


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    gap_micros: int,
) -> DataFrame:
    """Add ``session_start``. A session ends when the gap to the key's next row exceeds ``gap_micros``."""
    event_micros = epoch_micros(time_col)
    within_gap = (event_micros - F.col("_previous") <= gap_micros).eqNullSafe(True)
    return (
        OrderedRows.of(df, keys, [time_col, tiebreak_col])
        .with_preceding(_previous=max_of(event_micros))
        .with_preceding(_begun=max_of(F.when(~within_gap, F.col(time_col))))
        .rows.select(
            *df.columns,
            F.when(within_gap, F.col("_begun"))
            .otherwise(F.col(time_col))
            .alias("session_start"),
        )
    )


def covered_length(
    intervals_df: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return the total length ``covered`` by each key's integer intervals, counting overlaps once."""
    longest_df = (
        intervals_df.where(F.col(start) < F.col(end))
        .groupBy(key, start)
        .agg(F.max(end).alias(end))
    )
    sweep_df = (
        OrderedRows.of(materialize(longest_df), [key], [start])
        .with_preceding(_reach=max_of(end))
        .rows
    )
    added_length = F.greatest(F.col(end) - F.greatest(start, "_reach"), F.lit(0))
    return sweep_df.groupBy(key).agg(F.sum(added_length).alias("covered"))


def blocked_intervals(
    intervals_df: DataFrame, key: str, id_col: str, start: str, end: str
) -> DataFrame:
    """Return the intervals that start while earlier ones with the same key are open; a null ``end`` is open-ended.

    Intervals are ordered by ``start``, then by the integer ``id_col``. Returns ``blockers``, the number of open
    intervals, and ``first_blocker_id``. To avoid a self-join, the sweep runs backwards in time: at each start event,
    it has seen the end events of exactly the intervals that close later. Those whose start it has not seen yet are
    open, and if there are any, the earliest of all the intervals that close later is one of them.
    """
    bounds_df = intervals_df.withColumns(
        {
            "_from": epoch_micros(start),
            "_to": F.coalesce(epoch_micros(end), F.lit(_MAX_LONG)),
        }
    )
    events_df = (
        materialize(bounds_df.select(key, id_col, start, "_from", "_to"))
        .withColumn(
            "_is_end",
            F.expr("explode(if(_to > _from, array(false, true), array(false)))"),
        )
        .withColumns(
            {
                "_time_back": F.expr("~if(_is_end, _to, _from)"),
                "_id_back": F.bitwise_not(id_col),
            }
        )
    )
    open_delta = F.expr("CASE WHEN _is_end THEN 1 WHEN _to > _from THEN -1 ELSE 0 END")
    sweep = OrderedRows.of(
        events_df, [key], ["_time_back", "_is_end", "_id_back"]
    ).with_preceding(
        _open=sum_of(open_delta),
        _earliest=min_of(F.when(F.col("_is_end"), F.struct("_from", id_col))),
    )
    outputs = {
        "blockers": F.col("_open") + open_delta,
        "first_blocker_id": F.col("_earliest")[id_col],
    }
    return (
        sweep.rows.withColumns(outputs)
        .where("NOT _is_end AND blockers > 0")
        .select(id_col, key, start, *outputs)
    )
