"""Deduplication of identical and conflicting rows to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``. Nulls sort lowest, and the remaining columns break ties.

    ``aggs`` adds named aggregates computed over each key's rows.
    """
    return _select_row_per_key(F.max, df, keys, order_by, aggs)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the minimum row per key by ``order_by``. See ``max_row_per_key``."""
    return _select_row_per_key(F.min, df, keys, order_by, aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, Column],
) -> DataFrame:
    sort_cols = [
        col if isinstance(col, str) else col.alias(f"_rank{index}")
        for index, col in enumerate(order_by)
    ]
    used_cols = {*keys, *aggs, *(col for col in order_by if isinstance(col, str))}
    row = F.struct(*sort_cols, *[name for name in df.columns if name not in used_cols])
    agg_df = df.groupBy(*keys).agg(
        agg_func(row).alias("_row"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    return agg_df.select(*keys, "_row.*", *aggs).select(
        *dict.fromkeys([*df.columns, *aggs])
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count in ``copies`` and a ``conflict`` flag set if any of its rows differ.

    Comparisons are null-safe. The other columns are meaningful only when there is no conflict. Comparing each
    column's min and max takes one shuffle and constant memory per key, regardless of how many distinct rows it has.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # Aggregates are shuffled in order of first use, so keep the mins, maxes and counts grouped. Without a conflict, a
    # key's maxes repeat its mins byte for byte and its counts repeat the previous key's, which compresses very well.
    conflict_checks = [f"NOT min(`{name}`) <=> max(`{name}`)" for name in value_cols]
    conflict_checks += [f"count(`{name}`) NOT IN (0, count(*))" for name in value_cols]
    return df.groupBy(*keys).agg(
        *[F.expr(f"min(`{name}`) AS `{name}`") for name in value_cols],
        F.expr("count(*) AS copies"),
        F.expr(f"{' OR '.join(conflict_checks) or 'false'} AS conflict"),
    )


def drop_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate identical rows and drop every key that has conflicting rows."""
    return deduplicate_by_key(df, keys).where("NOT conflict").select(*df.columns)
