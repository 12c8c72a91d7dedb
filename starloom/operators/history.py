"""Slowly changing dimension (SCD) Type 2 operators for tables versioned only by an effective date, ``insert_date``.

A key has at most one version per day, so every window and array here is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.dates import month_from_number, month_number
from starloom.functions.text import fingerprint, rtrim_to_null
from starloom.operators.dedup import max_row_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import with_rank_in_array
from starloom.operators.rows import union_with_labels

VERSION_DATE_COLUMN = "insert_date"

_MAX_CALENDAR_DAYS = 10_000 * 366


def _version_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(VERSION_DATE_COLUMN)


def _normalized_attributes(versions_df: DataFrame, key: str) -> dict[str, Column]:
    """Return the tracked attributes, with trailing spaces trimmed from strings for comparison."""
    tracked_cols = [
        (name, dtype)
        for name, dtype in versions_df.dtypes
        if name not in (key, VERSION_DATE_COLUMN)
    ]
    return {
        name: rtrim_to_null(name) if dtype == "string" else F.col(name)
        for name, dtype in tracked_cols
    }


def _state(versions_df: DataFrame, key: str) -> Column:
    return F.struct(
        *[
            value.alias(name)
            for name, value in _normalized_attributes(versions_df, key).items()
        ]
    )


def mark_new_versions(
    snapshots_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    start_date: date = date.min,
) -> DataFrame:
    """Add ``is_new`` to snapshot rows (one per key and ``insert_date``), true if the row starts a new version.

    A row starts a version if its key has no earlier version or it differs from the previous one, unless a version
    already exists for that date. Unchanged rows equal the previous version, so comparing consecutive rows gives the
    same result as loading day by day, and any number of days needs only one shuffle of the snapshots.

    Existing versions are shuffled as fingerprints; of those before the snapshots' ``start_date``, only each key's
    latest is kept. New rows are returned with normalized strings. The rest (nearly all) have null attributes.
    """
    state = _state(snapshots_df, key).alias("_state")
    row_hash = F.unhex(fingerprint("_state")).alias("_digest")
    hashed_df = existing_df.select(key, VERSION_DATE_COLUMN, state).select(
        key, VERSION_DATE_COLUMN, row_hash
    )
    grouped = hashed_df.groupBy(
        key,
        F.expr(
            f"if({VERSION_DATE_COLUMN} >= DATE '{start_date}', {VERSION_DATE_COLUMN}, NULL)"
        ),
    )
    sources = {
        "stored": grouped.agg(
            F.max(F.struct(VERSION_DATE_COLUMN, "_digest")).alias("_latest")
        ).select(key, "_latest.*"),
        "offered": snapshots_df.select(key, VERSION_DATE_COLUMN, state).select(
            "*", row_hash
        ),
    }
    window_sql = (
        f"OVER (PARTITION BY `{key}` ORDER BY {VERSION_DATE_COLUMN}, _origin DESC)"
    )
    # When an existing and an incoming row share a date, the existing row sorts first and is the comparison baseline.
    prev_hash = f"""if(lag({VERSION_DATE_COLUMN}) {window_sql} = lag({VERSION_DATE_COLUMN}, 2) {window_sql},
                    lag(_digest, 2) {window_sql}, lag(_digest) {window_sql})"""
    return (
        union_with_labels(sources, "_origin")
        .withColumn(
            "is_new",
            F.expr(
                f"NOT lag({VERSION_DATE_COLUMN}) {window_sql} <=> {VERSION_DATE_COLUMN} AND NOT {prev_hash} <=> _digest"
            ),
        )
        .where("_origin = 'offered'")
        .withColumn("_state", F.expr("if(is_new, _state, NULL)"))
        .select(key, "_state.*", VERSION_DATE_COLUMN, "is_new")
    )


def current_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key, with ``version_count``."""
    return max_row_per_key(
        versions_df, [key], [VERSION_DATE_COLUMN], version_count=F.count("*")
    )


def validity_intervals(versions_df: DataFrame, key: str) -> DataFrame:
    """Replace ``insert_date`` with ``version_no``, the interval [``valid_from``, ``valid_to``) and ``is_current``."""
    valid_to = F.lead(VERSION_DATE_COLUMN).over(_version_window(key))
    scd_cols = {
        "version_no": F.row_number().over(_version_window(key)),
        "valid_from": F.col(VERSION_DATE_COLUMN),
        "valid_to": valid_to,
        "is_current": valid_to.isNull(),
    }
    return versions_df.withColumns(scd_cols).drop(VERSION_DATE_COLUMN)


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the attributes and ``version_date`` of the version in effect on the date of each row's ``time_col``.

    A key's first version also applies to earlier dates; unmatched keys get nulls. Each row joins once to a sorted
    array of its key's history and searches it, rather than joining once per version as in a range join. ``like``
    is passed through to ``lookup_join``.
    """
    attributes = [
        name for name in versions_df.columns if name not in (key, VERSION_DATE_COLUMN)
    ]
    version = F.struct(F.col(VERSION_DATE_COLUMN).alias("version_date"), *attributes)
    timelines_df = versions_df.groupBy(key).agg(
        F.sort_array(F.collect_list(version)).alias("_timeline")
    )
    joined_df = lookup_join(df, timelines_df, [key], like=like).withColumn(
        "_day", F.to_date(time_col)
    )
    ranked_df = with_rank_in_array(
        joined_df,
        "_begun",
        lambda index: f"get(_timeline, {index}).version_date <= _day",
        _MAX_CALENDAR_DAYS,
    )
    return ranked_df.withColumn(
        "_version", F.expr("get(_timeline, greatest(_begun - 1, 0))")
    ).select(*df.columns, "_version.*")


def change_log(versions_df: DataFrame, key: str) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings."""
    values = {
        name: value.cast("string")
        for name, value in _normalized_attributes(versions_df, key).items()
    }
    prev_version = F.lag(F.struct(VERSION_DATE_COLUMN, *values)).over(
        _version_window(key)
    )
    pairs_df = (
        versions_df.withColumns(values)
        .withColumn("_before", prev_version)
        .where("_before IS NOT NULL")
    )
    stack_args = ", ".join(f"'{name}', _before.`{name}`, `{name}`" for name in values)
    return pairs_df.selectExpr(
        key,
        VERSION_DATE_COLUMN,
        f"stack({len(values)}, {stack_args}) AS (column_name, old_value, new_value)",
        f"_before.{VERSION_DATE_COLUMN} AS previous_date",
    ).where("NOT old_value <=> new_value")


def compact_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Drop consecutive duplicate versions, keeping the first as is; ``absorbed`` counts those dropped after it."""
    state = _state(versions_df, key)
    numbered_df = versions_df.withColumns(
        {
            "_number": F.row_number().over(_version_window(key)),
            "_end": F.count("*").over(Window.partitionBy(key)) + 1,
            "_needless": F.lag(state).over(_version_window(key)).eqNullSafe(state),
        }
    )
    next_version_no = F.coalesce(F.lead("_number").over(_version_window(key)), "_end")
    duplicate_count = next_version_no - F.col("_number") - 1
    return numbered_df.where("NOT _needless").select(
        *versions_df.columns, duplicate_count.alias("absorbed")
    )


def month_end_census(
    versions_df: DataFrame, key: str, group_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the keys at each month end in the history, grouped by their values of ``group_cols`` on that date.

    Returns ``members``, one count per entry in ``conditions``, and ``newcomers``, the keys whose first version falls
    in that month. Versions are pre-aggregated by the month range they cover before ranges are exploded into months.
    """
    month = month_number(VERSION_DATE_COLUMN)
    last_month = versions_df.agg(F.max(month)).scalar()
    ranges_df = versions_df.select(
        *group_cols,
        *[condition.alias(name) for name, condition in conditions.items()],
        month.alias("_from"),
        (F.lead(month).over(_version_window(key)) - 1).alias("_through"),
        (F.first(month).over(_version_window(key)) == month).alias("newcomers"),
    )
    totals_df = (
        ranges_df.where("_through IS NULL OR _through >= _from")
        .groupBy(*group_cols, "_from", "_through")
        .agg(
            F.count("*").alias("members"),
            *[F.count_if(name).alias(name) for name in [*conditions, "newcomers"]],
        )
        .withColumn("_through", F.coalesce("_through", last_month))
    )
    return (
        totals_df.withColumn("_month", F.explode(F.sequence("_from", "_through")))
        .groupBy(
            F.last_day(month_from_number("_month")).alias("month_end"), *group_cols
        )
        .agg(
            *[F.sum(name).alias(name) for name in ["members", *conditions]],
            F.expr("sum(if(_month = _from, newcomers, 0)) AS newcomers"),
        )
    )
