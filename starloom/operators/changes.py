"""Change detection: what is new, different or gone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_array
from starloom.functions.text import fingerprint
from starloom.operators.calendar import batch_dates
from starloom.operators.joins import lookup_join
from starloom.operators.rows import normalize_strings


def filter_new_keys(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key ``stored`` does not hold. Only the key columns of ``stored`` are read."""
    return lookup_join(rows, stored.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def prune_by_key_range(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """The stored rows whose integer key may be among the delivered ones: all that are, and few that are not.

    Ids are issued in sequence, so one day's fall into a narrow range and few blocks of 1024. Files outside the range
    are skipped by their statistics, and rows of other blocks are dropped at the scan instead of being shuffled.
    """
    lowest, highest = delivered.agg(F.min(key), F.max(key)).first()
    block = F.shiftright(key, 10).alias("_block")
    in_range = stored.where(F.col(key).between(lowest, highest)).select("*", block)
    return lookup_join(
        in_range, delivered.select(block).distinct(), ["_block"], "left_semi"
    ).drop("_block")


def changed_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows, one per key, without an identical stored row; null equals null.

    ``change_type`` is ``new`` if the key is not stored at all, else ``updated``.
    """
    values = F.struct(*[name for name in rows.columns if name != key])
    compared = rows.join(
        stored.select(key, values.alias("_stored")).distinct(), key, "left"
    )
    verdicts = compared.groupBy(*rows.columns).agg(
        F.bool_or(F.col("_stored").eqNullSafe(values)).alias("_identical"),
        F.when(F.count("_stored") == 0, "new")
        .otherwise("updated")
        .alias("change_type"),
    )
    return verdicts.where("NOT _identical").drop("_identical")


def compare_fingerprints(
    rows: DataFrame, versions: DataFrame, key: str, since: str = "insert_date"
) -> DataFrame:
    """Each row's fingerprint beside that of its key's latest version, so that only digests are shuffled.

    ``differs_from_current`` compares those two; ``unseen`` says that no version at all has the row's fingerprint.
    """
    digest = fingerprint(*[name for name in rows.columns if name != key])
    return (
        rows.select(key, digest.alias("fingerprint"))
        .join(versions.select(key, since, digest.alias("_stored")), key, "left")
        .groupBy(key, "fingerprint")
        .agg(
            F.expr(f"max_by(_stored, `{since}`) AS stored_fingerprint"),
            F.expr(
                f"NOT max_by(_stored, `{since}`) <=> fingerprint AS differs_from_current"
            ),
            F.expr("NOT bool_or(_stored <=> fingerprint) AS unseen"),
        )
    )


def snapshot_removals(snapshots: DataFrame, key: str) -> DataFrame:
    """Each time that a key vanished from the snapshots: ``removed_on``, ``last_seen`` and ``returned_on``."""
    batches = date_array(batch_dates(snapshots))
    following_batch = F.get(
        batches, F.array_position(batches, F.col("batch_date")).cast("int")
    )
    next_sighting = F.lead("batch_date").over(
        Window.partitionBy(key).orderBy("batch_date")
    )
    sightings = snapshots.select(key, "batch_date").distinct()
    return sightings.select(
        key,
        following_batch.alias("removed_on"),
        F.col("batch_date").alias("last_seen"),
        next_sighting.alias("returned_on"),
    ).where("NOT removed_on <=> returned_on")


class SnapshotLink(NamedTuple):
    """One table in a chain of daily snapshots. Its column ``points_to`` holds the ``key`` of the next link."""

    name: str
    snapshots: DataFrame
    key: str
    points_to: str | None = None
    attributes: Sequence[str] = ()


def changed_entities(chain: Sequence[SnapshotLink]) -> DataFrame:
    """Per batch but the first, the entities at the head of ``chain`` that are new or whose chain changed.

    ``cause`` is ``new`` or the name of the first changed link. Changes travel from the end of the chain to its
    head, so each join carries only the few rows that changed and nothing is flattened.
    """
    head = chain[0]
    batches = batch_dates(head.snapshots)
    affected = None
    for link in reversed(chain):
        states = _link_states(link, batches)
        cause = F.when(F.col("_state") != "same", link.name)
        if link is head:
            states = states.where("_state != 'gone'")
            cause = F.when(F.col("_state") == "new", "new").otherwise(cause)
        if affected is not None:
            states = lookup_join(
                states,
                affected.toDF("_batch_no", "_target", "_inherited"),
                ["_batch_no", "_target"],
            )
            cause = F.coalesce(cause, "_inherited")
        affected = states.select("_batch_no", "_id", cause.alias("cause")).where(
            "cause IS NOT NULL"
        )
    batch_date = F.element_at(date_array(batches), F.col("_batch_no"))
    return affected.select(
        batch_date.alias("batch_date"), F.col("_id").alias(head.key), "cause"
    )


def _link_states(link: SnapshotLink, batches: Sequence[date]) -> DataFrame:
    """For each batch number from 2 on and each id: whether its row is new, changed, the same or gone."""
    rows = normalize_strings(link.snapshots).select(
        F.array_position(date_array(batches), F.col("batch_date"))
        .cast("int")
        .alias("_batch_no"),
        F.col(link.key).alias("_id"),
        (F.col(link.points_to) if link.points_to else F.lit(None).cast("long")).alias(
            "_target"
        ),
        *link.attributes,
    )
    by_batch = Window.partitionBy("_id").orderBy("_batch_no")
    number = F.col("_batch_no")
    values = F.struct("_target", *link.attributes)
    state = (
        F.when(~F.lag(number).over(by_batch).eqNullSafe(number - 1), "new")
        .when(F.lag(values).over(by_batch) == values, "same")
        .otherwise("changed")
    )
    stays = F.lead(number).over(by_batch).eqNullSafe(number + 1)
    compared = (
        rows.where("_batch_no > 0")
        .distinct()
        .withColumns({"_state": state, "_stays": stays})
    )
    return (
        compared.withColumn(
            "_gone", F.expr("explode(if(_stays, array(false), array(false, true)))")
        )
        .selectExpr(
            "if(_gone, _batch_no + 1, _batch_no) AS _batch_no",
            "_id",
            "if(_gone, NULL, _target) AS _target",
            "if(_gone, 'gone', _state) AS _state",
        )
        .where(F.col("_batch_no").between(2, len(batches)))
    )


def changed_keys(
    snapshots: DataFrame, keys: Sequence[str], batches: Sequence[date]
) -> DataFrame:
    """``batch_date`` and ``keys`` wherever a key's set of rows differs from that in the preceding of the ``batches``.

    Appearing and vanishing count, and in the first batch every key appears. Only fingerprints are shuffled, one for
    each distinct row and task, however many batches repeat the row.
    """
    days = date_array(batches)
    digest = F.unhex(
        fingerprint(*[name for name in snapshots.columns if name != "batch_date"])
    ).alias("_digest")
    numbered = snapshots.select(
        *keys, digest, F.array_position(days, F.col("batch_date")).alias("_no")
    )
    listed = (
        numbered.where("_no > 0")
        .groupBy(*keys, "_digest")
        .agg(F.collect_set("_no").alias("_listed"))
    )
    after = F.transform("_listed", lambda number: number + 1)
    turns = F.concat(F.array_except("_listed", after), F.array_except(after, "_listed"))
    changes = listed.select(*keys, F.explode(turns).alias("_no")).where(
        F.col("_no") <= len(batches)
    )
    return changes.select(
        F.element_at(days, F.col("_no").cast("int")).alias("batch_date"), *keys
    ).distinct()
