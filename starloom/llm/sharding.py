"""Partition documents into near-equal shards that co-locate linked documents, using balanced label propagation.

Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013. Linked documents are first
spread evenly across shards in hash order. In each pass, every document proposes a move to the shard with the most of
its neighbours, and moves are admitted as far as the shard quotas allow. Neighbours never move in the same pass, so each
move reduces the number of cross-shard links. Unlinked documents can go anywhere, so they are assigned last to balance
the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.numbering import with_preceding_sum
from starloom.llm.runtime import (
    doc_id,
    fingerprint,
    skew_join,
    stored,
    unique_column_name,
    sanitized_text,
)
from starloom.operators.joins import hot_key_hashes, salted_join
from starloom.operators.ordered import with_rank_in_array
from starloom.session import materialize

# Size of the document id, counted in addition to the text.
ROW_OVERHEAD_BYTES = 8

# Moves are admitted in groups: at most this many or, with very many shards, one per shard pair and gain level.
_NUM_MOVE_GROUPS = 1 << 16
_GAIN_LEVELS = 4

# Convergence threshold: stop once a pass gains no more than this fraction of the links.
_MIN_GAIN_RATIO = 0.002


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    tolerance: float = 0.02,
    passes: int = 8,
) -> DataFrame:
    """Add each row's ``size`` in bytes, its ``shard``, and its ``slot``, a contiguous 0-based index within the shard.

    ``links`` has two columns of document ids; by default, documents with identical text are linked. Every shard stays
    within ``tolerance`` of the mean size, or within one document of it if individual documents are too large for that.
    Balance takes priority over locality: a linked group that exceeds a shard's capacity stays split across shards.

    Null text is treated as empty. Rows with the same id, including null, stay together as one document. Duplicate
    links, self-links and links to unknown documents are ignored. Ties are broken by hash, so the result does not
    depend on the input partitioning. Existing columns with the output names are replaced. Empty input gives empty
    output.
    """
    size = F.octet_length(sanitized_text()).cast("long") + ROW_OVERHEAD_BYTES
    doc_metadata = stored(
        documents.select(doc_id(), size.alias("size"), fingerprint()), "sizes"
    )
    nodes = doc_metadata.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    links = _duplicate_links(doc_metadata) if links is None else links
    assigned = assign_shards(nodes, links, n_shards, tolerance, passes)
    numbered = with_preceding_sum(
        assigned, "first_slot", F.col("n_rows"), ["doc_id"], ["shard"]
    )

    # Wrap the id in a struct to make the join null-safe.
    join_key = unique_column_name(documents, "key")
    location_col = unique_column_name(documents, "place")
    locations = numbered.select(
        F.struct("doc_id").alias(join_key),
        F.struct("shard", "first_slot").alias(location_col),
    )
    joined = documents.withColumn(join_key, F.struct(doc_id())).join(
        locations, join_key
    )
    offset = F.row_number().over(Window.partitionBy(join_key).orderBy("text")) - 1
    new_cols = {
        "size": size,
        "shard": F.col(location_col)["shard"],
        "slot": F.col(location_col)["first_slot"] + offset,
    }
    return joined.withColumns(new_cols).drop(join_key, location_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` as Parquet, partitioned by shard and sorted by slot across files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_shards(
    nodes: DataFrame, links: DataFrame, n_shards: int, tolerance: float, passes: int
) -> DataFrame:
    """Add a ``shard`` column to ``nodes`` (``doc_id``, ``size``)."""
    pairs = links.toDF("one", "other").where("one != other")
    edges = materialize(
        pairs.selectExpr(
            "stack(2, one, other, other, one) AS (doc_id, neighbour)"
        ).distinct()
    )
    flagged = materialize(
        nodes.join(
            edges.selectExpr("doc_id", "true AS is_linked").distinct(), "doc_id", "left"
        )
    )
    total, linked_total = (
        size or 0
        for size in flagged.selectExpr(
            "sum(size)", "sum(if(is_linked, size, 0))"
        ).first()
    )

    # Use the tolerance only to the extent that there are too few unlinked nodes to balance the shards afterwards.
    mean_load = total / n_shards
    max_load = max(mean_load, linked_total / n_shards * (1 + tolerance))
    quota = (mean_load * (1 - tolerance) if max_load > mean_load else 0, max_load)
    initial = materialize(
        _assign_by_size(
            flagged.where("is_linked"), np.full(n_shards, linked_total / n_shards)
        )
    )
    linked, loads = _propagate_labels(initial, edges, n_shards, quota, passes)

    headroom = np.maximum(mean_load - loads, 0)
    unlinked = _assign_by_size(
        flagged.where("is_linked IS NULL"),
        headroom * (total - linked_total) / max(headroom.sum(), 1),
    )
    return materialize(linked.unionByName(unlinked).drop("is_linked"))


def admit_move_groups(
    groups: pa.Table, loads: np.ndarray, min_load: float, max_load: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the groups allowed to move from ``shard`` to ``target``, and the resulting shard loads.

    All groups are admitted initially so that full shards can swap documents. Overloaded shards then reject incoming
    groups and underloaded shards reject outgoing groups, in input order, until every shard is within its quota.
    """
    sources, targets, sizes = (
        groups[name].to_numpy() for name in ("shard", "target", "size")
    )
    admitted, loads = np.ones(len(groups), bool), loads.copy()
    np.add.at(loads, targets, sizes)
    np.subtract.at(loads, sources, sizes)
    incoming = [iter(np.flatnonzero(targets == shard)) for shard in range(len(loads))]
    outgoing = [iter(np.flatnonzero(sources == shard)) for shard in range(len(loads))]
    while len(unbalanced := np.flatnonzero((loads < min_load) | (loads > max_load))):
        shard = unbalanced[0]
        rejected = next(
            i
            for i in (incoming if loads[shard] > max_load else outgoing)[shard]
            if admitted[i]
        )
        admitted[rejected] = False
        loads[sources[rejected]] += sizes[rejected]
        loads[targets[rejected]] -= sizes[rejected]

    # Readmit rejected groups that fit in the capacity freed by later rejections.
    for i in np.flatnonzero(~admitted)[::-1]:
        if (
            loads[sources[i]] - sizes[i] >= min_load
            and loads[targets[i]] + sizes[i] <= max_load
        ):
            admitted[i] = True
            loads[sources[i]] -= sizes[i]
            loads[targets[i]] += sizes[i]
    return groups.filter(admitted), loads


def _assign_by_size(nodes: DataFrame, shard_sizes: np.ndarray) -> DataFrame:
    """Order nodes by hash and split them by cumulative size into shards with the target ``shard_sizes``."""
    with_offsets = with_preceding_sum(
        nodes, "before", F.col("size"), ["doc_id"]
    ).withColumn("ends", F.lit(shard_sizes.cumsum()))
    last_shard = len(shard_sizes) - 1
    assigned = with_rank_in_array(
        with_offsets,
        "shard",
        lambda i: f"get(ends, {i}) <= before + size / 2",
        last_shard,
    )
    return assigned.select(
        *nodes.columns, F.least("shard", F.lit(last_shard)).alias("shard")
    )


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    n_shards: int,
    quota: tuple[float, float],
    passes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Reduce cross-shard edges and return the new labels and loads. The quota is widened to cover the initial loads."""
    n_links = edges.count() // 2
    hot_hashes = hot_key_hashes(edges, ["doc_id"])
    loads = np.zeros(n_shards, np.int64)
    for shard, load in labels.groupBy("shard").agg(F.sum("size")).collect():
        loads[shard] = load
    min_load = min(loads.min(), quota[0])
    max_load = max(loads.max(), quota[1])

    for i in range(passes):
        moves = materialize(
            _independent_moves(edges, labels, hot_hashes, i).withColumns(
                _move_group_columns(n_shards, i)
            )
        )
        keys = ["level", "lot", "shard", "target"]
        groups = (
            moves.groupBy(*keys)
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .toArrow()
        )
        admitted, loads = admit_move_groups(
            groups.sort_by([(key, "ascending") for key in keys]),
            loads,
            min_load,
            max_load,
        )
        admitted_moves = moves.join(
            F.broadcast(labels.sparkSession.createDataFrame(admitted.select(keys))),
            keys,
        )
        with_targets = labels.join(
            admitted_moves.select("doc_id", "target"), "doc_id", "left"
        )
        labels = materialize(
            with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
        )
        if admitted["gain"].to_numpy().sum() <= _MIN_GAIN_RATIO * n_links:
            break
    return labels, loads


def _duplicate_links(df: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest document id with the same text, instead of linking all pairs."""
    text_counts = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return skew_join(df, text_counts.where("copies > 1"), ["fingerprint"]).select(
        "doc_id", "first_id"
    )


def _independent_moves(
    edges: DataFrame, labels: DataFrame, hot_hashes: list[int], seed: int
) -> DataFrame:
    """Find nodes that would ``gain`` links in a ``target`` shard. If two are neighbours, only the higher hash moves."""
    neighbour_shards = labels.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = (
        salted_join(edges, neighbour_shards, ["neighbour"], "inner", hot_hashes)
        .groupBy("doc_id", "target")
        .count()
    )
    rank_key = F.struct("count", F.xxhash64("doc_id", "target", F.lit(seed)))
    n_local_links = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    candidates = materialize(
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max_by("target", rank_key).alias("target"),
            (F.max("count") - n_local_links).alias("gain"),
        )
        .where("gain > 0")
    )

    priority_edges = edges.where(
        F.xxhash64("doc_id", F.lit(seed)) <= F.xxhash64("neighbour", F.lit(seed))
    )
    blocked = salted_join(
        priority_edges,
        candidates.select(F.col("doc_id").alias("neighbour")),
        ["neighbour"],
        "left_semi",
        hot_hashes,
    )
    return candidates.join(blocked.select("doc_id").distinct(), "doc_id", "left_anti")


def _move_group_columns(n_shards: int, seed: int) -> dict[str, Column]:
    """Build the columns used to group moves. Moves with a lower ``level`` gain less and are rejected first."""
    groups_per_level = max(_NUM_MOVE_GROUPS // (n_shards * n_shards * _GAIN_LEVELS), 1)
    level = F.least(F.floor(F.log2("gain")), F.lit(_GAIN_LEVELS - 1))
    return {
        "level": level,
        "lot": F.pmod(F.hash("doc_id", F.lit(seed)), F.lit(groups_per_level)),
    }
