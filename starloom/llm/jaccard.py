"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix filtering.

1. ``shingles.ordered_sets`` deduplicates texts and sorts each shingle set by ascending frequency. Similar sets must
   share a shingle in their short prefixes, and most texts have no shared shingle in their prefix.
2. Each remaining text is assigned to the cluster of the lowest node id that shares a prefix shingle with it. A join on
   prefix shingles then finds its candidate clusters: a few rows per text, however many near-duplicates it has.
3. Each cluster pair is split into tiles, which are pairs of bounded-size blocks. Every candidate pair falls in exactly
   one tile, where ``pair_filters.BlockJoin`` filters and verifies it. A tile emits one row per text, not per pair.

In a hot cluster (one with many blocks), each block is initially compared only with the first block. This finds a subset
whose internal comparisons can be skipped, so a large group of very similar texts is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.pair_filters import BlockJoin
from starloom.llm.ragged import RaggedArray
from starloom.llm.runtime import (
    doc_id,
    fingerprint,
    quoted_col,
    skew_join,
    stored,
    unique_column_name,
    sanitized_text,
)
from starloom.llm.shingles import ordered_sets
from starloom.operators.components import connected_components
from starloom.operators.joins import hot_key_hashes, salted_join
from starloom.session import materialize, shuffle_partitions

# When sizing blocks, a text counts as one extra text for each multiple of this many shingles.
_SHINGLES_PER_TEXT = 1024

# Clusters with more blocks than this are hot. Smaller ones have too few tiles to justify an extra pruning pass.
_HOT_GROUP_BLOCKS = 8

_SUMMARY_SCHEMA = "node long, root long, links long"


class _BlockPair(NamedTuple):
    """The ``texts`` of two blocks. The first ``n_low`` rows are the first block; ``n_low`` is None for a self-join."""

    texts: pa.Table
    n_low: int | None
    threshold: Fraction

    def column(self, name: str) -> np.ndarray:
        return self.texts[name].to_numpy()

    def shared(self) -> RaggedArray:
        return RaggedArray.from_blobs(self.texts["shared"], np.int64)

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return BlockJoin(
            self.column("n_shingles"), self.shared(), self.threshold
        ).links(self.n_low)


class JaccardJoin:
    """Link ``documents`` whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle. A null text, or one without words, has an empty set and matches nothing. The threshold is inclusive.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output. ``block_texts`` only bounds the work per tile and does not affect the results.
    ``documents`` is read more than once.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_texts: int = 512,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        self._documents = documents
        self._block_texts = block_texts
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        n_bytes = F.octet_length(sanitized_text()).alias("n_bytes")
        self._members = stored(
            documents.select(doc_id(), fingerprint(), n_bytes), "members"
        )
        shingle_sets = ordered_sets(documents, self._members, width, self._threshold)
        self._texts = stored(
            shingle_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
        )
        self._postings = self._texts.select(
            "node", "n_shingles", F.explode("prefix").alias("shingle")
        )
        self._hot_shingles = hot_key_hashes(self._postings, ["shingle"])

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest connected id) and ``n_links``.

        Links within the core of a hot cluster, where all pairs provably match, are counted without comparisons. Less
        similar near-duplicates must be counted pairwise, which costs time across all tasks but adds no rows.
        """
        summaries = self._summaries(self._cores)
        link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
        texts = self._with_components(summaries).join(link_counts, "node", "left")
        text_stats = texts.select(
            "fingerprint", "n_shingles", "leader.first_id", "copies", "links"
        )
        return skew_join(self._members, text_stats, ["fingerprint"]).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles > 0, first_id, doc_id) AS component_id",
            "if(n_shingles > 0, coalesce(links, 0) + copies - 1, 0) AS n_links",
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for linked distinct texts, using each text's lowest id."""
        matches = self._compare(
            self._routes(self._clusters()),
            _list_pairs,
            "one long, other long, jaccard double",
        )
        return matches.selectExpr(
            "least(one, other) AS left_id",
            "greatest(one, other) AS right_id",
            "jaccard",
        )

    def representatives(self) -> DataFrame:
        """Return the row with the lowest id in each component of ``classes``, with its columns unchanged.

        Rows with the same id and text are deduplicated. Links are not counted, so comparisons are also skipped
        between less similar near-duplicates that are already known to be connected.
        """
        texts = self._with_components(self._summaries(self._connected_parts))

        key = unique_column_name(self._documents, "key")
        rank_col = unique_column_name(self._documents, "verdict")
        keep_condition = "n_shingles = 0 OR (fingerprint = leader.fingerprint AND doc_id <=> leader.first_id)"
        members = skew_join(
            self._members,
            texts.select("fingerprint", "n_shingles", "leader"),
            ["fingerprint"],
        )
        keys_to_keep = (
            members.where(keep_condition)
            .select(F.struct("doc_id", "fingerprint").alias(key))
            .distinct()
        )
        tiebreaker = F.to_json(
            F.struct(
                *[
                    quoted_col(name)
                    for name in self._documents.columns
                    if name != "text"
                ]
            )
        )
        keyed = self._documents.withColumn(key, F.struct(doc_id(), fingerprint()))
        ranked = keyed.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
        )
        return (
            ranked.where(F.col(rank_col) == 1)
            .join(keys_to_keep, key, "left_semi")
            .drop(key, rank_col)
        )

    def _clusters(self) -> DataFrame:
        """Return ``node``, ``n_shingles`` and ``cluster`` for texts that share a prefix shingle with another text."""
        stats = self._postings.groupBy("shingle").agg(
            F.min("node").alias("lowest"), F.count("*").alias("holders")
        )
        shared = salted_join(
            self._postings,
            stats.where("holders > 1"),
            ["shingle"],
            "inner",
            self._hot_shingles,
        )
        return materialize(
            shared.groupBy("node", "n_shingles").agg(F.min("lowest").alias("cluster"))
        )

    def _routes(self, clusters: DataFrame) -> DataFrame:
        """Pair each text with every cluster (``other``) that shares a prefix shingle with it, including its own."""
        postings = self._texts.select("node", "prefix").join(clusters, "node")
        postings = postings.select(
            *clusters.columns, F.explode("prefix").alias("shingle")
        )
        cluster_index = postings.select(
            "shingle", F.col("cluster").alias("other")
        ).distinct()
        return (
            salted_join(
                postings, cluster_index, ["shingle"], "inner", self._hot_shingles
            )
            .drop("shingle")
            .distinct()
        )

    def _summaries(
        self, resolve_hot_clusters: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return rows mapping each linked ``node`` to a lower or equal ``root``, with partial counts in ``links``.

        ``resolve_hot_clusters`` returns such rows for subsets of the hot clusters. Each subset becomes a separate
        cluster with a negative id.
        """
        clusters = self._clusters()
        sizes = clusters.groupBy("cluster").agg(self._blocks_needed().alias("blocks"))
        hot_clusters = sizes.where(F.col("blocks") > _HOT_GROUP_BLOCKS)
        if hot_clusters.isEmpty():
            return materialize(
                self._compare(self._routes(clusters), _summarize_links, _SUMMARY_SCHEMA)
            )
        hot_routes = skew_join(
            clusters, hot_clusters, ["cluster"], "left_semi"
        ).withColumn("other", F.col("cluster"))
        resolved = materialize(resolve_hot_clusters(hot_routes))
        remapped = clusters.join(resolved, "node", "left").withColumn(
            "cluster", F.expr("coalesce(-1 - root, cluster)")
        )
        routes = self._routes(remapped.select(*clusters.columns)).where(
            "cluster != other OR cluster >= 0"
        )
        return materialize(
            self._compare(routes, _summarize_links, _SUMMARY_SCHEMA).unionByName(
                resolved
            )
        )

    def _cores(self, hot_routes: DataFrame) -> DataFrame:
        """Summarize the core of each hot cluster: the subset in which every pair is guaranteed to match."""
        core_df = self._compare(
            hot_routes,
            _list_core_members,
            "node long, cluster long, copies long",
            with_first=True,
        )
        members = materialize(core_df)
        core_stats = members.groupBy("cluster").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
        return skew_join(members, core_stats, ["cluster"]).selectExpr(
            "node", "root", "total - copies AS links"
        )

    def _connected_parts(self, hot_routes: DataFrame) -> DataFrame:
        """Find the large components connected through each hot cluster's first block, without counting links."""
        members = _merge_components(
            self._compare(
                hot_routes, _summarize_links, _SUMMARY_SCHEMA, with_first=True
            )
        ).toDF("node", "root")
        roots = materialize(
            members.groupBy("root")
            .count()
            .where(F.col("count") >= self._block_texts)
            .select("root")
        )
        filtered_members = skew_join(members, roots, ["root"], "left_semi")
        return filtered_members.unionByName(
            roots.withColumn("node", F.col("root"))
        ).withColumn("links", F.lit(0))

    def _compare(
        self,
        routes: DataFrame,
        tile_fn: Callable[[_BlockPair], pa.Table],
        schema: str,
        with_first: bool = False,
    ) -> DataFrame:
        """Partition the routed texts into tiles and apply ``tile_fn`` to each.

        If ``with_first`` is set, only tiles that include a cluster's first block are built.
        """
        threshold = self._threshold
        routes = materialize(routes)
        block_counts = routes.groupBy("cluster", "other").agg(
            self._blocks_needed().alias("blocks")
        )
        cluster_pairs = block_counts.join(
            block_counts.toDF("other", "cluster", "other_blocks"), ["cluster", "other"]
        )
        sized_routes = skew_join(routes, cluster_pairs, ["cluster", "other"])
        routed_texts = sized_routes.join(
            self._texts.select("node", "first_id", "copies", "shared"), "node"
        )

        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        last_block = F.when((block > 0) & F.lit(with_first), 0).otherwise(
            F.col("other_blocks") - 1
        )
        block_key = F.struct("cluster", block.alias("block"))
        other_block_key = F.struct(
            F.col("other").alias("cluster"), F.col("their_block").alias("block")
        )
        replicated = routed_texts.withColumn(
            "their_block", F.explode(F.sequence(F.lit(0), last_block))
        ).select(
            F.least(block_key, other_block_key).alias("low"),
            F.greatest(block_key, other_block_key).alias("high"),
            (block_key > other_block_key).alias("is_high"),
            *("node", "first_id", "copies", "n_shingles", "shared"),
        )

        def compare_tile(texts: pa.Table) -> pa.Table:
            n_low = (
                None
                if texts["low"][0] == texts["high"][0]
                else int((~texts["is_high"].to_numpy()).sum())
            )
            return tile_fn(_BlockPair(texts.sort_by("is_high"), n_low, threshold))

        # Use a fixed partition count, because a tile's size in bytes is a poor estimate of its compute cost.
        repartitioned = replicated.repartition(
            shuffle_partitions(routes.sparkSession), "low", "high"
        )
        return repartitioned.groupBy("low", "high").applyInArrow(compare_tile, schema)

    def _blocks_needed(self) -> Column:
        weight = F.sum(F.expr(f"1 + n_shingles div {_SHINGLES_PER_TEXT}"))
        return F.least(F.ceil(weight / self._block_texts), F.count("*"))

    def _with_components(self, summaries: DataFrame) -> DataFrame:
        """Add each text's component ``leader``: the ``first_id`` and ``fingerprint`` of the text with the lowest id."""
        texts = self._texts.drop("shared", "prefix").join(
            _merge_components(summaries), "node", "left"
        )
        texts = materialize(
            texts.withColumn("component", F.coalesce("component", "node"))
        )
        leader = F.min(
            F.struct(
                F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint"
            )
        )
        leaders = texts.groupBy("component").agg(leader.alias("leader"))
        return skew_join(texts, leaders, ["component"])


def _merge_components(summaries: DataFrame) -> DataFrame:
    return connected_components(
        summaries.where("node != root").selectExpr("node AS high", "root AS low")
    )


def _summarize_links(tile: _BlockPair) -> pa.Table:
    """Return each linked text's lowest connected node and its number of matching documents within the tile."""
    nodes = tile.column("node")
    copies = tile.column("copies")
    roots = nodes.copy()
    counts = np.zeros(len(nodes), np.int64)
    for probe, matches, _ in tile.links():
        counts[probe] += copies[matches].sum()
        counts[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": counts}).filter(counts > 0)


def _list_pairs(tile: _BlockPair) -> pa.Table:
    pairs = [
        np.stack([np.full(len(matches), probe), matches, overlaps])
        for probe, matches, overlaps in tile.links()
    ]
    left, right, overlaps = np.concatenate([np.empty((3, 0), np.int64), *pairs], axis=1)
    sizes = tile.column("n_shingles")
    ids = tile.texts["first_id"]
    jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
    return pa.table(
        {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
    )


def _list_core_members(tile: _BlockPair) -> pa.Table:
    """Return the texts of the second block that are close enough to the first block's centroid that any two match.

    The centroid is the set of shingles found in a majority of the first block's texts. Two texts share every centroid
    shingle that neither is missing, so it is sufficient for each to account for its half of the required overlap.
    """
    shared = tile.shared()
    n_first_block = tile.n_low or len(tile.texts)
    shingles, frequencies = np.unique(
        shared.values[: shared.offsets[n_first_block]], return_counts=True
    )
    centroid = shingles[2 * frequencies > n_first_block]
    n_missing = len(centroid) - shared.holding(np.isin(shared.values, centroid)).sums()
    numerator = tile.threshold.numerator
    denominator = tile.threshold.denominator
    is_close = (len(centroid) - 2 * n_missing) * (
        numerator + denominator
    ) >= 2 * numerator * tile.column("n_shingles")
    # If the first block is empty, its tiles have no common centroid and must emit no rows.
    is_eligible = (np.arange(len(is_close)) >= (tile.n_low or 0)) & (tile.n_low != 0)
    members = tile.texts.flatten().select(["node", "low.cluster", "copies"])
    return members.rename_columns(["node", "cluster", "copies"]).filter(
        is_close & is_eligible
    )
