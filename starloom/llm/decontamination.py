"""Detection of benchmark items in training documents, including reordered or lightly edited copies.

Short word n-grams serve as seeds. Each task joins its documents' seeds with those of the benchmark, and document-item
pairs whose shared seeds could reach the coverage threshold are verified with ``tiling.greedy_tiles``. The corpus is
never shuffled. The benchmark is broadcast in fixed-size blocks; each additional block costs another corpus pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.llm.numbering import with_preceding_sum
from starloom.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from starloom.llm.runtime import (
    apply_text_udf,
    stored,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from starloom.llm.tiling import Tile, greedy_tiles
from starloom.llm.words import hash_windows, split_normalized
from starloom.session import materialize

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "coverage": pa.float64(), "tiles": _TILES_TYPE})
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    A document matches an item if tiles of at least ``seed_words`` words cover at least the fraction ``coverage`` of the
    item's words. A benchmark block contains at most ``block_bytes`` of text plus one more item.
    """

    seed_words: int = 4
    coverage: float = 0.5
    block_bytes: int = 32 << 20


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each row, and a ``contaminated`` flag.

    A match has the ``item_id``, its ``coverage``, and the ``tiles``, whose starts are zero-based word offsets. Case,
    whitespace and punctuation are ignored. Each row is evaluated independently on its full text. Texts and items that
    are null or shorter than a seed never match, and benchmark items are deduplicated. An empty benchmark flags no
    rows. Existing ``matches`` and ``contaminated`` columns are overwritten.
    """
    df, column_name = _with_matches(documents, benchmark, config)
    return df.withColumns(
        {"contaminated": F.size(column_name) > 0, "matches": F.sort_array(column_name)}
    ).drop(column_name)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, preserving the input columns."""
    df, column_name = _with_matches(documents, benchmark, config)
    return df.where(F.size(column_name) == 0).drop(column_name)


class SeedIndex:
    """Inverted index from each seed to its positions in the items of one benchmark block."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._width = config.seed_words
        self._coverage = config.coverage
        self._item_ids = items["item_id"].to_pylist()
        self._items = split_normalized(items["text"].combine_chunks()).hashed()
        seeds = hash_windows(self._items.values, self._width)
        starts = self._within_one_text(self._items, np.arange(len(seeds)))
        starts = starts[np.argsort(seeds[starts])]
        unique_seeds, counts = np.unique(seeds[starts], return_counts=True)
        self._seeds = pd.Index(unique_seeds)
        self._starts = RaggedArray(starts, lengths_to_offsets(counts))
        self._start_counts, self._item_lengths = counts, self._items.lengths

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words = split_normalized(texts).hashed()
        seed_ids = self._seeds.get_indexer(hash_windows(words.values, self._width))
        starts = self._within_one_text(words, np.flatnonzero(seed_ids >= 0))
        hits = RaggedArray(starts, np.searchsorted(starts, words.offsets))
        matches = [[] for _ in range(len(words))]
        for row in np.flatnonzero(hits.lengths):
            if len(candidates := self._candidates(np.unique(seed_ids[hits[row]]))):
                matches[row] = list(
                    self._tiled(words[row], hits[row] - words.offsets[row], candidates)
                )
        return pa.array(matches, _MATCHES_TYPE)

    def _candidates(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage meets the threshold. Tiles consist of seeds, so they cannot cover more."""
        starts = np.sort(
            self._starts.values[
                ranges(self._starts.offsets[seed_ids], self._start_counts[seed_ids])
            ]
        )
        covered_words = np.minimum(
            np.diff(starts, append=starts[-1] + self._width), self._width
        )
        items, first_idx = np.unique(self._items.owners(starts), return_index=True)
        return items[
            np.add.reduceat(covered_words, first_idx) / self._item_lengths[items]
            >= self._coverage
        ]

    def _tiled(
        self, words: np.ndarray, seed_starts: np.ndarray, items: np.ndarray
    ) -> Iterator[dict]:
        # Only words in shared seeds can be part of a tile, so collapse each gap between them to a single zero.
        in_seed = np.zeros(len(words), bool)
        for shift in range(self._width):
            in_seed[seed_starts + shift] = True
        positions = np.flatnonzero(in_seed | np.roll(in_seed, 1))
        compacted_words = np.where(in_seed, words, np.uint64(0))[positions]
        for item in items:
            tiles = greedy_tiles(self._items[item], compacted_words, self._width)
            coverage = sum(tile.length for tile in tiles) / self._item_lengths[item]
            if coverage >= self._coverage:
                remapped = [
                    tile._replace(doc_start=int(positions[tile.doc_start]))._asdict()
                    for tile in sorted(tiles)
                ]
                yield {
                    "item_id": self._item_ids[item],
                    "coverage": coverage,
                    "tiles": remapped,
                }

    def _within_one_text(self, words: RaggedArray, starts: np.ndarray) -> np.ndarray:
        return starts[starts + self._width <= words.offsets[words.owners(starts) + 1]]


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, str]:
    """Add a temporary column of matches and return the DataFrame with that column's name."""
    column_name = unique_column_name(documents, "found")
    df = documents.withColumn(
        column_name, F.array().cast(from_arrow_type(_MATCHES_TYPE))
    )
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, config.block_bytes)
    ):
        # Materialise between blocks so that no task holds two blocks in memory at once.
        df = stored(df, "matches") if block_idx else df
        block_matches = _matches_column(
            documents.sparkSession, SeedIndex(items, config)
        )
        df = with_struct_fields(
            df, F.struct(F.concat(column_name, block_matches).alias(column_name))
        )
    return df, column_name


def _matches_column(spark: SparkSession, index: SeedIndex) -> Column:
    broadcast = spark.sparkContext.broadcast(index)
    return apply_text_udf(
        spark,
        lambda texts: broadcast.value.find(texts),
        from_arrow_type(_MATCHES_TYPE).simpleString(),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    offsets_df = with_preceding_sum(
        items, "before", F.octet_length("text") + 8, ["item_id", "text"]
    )
    blocks_df = materialize(
        offsets_df.select(
            "item_id", "text", F.expr(f"before div {block_bytes}").alias("block")
        )
    )
    for (block,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.where(F.col("block") == block).toArrow()
