"""Distributed word bigram counts and word clustering with the exchange algorithm.

Words are partitioned into blocks by hash, and each block stores the successor and predecessor counts of its words.
Blocks are never reshuffled. In each step they exchange only the class assignments of neighbouring words, and every word
is reassigned using the class bigram matrix, which is the only data collected to the driver. The matrix is computed
once and then updated incrementally from the bigrams of the reassigned words.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exchange import SWEEPS, best_classes, log_likelihood
from starloom.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from starloom.llm.words import HASH_BASE

# Limits on task memory: tokens counted per batch, words scored per batch, and blocks per task.
_BLOCK_TOKENS = 1 << 21
_WORDS_PER_BATCH = 2048
_BLOCKS_PER_TASK = 8

# Approximate bytes per word, including its separator. Affects only the number of blocks, not the results.
_TOKEN_BYTES = 7

_LABELS_PER_STRIPE = 8
_HASH_SPACE_SIZE = 1 << 64

# Labels for a block's own records. Neighbour class messages are labelled with the source block ID instead.
_COUNTS, _CLASSES, _MOVES = -3, -2, -1

# Maps word hashes and tags to a small integer label per word.
LabelFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Passage(NamedTuple):
    """Whole texts encoded as a ``sequence`` of indices into ``words`` (unsigned hashes), with spelling-based ``tags``."""

    words: np.ndarray
    tags: np.ndarray
    sequence: np.ndarray


class _WordPairs(NamedTuple):
    """Sparse bigram ``counts`` with two rows per word: successors, then predecessors. ``places`` indexes ``others``."""

    words: np.ndarray
    tags: np.ndarray
    others: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class _ClassMoves(NamedTuple):
    """Words reassigned from ``old`` to ``new`` classes, each with one sparse row of bigram counts."""

    old: np.ndarray
    new: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def change(self, neighbour_classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the bigram count delta from these moves, indexed by word class and neighbour class."""
        neighbours = neighbour_classes.take(self.places)
        counts = self.counts.astype(np.float64)
        added, removed = (
            np.bincount(
                np.repeat(classes.astype(np.int64) * n_classes, self.lengths)
                + neighbours,
                counts,
                n_classes**2,
            )
            for classes in (self.new, self.old)
        )
        return (added - removed).reshape(n_classes, n_classes)


class _Block(NamedTuple):
    """Aggregated ``_WordPairs``, with self-loops split into ``loops``. ``routes`` lists the words each block needs."""

    words: np.ndarray
    tags: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    loops: np.ndarray
    routes: np.ndarray
    route_lengths: np.ndarray

    def totals(self) -> np.ndarray:
        return (
            RaggedArray(
                self.counts.astype(np.int64), lengths_to_offsets(self.lengths)
            ).sums()[::2]
            + self.loops
        )

    def add_bigrams(
        self, table: np.ndarray, labels: np.ndarray, neighbour_labels: np.ndarray
    ) -> None:
        lengths = self.lengths[::2]
        row_offsets = labels.astype(np.int64) * len(table)
        pair_idx = ranges(lengths_to_offsets(self.lengths)[:-1:2], lengths)
        cells = np.repeat(row_offsets, lengths) + neighbour_labels.take(
            self.places.take(pair_idx)
        )
        np.add.at(table.ravel(), cells, self.counts.take(pair_idx).astype(np.int64))
        np.add.at(table.ravel(), row_offsets + labels, self.loops.astype(np.int64))

    def choose(
        self,
        classes: np.ndarray,
        neighbour_classes: np.ndarray,
        table: np.ndarray,
        active: np.ndarray,
    ) -> np.ndarray:
        """Return the classes after reassigning the ``active`` words. Words with similar pair counts are batched."""
        new_classes = classes.copy()
        starts = lengths_to_offsets(self.lengths)[::2]
        n_classes = len(table)
        n_pairs = np.diff(starts)

        # Words that occur once and share their own and both neighbours' classes get the same result, so score only one.
        is_singleton = (n_pairs[active] == 2) & (self.counts[starts[active]] == 1)
        singletons = active[is_singleton]
        contexts = [
            classes[singletons],
            *(
                neighbour_classes[self.places[starts[singletons] + side]]
                for side in (0, 1)
            ),
        ]
        context_ids, unique_contexts = pd.factorize(
            np.ravel_multi_index(contexts, [n_classes] * 3)
        )
        representatives = np.empty(len(unique_contexts), np.int64)
        representatives[context_ids] = singletons

        to_score = np.concatenate([representatives, active[~is_singleton]])
        to_score = to_score[np.argsort(n_pairs[to_score], kind="stable")]
        for offset in range(0, len(to_score), _WORDS_PER_BATCH):
            batch = to_score[offset : offset + _WORDS_PER_BATCH]
            pair_idx = ranges(starts[batch], n_pairs[batch])
            n_cells = 2 * len(batch) * n_classes
            cells = np.repeat(
                np.arange(0, n_cells, n_classes),
                self.lengths.reshape(-1, 2)[batch].ravel(),
            )
            cells += neighbour_classes.take(self.places.take(pair_idx))
            sums = np.bincount(cells, self.counts.take(pair_idx), n_cells)
            new_classes[batch] = best_classes(
                table, classes[batch], sums.reshape(-1, 2, n_classes), self.loops[batch]
            )
        new_classes[singletons] = new_classes[representatives[context_ids]]
        return new_classes

    def moves(
        self,
        classes: np.ndarray,
        new_classes: np.ndarray,
        neighbour_classes: np.ndarray,
        n_classes: int,
    ) -> tuple[np.ndarray, _ClassMoves]:
        """Return the class bigram delta from moving only each pair's second word, and the moves of the first words.

        The rest of the delta is computed from those moves once their successors' new classes are available.
        """
        moved = np.flatnonzero(new_classes != classes)
        starts = lengths_to_offsets(self.lengths)
        old = classes[moved]
        new = new_classes[moved]
        loops = self.loops[moved]

        def build_moves(rows: np.ndarray) -> _ClassMoves:
            pair_idx = ranges(starts[rows], self.lengths[rows])
            return _ClassMoves(
                old,
                new,
                self.lengths[rows],
                self.places.take(pair_idx),
                self.counts.take(pair_idx),
            )

        loop_delta = np.diag(
            np.bincount(new, loops, n_classes) - np.bincount(old, loops, n_classes)
        )
        return build_moves(2 * moved + 1).change(
            neighbour_classes, n_classes
        ).T + loop_delta, build_moves(2 * moved)

    def messages(
        self, block_id: int, classes: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, Any]]]:
        """Yield classes keyed by target block. Words are omitted, as both blocks store each pair and sort by hash."""
        yield block_id, (_CLASSES, classes)
        for target, payload in enumerate(
            RaggedArray(classes[self.routes], lengths_to_offsets(self.route_lengths))
        ):
            if len(payload):
                yield target, (block_id, payload)


class _ClusteringState(NamedTuple):
    """A class assignment's messages, its class bigram matrix, and the number of words moved to reach it."""

    messages: RDD
    table: np.ndarray
    moved: int


def count_pairs(
    texts: DataFrame,
    to_passages: Callable[[Iterator[pa.RecordBatch]], Iterator[Passage]],
) -> RDD:
    """Count the word bigrams in the ``text`` column, tokenized by ``to_passages``, and return an RDD of blocks."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text) + 1), 0)").first()
    n_blocks = max(math.ceil(n_bytes / (_TOKEN_BYTES * _BLOCK_TOKENS)), parallelism)
    counts_rdd = _count_pairs(texts, to_passages, n_blocks).rdd.map(
        lambda row: (row.block, (_COUNTS, row.content))
    )
    # Task startup costs about as much as one step on a block, so each partition holds several blocks.
    blocks = counts_rdd.partitionBy(
        parallelism * math.ceil(n_blocks / (parallelism * _BLOCKS_PER_TASK))
    )
    # Materialize the partitioned blocks so the much larger shuffle files of partial counts can be deleted.
    blocks.count()
    counts_rdd.cleanShuffleDependencies()
    return blocks


def most_frequent_words(blocks: RDD, limit: int) -> np.ndarray:
    """Return the signed hashes of the top ``limit`` words, ordered by descending count and then ascending hash."""

    def get_top_words(
        record: tuple[int, tuple[int, bytes]],
    ) -> Iterator[tuple[int, int]]:
        block = _Block(*_deserialize_arrays(record[1][1]))
        words = block.words.view(np.int64)
        neg_counts = -block.totals()
        top_idx = np.lexsort([words, neg_counts])[:limit]
        return zip(neg_counts[top_idx].tolist(), words[top_idx].tolist())

    return np.array(
        [word for _, word in blocks.flatMap(get_top_words).takeOrdered(limit)], np.int64
    )


def count_label_bigrams(
    blocks: RDD, label_fn: LabelFunction, n_labels: int
) -> np.ndarray:
    """Return the label bigram matrix. Per-partition matrices are split into stripes that are summed independently.

    Each stripe is a strided slice of the matrix, which spreads frequent labels evenly and avoids skew.
    """
    n_stripes = math.ceil(n_labels / _LABELS_PER_STRIPE)

    def count_partition(opened: Iterator) -> Iterator[tuple[int, bytes]]:
        table = np.zeros((n_labels, n_labels), np.int64)
        for _, block, labels, neighbour_labels in opened:
            block.add_bigrams(table, labels, neighbour_labels)
        return (
            (stripe, _serialize_arrays([table.ravel()[stripe::n_stripes].copy()]))
            for stripe in range(n_stripes)
        )

    def sum_stripes(
        partials: Iterator[tuple[int, bytes]],
    ) -> Iterator[tuple[int, bytes]]:
        sums = defaultdict(int)
        for stripe, payload in partials:
            sums[stripe] += _deserialize_arrays(payload)[0].astype(np.int64)
        return (
            (stripe, _serialize_arrays([counts])) for stripe, counts in sums.items()
        )

    counts_rdd = _with_classes(
        blocks, _initial_class_messages(blocks, label_fn, n_labels)
    ).mapPartitions(count_partition)
    total = np.zeros(n_labels**2, np.int64)
    for stripe, payload in (
        counts_rdd.partitionBy(blocks.getNumPartitions())
        .mapPartitions(sum_stripes)
        .collect()
    ):
        total[stripe::n_stripes] = _deserialize_arrays(payload)[0]
    return total.reshape(n_labels, n_labels)


def cluster_words(
    spark: SparkSession,
    blocks: RDD,
    initial_class_fn: LabelFunction,
    initial_table: np.ndarray,
    sweeps: int = SWEEPS,
) -> tuple[DataFrame, np.ndarray]:
    """Return every ``token`` in ``blocks`` with its ``count`` and ``word_class``, and the class bigram matrix.

    ``initial_class_fn`` assigns the starting classes, and ``initial_table`` holds their bigram counts.

    Each sweep visits every word once, in two halves; words in class 0 are never reassigned. Concurrent moves can
    conflict, so a step that does not improve the corpus likelihood is rolled back and retried in two halves. Stops
    early when a sweep moves no words.
    """
    n_classes = len(initial_table)
    n_partitions = blocks.getNumPartitions()

    def sum_deltas(messages: Iterator) -> Iterator[np.ndarray]:
        sums = np.zeros(n_classes**2 + 1)
        for _, payloads, neighbour_classes in _group_by_block(messages):
            if _MOVES in payloads:
                delta, serialized_moves = payloads[_MOVES]
                moves = _ClassMoves(*_deserialize_arrays(serialized_moves))
                sums += np.append(
                    delta + moves.change(neighbour_classes, n_classes), len(moves.new)
                )
        yield sums

    def run_step(
        state: _ClusteringState, sweep: int, low: int, high: int
    ) -> _ClusteringState:
        table = state.table

        def reassign_words(record: tuple) -> Iterator:
            block_id, block, classes, neighbour_classes = record
            sweep_hashes = block.words * np.uint64(
                pow(HASH_BASE, sweep + 1, _HASH_SPACE_SIZE)
            )
            active = np.flatnonzero(
                (classes > 0) & (sweep_hashes >= low) & (sweep_hashes <= high)
            )
            new_classes = block.choose(classes, neighbour_classes, table, active)
            yield from block.messages(block_id, new_classes)
            if (new_classes != classes).any():
                delta, moves = block.moves(
                    classes, new_classes, neighbour_classes, n_classes
                )
                yield block_id, (_MOVES, (delta, _serialize_arrays(moves)))

        messages = (
            _with_classes(blocks, state.messages)
            .flatMap(reassign_words)
            .partitionBy(n_partitions)
        )
        sums = messages.mapPartitions(sum_deltas).treeReduce(
            np.add, depth=math.ceil(math.log(n_partitions + 1, 512))
        )
        candidate = _ClusteringState(
            messages, table + sums[:-1].reshape(table.shape), int(sums[-1])
        )
        if not candidate.moved:
            return state
        if candidate.moved == 1 or log_likelihood(candidate.table) > log_likelihood(
            table
        ):
            return candidate
        return bisect_step(state, sweep, low, high)

    def bisect_step(
        state: _ClusteringState, sweep: int, low: int, high: int
    ) -> _ClusteringState:
        middle = (low + high) // 2
        return run_step(run_step(state, sweep, low, middle), sweep, middle + 1, high)

    state = _ClusteringState(
        _initial_class_messages(blocks, initial_class_fn, n_classes), initial_table, 0
    )
    for sweep in range(sweeps):
        previous_state, state = state, bisect_step(
            state, sweep, 0, _HASH_SPACE_SIZE - 1
        )
        if state is previous_state:
            break
    words = spark.createDataFrame(
        _with_classes(blocks, state.messages).mapPartitions(_serialize_words),
        "content binary",
    )
    return (
        words.mapInArrow(_deserialize_words, "token long, count long, word_class int"),
        state.table,
    )


def _count_pairs(
    texts: DataFrame, to_passages: Callable[..., Iterator[Passage]], n_blocks: int
) -> DataFrame:
    """Return one row per non-empty ``block``, with the serialized ``_Block`` in ``content``."""
    schema = "block long, content binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _batch_by_size(
            to_passages(batches), lambda passage: len(passage.sequence), _BLOCK_TOKENS
        ):
            for block_id, pairs in _partition_pairs(group, n_blocks):
                yield pa.record_batch(
                    {"block": [block_id], "content": [_serialize_arrays(pairs)]}
                )
            pa.default_memory_pool().release_unused()

    def aggregate_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            _WordPairs(*_deserialize_arrays(payload.as_py()))
            for batch in batches
            for payload in batch["content"]
        )
        total = []
        for group in _batch_by_size(
            partials, lambda pairs: len(pairs.places), _BLOCK_TOKENS // 2
        ):
            total = [_sum_pairs(total + group)]
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "content": [_serialize_arrays(_build_block(total[0], n_blocks))],
            }
        )
        pa.default_memory_pool().release_unused()

    return (
        texts.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(aggregate_block, schema)
    )


def _batch_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _block_index(words: np.ndarray, n_blocks: int) -> np.ndarray:
    """Range-partition word hashes into blocks, so sorting by hash also sorts by block."""
    return ((words >> 32) * n_blocks >> 32).astype(np.int64)


def _merge_hashes(hash_arrays: list[np.ndarray]) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct hashes and each input array's indices into them."""
    indices, distinct = pd.factorize(np.concatenate(hash_arrays), sort=True)
    return distinct, RaggedArray(
        indices, lengths_to_offsets([len(hashes) for hashes in hash_arrays])
    )


def _merge_vocabularies(
    parts: list[Passage] | list[_WordPairs],
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    words, word_indices = _merge_hashes([part.words for part in parts])
    tags = np.zeros(len(words), np.int64)
    tags[word_indices.values] = np.concatenate([part.tags for part in parts])
    return words, tags, word_indices


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _fast_divmod(keys: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as ``np.divmod``, several times faster."""
    quotients = keys // divisor
    return quotients, keys - quotients * divisor


def _partition_pairs(
    passages: list[Passage], n_blocks: int
) -> Iterator[tuple[int, _WordPairs]]:
    words, tags, word_indices = _merge_vocabularies(passages)
    offsets = lengths_to_offsets([2 * len(passage.sequence) for passage in passages])
    keys = np.empty(offsets[-1], np.int64)
    for passage, index_map, passage_keys in zip(
        passages, word_indices, RaggedArray(keys, offsets)
    ):
        sequence = index_map[passage.sequence]
        passage_keys[: len(sequence)] = 2 * sequence * len(words) + np.roll(
            sequence, -1
        )
        passage_keys[len(sequence) :] = (2 * sequence + 1) * len(words) + np.roll(
            sequence, 1
        )
    keys.sort()
    block_starts = np.searchsorted(
        _block_index(words, n_blocks), np.arange(n_blocks + 1)
    )
    for block_id, block_keys in enumerate(
        RaggedArray(keys, np.searchsorted(keys, 2 * block_starts * len(words)))
    ):
        if len(block_keys):
            start, stop = block_starts[block_id : block_id + 2]
            run_starts = _run_starts(block_keys)
            counts = np.diff(run_starts, append=len(block_keys))
            rows, neighbours = _fast_divmod(block_keys[run_starts], len(words))
            neighbour_indices, unique_neighbours = pd.factorize(neighbours)
            lengths = np.bincount(
                rows - 2 * start, minlength=2 * (stop - start)
            ).reshape(-1, 2)
            seen = start + np.flatnonzero(lengths[:, 0])
            lengths = lengths[seen - start].ravel()
            yield block_id, _WordPairs(
                words[seen],
                tags[seen],
                words[unique_neighbours],
                lengths,
                neighbour_indices,
                counts,
            )


def _sum_pairs(partials: list[_WordPairs]) -> _WordPairs:
    words, tags, word_indices = _merge_vocabularies(partials)
    neighbour_hashes, neighbour_indices = _merge_hashes(
        [pairs.others for pairs in partials]
    )
    rows = (2 * word_indices.values[:, None] + [0, 1]).ravel()
    keys = np.repeat(
        rows * len(neighbour_hashes),
        np.concatenate([pairs.lengths for pairs in partials]),
    )
    keys += np.concatenate(
        [
            index_map[pairs.places]
            for index_map, pairs in zip(neighbour_indices, partials)
        ]
    )
    counts = np.concatenate([pairs.counts for pairs in partials])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    run_starts = _run_starts(keys)
    rows, neighbours = _fast_divmod(keys[run_starts], len(neighbour_hashes))
    counts = np.add.reduceat(counts, run_starts, dtype=np.int64)
    return _WordPairs(
        words,
        tags,
        neighbour_hashes,
        np.bincount(rows),
        _downcast(neighbours),
        _downcast(counts),
    )


def _build_block(pairs: _WordPairs, n_blocks: int) -> _Block:
    word_indices = np.repeat(np.arange(len(pairs.lengths)) // 2, pairs.lengths)
    is_loop = pairs.others[pairs.places] == pairs.words[word_indices]
    loops = np.zeros(len(pairs.words), np.int64)
    loops[word_indices[is_loop]] = pairs.counts[is_loop]
    route_keys = np.sort(
        _block_index(pairs.others, n_blocks)[pairs.places] * len(pairs.words)
        + word_indices
    )
    targets, routes = _fast_divmod(
        route_keys[_run_starts(route_keys)], len(pairs.words)
    )
    counts = pairs.counts * ~is_loop
    route_lengths = np.bincount(targets)
    return _Block(
        pairs.words,
        pairs.tags,
        pairs.lengths,
        pairs.places,
        counts,
        loops,
        routes,
        route_lengths,
    )


def _initial_class_messages(blocks: RDD, label_fn: LabelFunction, n_labels: int) -> RDD:
    """Build the messages that set each word's initial class to its label."""

    def emit_messages(record: tuple[int, tuple[int, bytes]]) -> Iterator:
        block = _Block(*_deserialize_arrays(record[1][1]))
        return block.messages(
            record[0],
            label_fn(block.words, block.tags).astype(np.min_scalar_type(n_labels)),
        )

    return blocks.flatMap(emit_messages).partitionBy(blocks.getNumPartitions())


def _with_classes(blocks: RDD, messages: RDD) -> RDD:
    """Join blocks with their class messages. The RDDs are co-partitioned, so the union avoids reshuffling the blocks."""
    return blocks.union(messages).mapPartitions(_unpack_blocks)


def _group_by_block(
    records: Iterator,
) -> Iterator[tuple[int, dict[int, Any], np.ndarray]]:
    """Yield (block ID, payloads by label, neighbour classes) for each block."""
    by_block = defaultdict(dict)
    for block_id, (label, payload) in records:
        by_block[block_id][label] = payload
    while by_block:
        block_id, payloads = by_block.popitem()
        yield block_id, payloads, np.concatenate(
            [payloads[source] for source in sorted(payloads) if source >= 0]
        )


def _unpack_blocks(
    records: Iterator,
) -> Iterator[tuple[int, _Block, np.ndarray, np.ndarray]]:
    """Yield (block ID, deserialized block, word classes, neighbour classes) for each block."""
    for block_id, payloads, neighbour_classes in _group_by_block(records):
        yield block_id, _Block(*_deserialize_arrays(payloads[_COUNTS])), payloads[
            _CLASSES
        ], neighbour_classes


def _bigram_deltas(messages: Iterator) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (class bigram delta, number of words moved) for each block with reassigned words."""
    for _, payloads, neighbour_classes in _group_by_block(messages):
        if _MOVES in payloads:
            delta, serialized_moves = payloads[_MOVES]
            moves = _ClassMoves(*_deserialize_arrays(serialized_moves))
            yield delta + moves.change(neighbour_classes, len(delta)), len(moves.new)


def _serialize_words(opened: Iterator) -> Iterator[tuple[bytes]]:
    return (
        (_serialize_arrays([block.words, block.totals(), classes]),)
        for _, block, classes, _ in opened
    )


def _deserialize_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, totals, classes in (
        _deserialize_arrays(payload.as_py())
        for batch in batches
        for payload in batch["content"]
    ):
        columns = [
            words.view(np.int64),
            totals.astype(np.int64),
            classes.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["token", "count", "word_class"])


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast counts or indices to the smallest dtype that fits. Hashes are left unchanged."""
    if values.dtype == np.uint64 or (max_value := values.max()) >> 32:
        return values
    return values.astype(np.min_scalar_type(max_value), copy=False)


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    payload = pickle.dumps(
        [_downcast(values) for values in arrays], pickle.HIGHEST_PROTOCOL
    )
    return len(payload).to_bytes(8) + pa.compress(payload, "zstd", asbytes=True)


def _deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    return pickle.loads(
        pa.decompress(memoryview(payload)[8:], int.from_bytes(payload[:8]), "zstd")
    )
