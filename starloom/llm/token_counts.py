"""Exact token counts for a SentencePiece BPE model, using vectorised merges across pre-tokens.

BPE merges the lowest-ranked adjacent pair (leftmost on ties) until no pair is in the vocabulary. The distinct
pre-tokens of a batch are concatenated into one flat array, and each pass applies one merge to each of them.
"""

from __future__ import annotations

import heapq
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.ragged import RaggedArray, lengths_to_offsets
from starloom.llm.runtime import apply_text_udf, sanitized_text, with_struct_fields
from starloom.llm.tokenizer import broadcast_file

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE = (1 << 31) - 1

# Vectorised merging is quadratic (one linear pass per merge), so longer sequences use a heap instead.
_MAX_VECTORIZED_LENGTH = 256

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_BOUNDARIES = (0x80, 0x800, 0x10000)


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which matches the ``sentencepiece`` count without BOS and EOS tokens.

    Rows are counted independently, with no shuffle. Null or empty texts have zero bytes and tokens, long texts are not
    truncated, and strings such as ``<s>`` are treated as plain text. Existing columns with these names are replaced.
    """
    model = broadcast_file(documents.sparkSession, model_file)
    _get_counter(model.value)
    n_tokens = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(_get_counter(model.value).count(texts)),
        "long",
    )
    n_bytes = F.octet_length(sanitized_text()).cast("long")
    return with_struct_fields(
        documents, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


class PieceCounter:
    """Counts tokens with an array-backed merge table. SentencePiece handles model loading and text normalisation.

    A symbol is a piece id. Out-of-vocabulary characters use the vocabulary size plus their code point.
    """

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(self._size)
            if not any(check(i) for check in reserved_checks)
        }
        if sum(map(processor.is_byte, range(self._size))) != 256 or any(
            _SPACE in p.lstrip(_SPACE) for p in pieces
        ):
            raise ValueError(
                "The model must fall back on bytes, and its pieces must not span words."
            )

        self._symbol_of = np.arange(
            self._size, self._size + sys.maxunicode + 1, dtype=np.int32
        )
        for piece, symbol in pieces.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = symbol

        symbols = {
            char: int(self._symbol_of[ord(char)]) for char in set("".join(pieces))
        } | pieces
        ranks = np.unique(
            [-processor.get_score(i) for i in range(self._size)], return_inverse=True
        )[1].tolist()
        self._merges = {
            _pair_key(symbols[piece[:split]], symbols[piece[split:]]): (
                ranks[symbol],
                symbol,
            )
            for piece, symbol in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        # Looking up a missing pair returns index -1, which selects the trailing _NO_MERGE sentinel.
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._ranks, self._merged = np.array(
            [*self._merges.values(), (_NO_MERGE, -1)], np.int64
        ).T.copy()

        samples = list(pieces)[::8]
        if self.count(pa.array(samples)).tolist() != [
            len(ids) for ids in processor.encode(samples, num_threads=1)
        ]:
            raise ValueError("The model does not tokenise by plain BPE merges.")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_offsets = lengths_to_offsets([len(text) for text in normalized])

        # No piece crosses the start of a run of spaces, so pre-tokens split there can be merged independently.
        is_space = code_points == ord(_SPACE)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)

        pre_tokens = RaggedArray(code_points, starts).to_blobs().dictionary_encode()
        distinct = RaggedArray.from_blobs(pre_tokens.dictionary, "<u4")
        counts = self._count_survivors(
            distinct.holding(self._symbol_of[distinct.values].astype(np.int64))
        )
        return RaggedArray(
            counts[pre_tokens.indices.to_numpy()], np.searchsorted(starts, text_offsets)
        ).sums()

    def _count_survivors(self, sequences: RaggedArray) -> np.ndarray:
        is_short = sequences.lengths <= _MAX_VECTORIZED_LENGTH
        counts = np.zeros(len(sequences), np.int64)
        short_symbols = sequences.values[np.repeat(is_short, sequences.lengths)]
        counts[is_short] = self._merge_in_step(
            short_symbols, sequences.lengths[is_short]
        )
        for index in np.flatnonzero(~is_short):
            counts[index] = self._tokens_for(
                self._merge_by_heap(sequences[index].tolist())
            ).sum()
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply vectorised BPE merges and return the token count of each non-empty sequence in ``symbols``."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        # merge_ids[i] is the merge table index of the pair starting at symbol i.
        merge_ids = self._find(symbols, np.roll(symbols, -1))
        merge_ids[np.cumsum(lengths) - 1] = -1
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_rank_pos = np.minimum.reduceat(
                self._ranks[merge_ids] << 32 | np.arange(len(merge_ids)), offsets[:-1]
            )
            can_merge = min_rank_pos >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            counts[active[~can_merge]] = RaggedArray(
                self._tokens_for(symbols[~keep_mask]),
                lengths_to_offsets(lengths[~can_merge]),
            ).sums()

            pos = min_rank_pos[can_merge] & 0xFFFFFFFF
            symbols[pos] = self._merged[merge_ids[pos]]
            merge_ids[pos] = -1
            pos_with_prev = pos[pos > offsets[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
            merge_ids[pos_with_prev - 1] = self._find(
                symbols[pos_with_prev - 1], symbols[pos_with_prev]
            )
            merge_ids[pos_with_next] = self._find(
                symbols[pos_with_next], symbols[pos_with_next + 2]
            )
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merge_ids = merge_ids[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        return counts

    def _merge_by_heap(self, symbols: list[int]) -> np.ndarray:
        """Merge one sequence with a heap and linked list, in ``_merge_in_step`` order; -1 marks a deleted symbol."""
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                pair = _pair_key(symbols[pos], symbols[next_pos[pos]])
                if pair in self._merges:
                    heapq.heappush(heap, (self._merges[pair][0], pos, pair))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if right < end and _pair_key(symbols[pos], symbols[right]) == pair:
                symbols[pos], symbols[right] = self._merges[pair][1], -1
                next_pos[pos] = next_pos[right]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([symbol for symbol in symbols if symbol >= 0])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_key(left, right))

    def _tokens_for(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's token count: one for a piece, or one per UTF-8 byte under byte fallback."""
        return 1 + sum(
            symbols >= self._size + boundary for boundary in _UTF8_BOUNDARIES
        )


def _pair_key[T: (int, np.ndarray)](left: T, right: T) -> T:
    return left * 0x1000003 + right


@lru_cache(maxsize=1)
def _get_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)
