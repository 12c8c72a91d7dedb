"""Text encoding with the ``tokenizers`` library, using a per-word cache so that only cache misses are tokenised."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.ragged import RaggedArray, lengths_to_offsets
from starloom.llm.words import split_on_whitespace

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_LARGEST_FILE = 128 << 20
_REMEMBERED_BYTES = 96 << 20
_STRINGS_PER_CALL = 256

# Per-word caching requires each pair of these words to encode the same separately as when joined by any separator.
_PROBE_WORDS = ("the", "Of", "it's", "12", "é", "...", "日本")
_PROBE_SPACES = (" ", "  ", "\t", "\n", "\x0b", "\x0c", "\r")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents to the executors, so the file only needs to exist on the driver."""
    if Path(path).stat().st_size > _LARGEST_FILE:
        raise ValueError(f"{path} is too large for a tokenizer.")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Encodes whole texts exactly as ``tokenizers`` does, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Most words repeat, so
    their ids are cached, up to a fixed size in bytes. Other tokenizers bypass the cache and encode the full texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.works_by_word = self._ignores_spaces()
        self._known_words = pa.array([], pa.string())
        self._known_ids = self._ask_library([]).to_lists()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.works_by_word:
            return self._ask_library(texts.to_pylist())
        words = split_on_whitespace(texts)
        return words.codes.expanded(self._ids_of(words.vocabulary.cast(pa.string())))

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        new_ids = self._ask_library(
            new_words.to_numpy(zero_copy_only=False).tolist()
        ).to_lists()
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if (
            ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        else:
            # Frequent words tend to be cached first, so evict the newer half.
            retained_indices = np.arange(len(self._known_words) // 2)
            self._known_words, self._known_ids = self._known_words.take(
                retained_indices
            ), ids.take(retained_indices)
        return RaggedArray.from_lists(ids.take(cache_indices))

    def _ask_library(self, strings: list[str]) -> RaggedArray:
        chunks, lengths = [np.empty(0, ID_TYPE)], []
        for batch in batched(strings, _STRINGS_PER_CALL):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths.extend(map(len, ids))
        return RaggedArray(np.concatenate(chunks), lengths_to_offsets(lengths))

    def _ignores_spaces(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            token.content.split() != [token.content] for token in added_tokens
        ):
            return False
        probes = list(product(_PROBE_WORDS, _PROBE_SPACES, _PROBE_WORDS))
        joined_ids = self._ask_library(
            [f"{space}{left}{space}{right}{space}" for left, space, right in probes]
        )
        per_word_ids = self._ask_library(
            [word for left, _, right in probes for word in (left, right)]
        )
        return np.array_equal(joined_ids.values, per_word_ids.values)


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> Encoder:
    """Return this Python worker's encoder, cached across tasks. Single-threaded by default, as a task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
