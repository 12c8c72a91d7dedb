"""Batch tokenization of texts into words. Expensive operations run once per distinct word in a batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.ragged import RaggedArray, slice_by_size

# Approximate bytes of text a task processes at once, to bound memory use. A text is never split across slices.
SLICE_BYTES = 4 << 20

# An odd multiplier, so that it has an inverse modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words of each text, encoded as indices into a ``vocabulary`` of the batch's distinct words."""

    vocabulary: pa.Array
    codes: RaggedArray

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Map each word of each text to its value in ``lookup``, which is aligned with the vocabulary."""
        return self.codes.holding(lookup[self.codes.values])

    def hashed(self) -> RaggedArray:
        return self.mapped(hash_strings(self.vocabulary))


def text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), n_bytes)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_ascii_lower(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, then tokenize with ``split_on_whitespace``."""
    return split_on_whitespace(pc.ascii_lower(texts))


def split_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase, NFKD-normalized runs of letters, marks and digits, discarding punctuation."""
    raw_tokens = split_on_whitespace(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.vocabulary, "NFKD"))
    subtokens = split_on_whitespace(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    )
    return TokenizedTexts(
        subtokens.vocabulary, raw_tokens.codes.expanded(subtokens.codes)
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, [seed] * len(encoded)),
        np.uint64,
        len(encoded),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= np.uint64(HASH_BASE)
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def _dictionary_encode(token_lists: pa.Array) -> TokenizedTexts:
    """Dictionary-encode lists of tokens, dropping the empty strings left by leading and trailing separators."""
    encoded = token_lists.flatten().dictionary_encode()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    codes = RaggedArray(encoded.indices.to_numpy(), offsets - offsets[0])
    empty_code = pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        codes if empty_code < 0 else codes.where(codes.values != empty_code),
    )
