"""Simple-8b word-aligned integer encoding.

Anh and Moffat, "Index compression using 64-bit words", 2010. The top 4 bits of a word select how many values are packed
into the remaining 60, with the first value in the lowest bits. This implementation adds two extensions:

- Values that are negative or need more than 59 bits are stored in an escape list. Their word has selector 15, bit 59
  set, and the value's index in that list.
- Words never span two blocks of ``BLOCK_SIZE`` values, and each block's word offset is recorded. Encoding can
  therefore be vectorized across blocks, and a range of values can be decoded without decoding earlier blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.ragged import lengths_to_offsets

BLOCK_SIZE = 240

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_COUNT_BY_SELECTOR = np.array(COUNTS)
_PAYLOAD_BITS = 60
_SINGLE_VALUE_SELECTOR = len(COUNTS) - 1
_ESCAPE = 1 << 59


class EncodedBlocks(NamedTuple):
    """Encoded values. ``block_offsets`` holds the index of each block's first word, followed by the word count."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_bytes(
        cls, words: bytes, block_offsets: bytes, escapes: bytes
    ) -> EncodedBlocks:
        return cls(
            np.frombuffer(words, "<u8"),
            np.frombuffer(block_offsets, "<u4"),
            np.frombuffer(escapes, "<i8"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in self._asdict().items()}


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode arbitrary signed 64-bit integers, greedily packing as many values as fit into each word."""
    payloads = values.astype(np.int64).view(np.uint64)
    escaped = np.flatnonzero(payloads >= _ESCAPE)
    payloads[escaped] = _ESCAPE + np.arange(len(escaped), dtype=np.uint64)

    best_selectors = _densest_selectors(payloads)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            packed |= payloads[slot:][value_offsets] << (slot * WIDTHS[selector])
        words[word_indices] = packed

    block_offsets = np.append(
        np.searchsorted(starts, np.arange(0, len(values), BLOCK_SIZE)), len(words)
    )
    return EncodedBlocks(
        words, block_offsets.astype("<u4"), values[escaped].astype("<i8")
    )


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    n_blocks = len(encoded.block_offsets) - 1
    start_block = min(start // BLOCK_SIZE, n_blocks)
    stop_block = n_blocks if stop is None else min(-(-stop // BLOCK_SIZE), n_blocks)
    values = _unpack(
        encoded.words[
            encoded.block_offsets[start_block] : encoded.block_offsets[stop_block]
        ],
        encoded.escapes,
    )
    return values[
        start
        - start_block
        * BLOCK_SIZE : None if stop is None else stop - start_block * BLOCK_SIZE
    ]


def _densest_selectors(payloads: np.ndarray) -> np.ndarray:
    """Return the densest selector that fits a word starting at each position.

    If a selector fits, so does every selector with fewer values. The sliding-window maximum is therefore built up from
    shorter windows, stopping once no window fits.
    """
    single_value_threshold = 1 << WIDTHS[_SINGLE_VALUE_SELECTOR - 1]
    window_max = np.full(
        -(-len(payloads) // BLOCK_SIZE) * BLOCK_SIZE, single_value_threshold, np.uint32
    )
    window_max[: len(payloads)] = np.minimum(payloads, single_value_threshold)
    window_max = window_max.reshape(-1, BLOCK_SIZE)
    selectors = np.full(window_max.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        shift = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-shift], window_max[:, shift:])
        fits = window_max < (1 << WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(payloads)]


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    ends = np.minimum(positions + BLOCK_SIZE, len(best_selectors))
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNT_BY_SELECTOR[best_selectors[positions]]
        active = positions < ends
        positions, ends = positions[active], ends[active]
    return np.flatnonzero(is_start)


def _unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(_COUNT_BY_SELECTOR[selectors])
    values = np.zeros(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        value_offsets = starts[word_indices]
        packed = words[word_indices].view("<i8")
        for slot in range(COUNTS[selector] if width else 0):
            values[slot:][value_offsets] = (packed >> (slot * width)) & (
                (1 << width) - 1
            )
        if selector == _SINGLE_VALUE_SELECTOR:
            escaped = value_offsets[values[value_offsets] >= _ESCAPE]
            values[escaped] = escapes[values[escaped] - _ESCAPE]
    return values
