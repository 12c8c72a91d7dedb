"""Greedy string tiling of two sequences of word hashes.

Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993. The longest common substring
becomes a tile and is marked in both sequences, then the search repeats on the unmarked words. Tiles can match in any
order, so reordered passages are still detected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.words import HASH_BASE

_INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int) -> list[Tile]:
    """Return all tiles of at least ``min_length`` words, longest first, then by item start and document start."""
    pattern = _HashedSequence(item)
    text = _HashedSequence(document)
    tiles = []
    length = min(len(item), len(document))
    while (length := _longest_match(pattern, text, min_length, length)) >= min_length:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = pattern.free_windows(
            length
        ), text.free_windows(length)
        has_match = _is_in(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            if not pattern.is_free(item_start, length):
                continue
            words = item[item_start : item_start + length]
            for doc_start in doc_starts[doc_hashes == window_hash].tolist():
                if text.is_free(doc_start, length) and np.array_equal(
                    words, document[doc_start : doc_start + length]
                ):
                    pattern.mark(item_start, length)
                    text.mark(doc_start, length)
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        length = min(length - 1, len(item) - sum(tile.length for tile in tiles))
    return tiles


class _HashedSequence:
    """A word sequence that tracks marked positions and keeps prefix sums for O(1) Karp-Rabin window hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self._marked = np.zeros(len(words), bool)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._to_origin = np.full(len(words), _INVERSE_BASE, np.uint64).cumprod()

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        No existing tile is shorter than ``length``, so any tile that overlaps the window covers one of its endpoints.
        """
        return not (self._marked[start] or self._marked[start + length - 1])

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the unmarked windows of ``length`` words."""
        starts = np.flatnonzero(
            ~(
                self._marked[: len(self._marked) - length + 1]
                | self._marked[length - 1 :]
            )
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._to_origin[starts],
        )


def _longest_match(
    pattern: _HashedSequence, text: _HashedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked match length within the bounds. Return ``min_length - 1`` if none."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if _is_in(text.free_windows(length)[1], pattern.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _is_in(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if not len(candidates):
        return np.zeros(len(values), bool)
    sorted_candidates = np.sort(candidates)
    return (
        sorted_candidates.take(np.searchsorted(sorted_candidates, values), mode="clip")
        == values
    )
