"""Set similarity join between two small blocks of ordered sets.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008. A pair is a candidate if
its prefixes share a shingle. The length, positional and suffix filters apply progressively tighter bounds on its
overlap. The exact overlap is computed once, and only for pairs that pass every filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from starloom.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from starloom.llm.shingles import prefix_lengths

_SUFFIX_PARTS = 16


class BlockJoin:
    """In-memory similarity join of shingle sets.

    ``sizes`` holds each set's size, and ``shared`` holds its sorted shingles that may also occur in other sets.
    Shingles are encoded by their rank within the blocks. Each set is also stored as a bitset, so overlaps are counted
    64 shingles at a time.
    """

    def __init__(
        self, sizes: np.ndarray, shared: RaggedArray, threshold: Fraction
    ) -> None:
        self._sizes = sizes
        self._threshold = threshold
        self._n_shared = shared.lengths
        vocabulary, ranks = np.unique(shared.values, return_inverse=True)
        set_ids = shared.owners()
        self._offsets = shared.offsets
        self._cells = set_ids << 32 | ranks
        self._bits = np.zeros((len(sizes), len(vocabulary) // 64 + 1), np.uint64)
        np.add.at(
            self._bits,
            (set_ids, ranks // 64),
            np.uint64(1) << (ranks % 64).astype(np.uint64),
        )

        lengths = prefix_lengths(sizes, shared.lengths, threshold)
        self._prefixes = RaggedArray(
            ranks[ranges(shared.offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        self._prefix_ranks, rows = np.unique(self._prefixes.values, return_inverse=True)
        self._in_prefix_of = np.zeros((len(self._prefix_ranks), len(sizes)), bool)
        self._in_prefix_of[rows, self._prefixes.owners()] = True

        pivots = np.arange(_SUFFIX_PARTS + 1) * len(vocabulary) // _SUFFIX_PARTS
        self._pivot_positions = self._positions(np.arange(len(sizes))[:, None], pivots)

    def links(
        self, n_left: int | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched set's index, the indices of its matches among later sets, and the intersection sizes.

        If ``n_left`` is given, only compare the first ``n_left`` sets against the remaining sets.
        """
        for probe in np.flatnonzero(
            self._prefixes.lengths[: -1 if n_left is None else n_left]
        ).tolist():
            candidate_ids, min_overlap = self.candidates(
                probe, probe + 1 if n_left is None else n_left
            )
            nonzero_words = np.flatnonzero(self._bits[probe])
            common_bits = (
                self._bits[np.ix_(candidate_ids, nonzero_words)]
                & self._bits[probe, nonzero_words]
            )
            overlaps = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
            if (is_match := overlaps >= min_overlap).any():
                yield probe, candidate_ids[is_match], overlaps[is_match]

    def candidates(self, probe: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets from index ``start`` that pass all filters against ``probe``, and their required overlaps."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        prefix = self._prefixes[probe]
        size = self._sizes[probe]
        sizes = self._sizes[start:]
        prefix_matches = self._in_prefix_of[
            np.searchsorted(self._prefix_ranks, prefix), start:
        ]
        length_mask = (sizes * denominator >= size * numerator) & (
            size * denominator >= sizes * numerator
        )
        ids = np.flatnonzero(prefix_matches.any(axis=0) & length_mask)
        first_common, ids = prefix[prefix_matches[:, ids].argmax(axis=0)], ids + start
        min_overlap = -(
            -(size + self._sizes[ids]) * numerator // (numerator + denominator)
        )

        # Positional filter: shingles before the first common one cannot contribute to the overlap.
        probe_pos, other_pos = self._positions(probe, first_common), self._positions(
            ids, first_common
        )
        position_mask = (
            np.minimum(
                self._n_shared[probe] - probe_pos, self._n_shared[ids] - other_pos
            )
            >= min_overlap
        )
        ids, min_overlap, probe_pos, other_pos = (
            arr[position_mask] for arr in (ids, min_overlap, probe_pos, other_pos)
        )

        # Suffix filter: partition both suffixes at the pivots. The smaller side bounds each partition's overlap.
        probe_counts = np.diff(
            np.maximum(self._pivot_positions[probe], probe_pos[:, None])
        )
        other_counts = np.diff(
            np.maximum(self._pivot_positions[ids], other_pos[:, None])
        )
        suffix_mask = np.minimum(probe_counts, other_counts).sum(axis=1) >= min_overlap
        return ids[suffix_mask], min_overlap[suffix_mask]

    def _positions(self, set_ids: np.ndarray | int, ranks: np.ndarray) -> np.ndarray:
        """Count the shared shingles in each set that precede the given rank."""
        return (
            np.searchsorted(self._cells, set_ids << 32 | ranks) - self._offsets[set_ids]
        )
