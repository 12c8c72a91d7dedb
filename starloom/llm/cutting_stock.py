"""Column generation solver for the cutting-stock problem.

Gilmore and Gomory, "A linear programming approach to the cutting-stock problem", 1961. A pattern gives the number of
items of each size in one bin. The linear program chooses how often to use each pattern so that demand for every size is
met with the fewest bins. The problem size depends only on the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Stop once the bin count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 24
_PRICINGS_PER_SIZE = 20


class Cut(NamedTuple):
    """A pattern and the number of ``bins`` that use it. Each bin holds ``pattern[i]`` items of size ``sizes[i]``."""

    pattern: np.ndarray
    bins: int


def plan_cuts(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> list[Cut]:
    """Return patterns with integer bin counts that pack exactly ``demands[i]`` items of each of the distinct ``sizes``.

    The fractional solution is rounded down. The remainder, less than one bin per size, is packed largest first.
    """
    if not len(sizes):
        return []
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}.")
    cuts, remaining = [], demands.astype(np.int64)

    def add_cut(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        if (
            bins := int(
                min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
            )
        ) > 0:
            cuts.append(Cut(pattern, bins))
            remaining[in_pattern] -= bins * pattern[in_pattern]

    for pattern, bin_count in zip(*solve_relaxation(sizes, demands, capacity)):
        add_cut(pattern, bin_count + 1e-3)
    while remaining.any():
        add_cut(_fill_largest_first(sizes, remaining, capacity), np.inf)
    return cuts


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return the patterns, one per row, and their fractional bin counts.

    Every basis meets the demands, so the result is feasible even if the search stops early.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1.0 / (capacity // sizes))
    # Perturb the demands to avoid stalling on degenerate pivots.
    bin_counts = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        candidates = best_patterns(sizes, prices, capacity)
        columns = candidates.astype(float)
        # Scaling the dual prices so that no pattern's value exceeds 1 gives a lower bound (Farley, 1990).
        lower_bound = max(
            lower_bound, prices @ demands / max((columns @ prices).max(), 1.0)
        )
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            values = columns @ prices
            entering = int(values.argmax())
            if values[entering] <= 1 + _EPSILON:
                break
            nonzero = np.flatnonzero(candidates[entering])
            leaving = _pivot(
                basis_inverse,
                bin_counts,
                basis_inverse[:, nonzero] @ columns[entering, nonzero],
            )
            patterns[leaving] = candidates[entering]
            prices -= (values[entering] - 1) * basis_inverse[leaving]
    return patterns, bin_counts


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving an unbounded knapsack bottom-up."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    order = np.argsort(sizes)
    sorted_sizes = sizes[order]
    sorted_prices = prices[order]
    n_fitting = np.searchsorted(
        sorted_sizes, np.arange(capacity + 1), side="right"
    ).tolist()
    for cap in range(int(sorted_sizes[0]), capacity + 1):
        candidate_values = (
            values[cap - sorted_sizes[: n_fitting[cap]]]
            + sorted_prices[: n_fitting[cap]]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[cap], patterns[cap] = (
                candidate_values[best],
                patterns[cap - sorted_sizes[best]],
            )
            patterns[cap, order[best]] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, direction: np.ndarray
) -> int:
    """Perform a simplex pivot along ``direction`` in place and return the index of the pattern leaving the basis."""
    decreasing = np.flatnonzero(direction > 1e-7)
    leaving = int(decreasing[(bin_counts[decreasing] / direction[decreasing]).argmin()])
    step = max(bin_counts[leaving], 0.0) / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > 1e-13)
    bin_counts[nonzero] -= step * direction[nonzero]
    basis_inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    bin_counts[leaving], basis_inverse[leaving] = step, pivot_row
    return leaving


def _fill_largest_first(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while (fits := (sizes <= free_capacity) & (pattern < available)).any():
        largest = np.where(fits, sizes, 0).argmax()
        pattern[largest] = min(available[largest], free_capacity // sizes[largest])
        free_capacity -= pattern[largest] * sizes[largest]
    return pattern
