"""Cluster words for a class-based bigram model using the exchange algorithm.

Brown et al., "Class-Based n-gram Models of Natural Language", 1992; Martin, Liermann and Ney, "Algorithms for bigram
and trigram word clustering", 1998. Each word is reassigned in turn to the class that maximizes the corpus likelihood,
until convergence. ``exchange_classes`` runs the algorithm on a small count matrix; ``best_classes`` applies the same
criterion to a batch of words without needing the full word bigram matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

SWEEPS = 8

# Per-token tolerance: smaller differences between gains are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, sweeps: int = SWEEPS
) -> np.ndarray:
    """Assign a class to each word, where ``bigrams[i, j]`` counts how often word ``j`` follows word ``i``.

    Word 0 is the text boundary token and the only member of class 0. Each word's row and column sums must be equal.
    """
    word_counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    counts = class_bigrams(bigrams, classes, n_classes)

    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in by_frequency[word_counts[by_frequency] > 0]:
            self_loops = bigrams[word, word]
            successors = np.bincount(classes, bigrams[word], n_classes)
            predecessors = np.bincount(classes, bigrams[:, word], n_classes)
            successors[classes[word]] -= self_loops
            predecessors[classes[word]] -= self_loops
            _add_word_to_class(
                counts, classes[word], -successors, -predecessors, -self_loops
            )
            class_totals = counts.sum(axis=1) + predecessors
            gains = _bigram_gains(counts, successors, predecessors, self_loops) - 2 * (
                _x_log_x(class_totals + word_counts[word]) - _x_log_x(class_totals)
            )
            classes[word] = 1 + gains[1:].argmax()
            _add_word_to_class(
                counts, classes[word], successors, predecessors, self_loops
            )
        if np.array_equal(previous_classes, classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    counts = np.zeros((n_classes, n_classes))
    for word, successor_counts in enumerate(bigrams):
        counts[classes[word]] += np.bincount(classes, successor_counts, n_classes)
    return counts


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from the class bigram ``counts``."""
    return math.fsum(_x_log_x(counts).ravel()) - 2 * math.fsum(
        _x_log_x(counts.sum(axis=1))
    )


def best_classes(
    counts: np.ndarray,
    classes: np.ndarray,
    neighbours: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each word's maximum-likelihood nonzero class, holding other words fixed. Ties keep the current class.

    ``counts`` holds the class bigram counts under the current ``classes``. ``neighbours[w, 0]`` and
    ``neighbours[w, 1]`` count the successors and predecessors of word ``w`` by class, excluding ``w`` itself.
    ``self_loops`` counts how often each word follows itself.
    """
    words = np.arange(len(classes))
    class_totals = counts.sum(axis=1)
    diagonal = counts.diagonal()
    n_classes = len(counts)
    nonzero_mask = neighbours > 0
    word_counts = neighbours[:, 0].sum(axis=1) + self_loops
    codes, unique_counts = pd.factorize(word_counts)
    gains = (-2 * _x_log_x_delta(class_totals, unique_counts[:, None])).take(
        codes, axis=0
    )
    gains[self_loops > 0] += _x_log_x_delta(diagonal, self_loops[self_loops > 0, None])
    flat_indices = np.flatnonzero(nonzero_mask)
    _accumulate_gains(
        gains,
        np.concatenate([counts.T, counts]),
        flat_indices,
        neighbours.take(flat_indices),
    )

    # Moving a word to a neighbour's class applies several updates to the same cells of the old and new classes,
    # so correct for their interaction.
    same_class_successors, same_class_predecessors = neighbours[words, :, classes].T
    pair_idx = np.flatnonzero(nonzero_mask[:, 0] | nonzero_mask[:, 1])
    word_idx = pair_idx // n_classes
    old_class = classes.astype(np.int64)[word_idx]
    new_class = pair_idx - word_idx * n_classes
    successors, predecessors = (
        neighbours.take(pair_idx + (word_idx + direction) * n_classes)
        for direction in (0, 1)
    )
    old_to_new_idx = old_class * n_classes + new_class
    new_to_old_idx = new_class * n_classes + old_class
    new_diagonal = diagonal[new_class]
    gains.ravel()[pair_idx] += (
        _interaction_gain(new_diagonal, successors, predecessors)
        + _interaction_gain(
            new_diagonal, successors + predecessors, self_loops[word_idx]
        )
        + _interaction_gain(
            counts.take(new_to_old_idx), -predecessors, same_class_successors[word_idx]
        )
        + _interaction_gain(
            counts.take(old_to_new_idx), -successors, same_class_predecessors[word_idx]
        )
    )

    removal_deltas = (
        _x_log_x_delta_at(counts, old_to_new_idx, -successors)
        + _x_log_x_delta_at(counts, new_to_old_idx, -predecessors)
    ) * (new_class != old_class)
    current_class_gains = 2 * _x_log_x_delta(
        class_totals[classes], -word_counts
    ) - _x_log_x_delta(
        diagonal[classes], -same_class_successors - same_class_predecessors - self_loops
    )
    gains[words, classes] = (
        current_class_gains
        - np.bincount(word_idx, removal_deltas, len(words))
        + _ROUNDING_TOLERANCE * class_totals.sum()
    )
    gains[:, 0] = -np.inf
    return gains.argmax(axis=1)


def _accumulate_gains(
    gains: np.ndarray,
    rows: np.ndarray,
    flat_indices: np.ndarray,
    increments: np.ndarray,
) -> None:
    """Add ``_x_log_x_delta(rows[j], increment)`` to ``gains[w]`` for each flat index ``w * len(rows) + j``.

    ``flat_indices`` must be ascending. Most deltas are shared by many words, so each is computed once. Accumulation
    is vectorized across words: each step adds the next delta of every word that has one left.
    """
    word_idx = flat_indices // len(rows)
    codes, unique_keys = pd.factorize(
        flat_indices + (increments.astype(np.int64) - word_idx) * len(rows)
    )
    increment, row_idx = np.divmod(unique_keys, len(rows))
    deltas = _x_log_x(rows.take(row_idx, axis=0) + increment[:, None]) - _x_log_x(
        rows
    ).take(row_idx, axis=0)
    lengths = np.bincount(word_idx, minlength=len(gains))
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    sums = np.zeros_like(gains)
    for step, n_active in enumerate(len(gains) - np.cumsum(np.bincount(lengths))[:-1]):
        sums[:n_active] += deltas.take(codes[offsets[:n_active] + step], axis=0)
    gains += sums.take(np.argsort(longest_first), axis=0)


def _interaction_gain(
    counts: np.ndarray, first_change: np.ndarray, second_change: np.ndarray
) -> np.ndarray:
    """Return the extra ``n log n`` gain from applying two changes to ``counts`` jointly rather than separately."""
    interaction = np.zeros(len(counts))
    both_nonzero_idx = np.flatnonzero((first_change != 0) & (second_change != 0))
    counts = counts[both_nonzero_idx]
    first_change = first_change[both_nonzero_idx]
    second_change = second_change[both_nonzero_idx]
    interaction[both_nonzero_idx] = _x_log_x_delta(
        counts + first_change, second_change
    ) - _x_log_x_delta(counts, second_change)
    return interaction


def _x_log_x_delta(counts: np.ndarray, change: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + change) - _x_log_x(counts)


def _x_log_x_delta_at(
    counts: np.ndarray, flat_indices: np.ndarray, change: np.ndarray
) -> np.ndarray:
    return _x_log_x(counts.take(flat_indices) + change) - _x_log_x(counts).take(
        flat_indices
    )


def _add_word_to_class(
    counts: np.ndarray,
    target_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> None:
    counts[target_class] += successors
    counts[:, target_class] += predecessors
    counts[target_class, target_class] += self_loops


def _bigram_gains(
    counts: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the increase in the class bigram ``n log n`` sum from adding an unassigned word to each class.

    ``successors`` and ``predecessors`` count, by class, the other words that follow and precede the word.
    """
    baseline = _x_log_x(counts)
    row_gains = _x_log_x(counts + successors) - baseline
    column_gains = _x_log_x(counts + predecessors[:, None]) - baseline
    on_diagonal = (
        _x_log_x(counts.diagonal() + successors + predecessors + self_loops)
        - baseline.diagonal()
    )
    off_diagonal = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    return off_diagonal + on_diagonal


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
