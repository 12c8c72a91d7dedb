"""Cumulative-link (proportional odds) regression on sparse features.

See McCullagh, "Regression Models for Ordinal Data", 1980. A single score is compared with ascending thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``. All thresholds share the same feature weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
_PARAMETER_BOUND = 30.0


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    l1: float,
    l2: float,
    steps: int = 400,
) -> OrdinalModel:
    """Fit an ordinal model with non-negative weights by penalised maximum likelihood.

    The parameters are the weights, the first threshold and the gaps between thresholds, so box constraints are enough
    to keep the thresholds ordered. The optimiser is resilient propagation (Rprop; Igel and Hüsken, 2000), which
    adapts the step size per parameter, because rare and frequent features need very different step sizes.
    """
    lower_bounds = np.concatenate(
        [
            np.zeros(n_features),
            [-_PARAMETER_BOUND],
            np.full(n_grades - 2, _MIN_THRESHOLD_GAP),
        ]
    )
    parameters = np.concatenate([np.zeros(n_features + 1), np.ones(n_grades - 2)])
    step_sizes = np.full(len(parameters), 0.05)
    prev_sign = np.zeros(len(parameters))

    def build_model() -> OrdinalModel:
        return OrdinalModel(parameters[:n_features], np.cumsum(parameters[n_features:]))

    for _ in range(steps):
        weight_grad, threshold_grad = loss_gradient(build_model(), features, grades)
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        grad_sign = np.sign(
            np.concatenate([weight_grad + l1 + l2 * parameters[:n_features], gap_grad])
        )
        grad_sign[(parameters <= lower_bounds) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-6,
            1.0,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters = np.clip(
            parameters - step_sizes * prev_sign, lower_bounds, _PARAMETER_BOUND
        )
    return build_model()


def loss_gradient(
    model: OrdinalModel, features: SparseRows, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
    cuts = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    scores = features.times(model.weights)
    p_ge = _sigmoid(scores - cuts[grades])
    p_gt = _sigmoid(scores - cuts[grades + 1])
    # P(grade) = p_ge * (1 - p_gt) * (1 - exp(-gap)), which is numerically stable when both are near 0 or 1.
    gap_term = (1 / np.expm1(np.diff(cuts)))[grades]
    score_grad = p_ge + p_gt - 1
    cut_grad = np.bincount(grades, 1 - p_ge + gap_term, len(cuts)) - np.bincount(
        grades + 1, p_gt + gap_term, len(cuts)
    )
    return (
        np.bincount(
            features.columns,
            features.values * score_grad[features.rows],
            len(model.weights),
        ),
        cut_grad[1:-1],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
