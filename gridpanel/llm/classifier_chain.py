"""A logistic regression classifier chain: each model uses earlier models' outputs as features.

To avoid target leakage, which would make a classifier rely too heavily on its predecessors, it is
trained on their out-of-fold probabilities: each row is scored by a model fitted without that row's
fold (Read et al., "Classifier Chains for Multi-label Classification", 2011; Wolpert, 1992).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_STEPS = 25
_TOLERANCE = 1e-3

# Just enough regularisation to keep the intercept finite for a category with no examples.
_INTERCEPT_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        return SparseRows(
            (n_rows, n_cols + 1),
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, to the loose tolerance a Newton step needs."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def fit_logistic(
    inputs: SparseRows, labels: np.ndarray, mask: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise L2-regularised log loss on the rows selected by ``mask``."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = inputs.times(weights)
        return (
            mask @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ weights**2 / 2
        )

    def make_hessian_matvec(probs: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        variance = mask * probs * (1 - probs)
        return (
            lambda vec: inputs.transposed_times(variance * inputs.times(vec))
            + penalties * vec
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs.times(weights))
        gradient = (
            inputs.transposed_times(mask * (probs - labels)) + penalties * weights
        )
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step = _solve_conjugate_gradient(make_hessian_matvec(probs), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_chain(
    features: SparseRows, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Fit one weight vector per column of ``labels``, where NaN marks a missing label.

    Each classifier takes the features, an intercept term and one probability per earlier model.
    """
    inputs = features.with_column(np.ones(len(labels)))
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)
    chain_weights = []
    for label_column in labels.T:
        has_label = ~np.isnan(label_column)
        targets = np.nan_to_num(label_column)
        chain_weights.append(fit_logistic(inputs, targets, has_label, penalties))
        if len(chain_weights) == labels.shape[1]:
            break
        oof_probs = np.empty(len(targets))
        for fold in np.unique(folds):
            weights = fit_logistic(
                inputs, targets, has_label & (folds != fold), penalties
            )
            oof_probs[folds == fold] = sigmoid(inputs.times(weights))[folds == fold]
        inputs = inputs.with_column(oof_probs)
        penalties = np.append(penalties, penalty)
    return chain_weights


def predict_chain(features: SparseRows, chain_weights: list[np.ndarray]) -> np.ndarray:
    """Predict category probabilities, with one column per classifier in the chain."""
    inputs = features.with_column(np.ones(features.shape[0]))
    probs = []
    for weights in chain_weights:
        probs.append(sigmoid(inputs.times(weights)))
        inputs = inputs.with_column(probs[-1])
    return np.column_stack(probs)
