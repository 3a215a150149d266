"""Lasso regression on unit-norm features, with alpha selected by three-fold cross-validation.

A single pass reduces each fold to its QR factor. All 91 fits and the validation errors are then
computed from those three small matrices.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql.functions import col

from gridpanel.models.factors import Factor, collect_factors, factorize
from gridpanel.models.features import Observations
from gridpanel.models.linear import (
    CONSTANT_TOLERANCE,
    RANK_TOLERANCE,
    LinearModel,
    compute_intercept,
    scale_features,
    squared_error,
)
from gridpanel.models.penalties import ALPHAS, PenalizedFit, choose_alpha

FOLDS = 3

_TIE_TOLERANCE = 1e-6
_MAX_STEPS = 10_000


def solve_lasso(
    design: np.ndarray,
    target: np.ndarray,
    penalty: float,
    warm_start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``|target - design @ w|**2 / 2 + penalty * sum(|w|)`` with an active-set method.

    Each iteration solves the problem exactly for the current signs and steps towards that solution,
    stopping at the first zero crossing. Unlike coordinate descent, convergence does not slow down
    on nearly collinear features. See Osborne, Presnell and Turlach, "A new approach to variable
    selection in least squares problems" (2000).
    """
    weights = warm_start.copy()
    signs = np.sign(warm_start)
    for _ in range(_MAX_STEPS):
        active = np.flatnonzero(signs)
        neg_gradient = design.T @ (target - design @ weights) - penalty * signs
        _, singular, vt = np.linalg.svd(design[:, active], full_matrices=False)
        step = vt.T @ (
            vt @ neg_gradient[active] / np.maximum(singular, RANK_TOLERANCE) ** 2
        )

        zero_crossings = np.flatnonzero((weights[active] + step) * signs[active] < 0)
        if len(zero_crossings):
            step_sizes = -weights[active[zero_crossings]] / step[zero_crossings]
            weights[active] += step_sizes.min() * step
            leaving_idx = active[zero_crossings[step_sizes.argmin()]]
            weights[leaving_idx] = signs[leaving_idx] = 0
            continue

        weights[active] += step
        neg_gradient = np.where(signs == 0, design.T @ (target - design @ weights), 0)
        if np.all(np.abs(neg_gradient) <= penalty + tolerance):
            return weights
        entering_idx = np.abs(neg_gradient).argmax()
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    raise ArithmeticError(f"the lasso did not settle at a penalty of {penalty}")


def lasso_path(factor: Factor) -> dict[float, np.ndarray]:
    """Return coefficients in original units for each alpha, warm-starting from the previous fit."""
    scaled = scale_features(factor)
    design = factor.centered[:, :-1][:, scaled.varying] / scaled.norms
    tolerance = CONSTANT_TOLERANCE * factor.magnitudes[-1]
    path, weights = {}, np.zeros(len(scaled.norms))
    for alpha in reversed(ALPHAS):
        weights = solve_lasso(
            design, factor.centered[:, -1], alpha * factor.n, weights, tolerance
        )
        path[alpha] = scaled.original_units(weights)
    return path


def fold_factors(observations: Observations) -> list[Factor]:
    """Return the QR factor of each non-empty fold of the training set."""
    folds_df = observations.train.withColumn("fold", col("draw") % FOLDS)
    factors = collect_factors(
        factorize(folds_df, ["fold"], observations.features), "fold"
    )
    return [factors[fold] for fold in sorted(factors)]


def fit_lasso(
    observations: Observations, folds: Sequence[Factor] | None = None
) -> PenalizedFit | None:
    """Minimise ``SSE / (2 * n) + alpha * sum(|weight|)`` at the cross-validated alpha.

    Returns None if any fold is empty. Pass ``folds`` to reuse precomputed `fold_factors`.
    """
    folds = fold_factors(observations) if folds is None else folds
    if len(folds) < FOLDS:
        return None
    scores = np.zeros(len(ALPHAS))
    for held_out in folds:
        cv_train = reduce(add, (fold for fold in folds if fold is not held_out))
        path = lasso_path(cv_train)
        for index, alpha in enumerate(ALPHAS):
            sse = squared_error(
                held_out, compute_intercept(cv_train, path[alpha]), path[alpha]
            )
            scores[index] += sse / held_out.n / FOLDS

    alpha = choose_alpha(scores, _TIE_TOLERANCE)
    train = reduce(add, folds)
    coefficients = lasso_path(train)[alpha]
    model = LinearModel.through_means(train, observations.features, coefficients)
    l1_norm = np.abs(coefficients) @ np.linalg.norm(train.centered[:, :-1], axis=0)
    loss = squared_error(train, model.intercept, coefficients) / (2 * train.n)
    return PenalizedFit(model, alpha, float(loss + alpha * l1_norm), scores)
