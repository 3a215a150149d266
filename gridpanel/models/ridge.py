"""Ridge regression on unit-norm features, with alpha selected by leave-one-out cross-validation.

An observation's leave-one-out error is ``residual / (1 - leverage)``. This replaces a refit per
observation and alpha with two passes: one for the matrix factor and one for all the leverages.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridpanel.models.factors import Factor
from gridpanel.models.features import Observations
from gridpanel.models.linear import (
    LinearModel,
    scale_features,
    squared_error,
    train_factor,
)
from gridpanel.models.penalties import ALPHAS, PenalizedFit, choose_alpha

_TIE_TOLERANCE = 1e-9

# An unpenalised leverage within this tolerance of 1 is treated as full leverage: the observation
# alone determines the fit along one direction of the feature space.
_FULL_LEVERAGE = 1e-10


def leave_one_out_errors(observations: Observations, factor: Factor) -> np.ndarray:
    """Compute the leave-one-out MSE on the training set for each alpha."""
    columns = [*observations.features, "label"]
    scaled = scale_features(factor)
    means = factor.means
    n = factor.n
    if not squared_error(factor, means[-1], np.zeros(len(observations.features))):
        return np.zeros(len(ALPHAS))
    projection = (scaled.right / scaled.norms).T / scaled.singular
    projected_label = scaled.left.T @ factor.centered[:, -1]
    shrinkage = np.array(ALPHAS) / (scaled.singular[:, None] ** 2 + np.array(ALPHAS))

    def compute_partition_sse(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sse = np.zeros(len(ALPHAS))
        for batch in batches:
            centered = batch.to_numpy(float) - means
            scores = centered[:, :-1][:, scaled.varying] @ projection
            residual = centered[:, -1] - scores @ projected_label
            one_minus_leverage = 1 - 1 / n - np.sum(scores**2, axis=1)
            # Both are exactly 0 at full leverage. Zero them explicitly so that rounding error
            # does not dominate at the smallest alphas.
            residual[one_minus_leverage < _FULL_LEVERAGE] = 0
            one_minus_leverage[one_minus_leverage < _FULL_LEVERAGE] = 0
            errors = residual[:, None] + (scores * projected_label) @ shrinkage
            sse += np.sum(
                (errors / (one_minus_leverage[:, None] + scores**2 @ shrinkage)) ** 2,
                axis=0,
            )
        yield pd.DataFrame({"alpha": ALPHAS, "sse": sse})

    partition_sse_df = observations.train.selectExpr(*columns).mapInPandas(
        compute_partition_sse, "alpha double, sse double"
    )
    sse_by_alpha = dict(partition_sse_df.groupBy("alpha").agg(F.sum("sse")).collect())
    return np.array([sse_by_alpha[alpha] for alpha in ALPHAS]) / n


def fit_ridge(
    observations: Observations, factor: Factor | None = None
) -> PenalizedFit | None:
    """Fit ridge regression by minimising ``SSE + alpha * sum(weight ** 2)`` at the best alpha.

    Return None if there are fewer than two training observations. Pass a precomputed training
    ``factor`` to avoid recomputing it.
    """
    factor = factor or train_factor(observations)
    if not factor or factor.n < 2:
        return None
    loo_mse = leave_one_out_errors(observations, factor)
    alpha = choose_alpha(loo_mse, _TIE_TOLERANCE)
    scaled = scale_features(factor)
    regularized_inverse = scaled.singular / (scaled.singular**2 + alpha)
    weights = scaled.right.T @ (
        regularized_inverse * (scaled.left.T @ factor.centered[:, -1])
    )
    coefficients = scaled.original_units(weights)
    model = LinearModel.through_means(factor, observations.features, coefficients)
    objective = (
        squared_error(factor, model.intercept, coefficients) + alpha * weights @ weights
    )
    return PenalizedFit(model, alpha, float(objective), loo_mse)
