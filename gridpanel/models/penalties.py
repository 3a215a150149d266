"""Shared ridge and lasso utilities: the alpha grid, alpha selection and result tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gridpanel.models.linear import COEFFICIENT_SCHEMA, LinearModel
from gridpanel.session import create_local_dataframe

# Base-10 exponents of the candidate regularisation strengths.
EXPONENTS = range(-15, 15)
ALPHAS = tuple(float(f"1e{exponent}") for exponent in EXPONENTS)


@dataclass(frozen=True)
class PenalizedFit:
    """A model fitted at the selected ``alpha``, with its ``objective`` and every alpha's score."""

    model: LinearModel
    alpha: float
    objective: float
    scores: Sequence[float]


def choose_alpha(scores: np.ndarray, tolerance: float) -> float:
    """Return the largest alpha whose score is within a relative tolerance of the best."""
    return ALPHAS[np.flatnonzero(scores <= scores.min() * (1 + tolerance))[-1]]


def score_table(
    spark: SparkSession, fit: PenalizedFit | None, score_column: str
) -> DataFrame:
    """Return one row per alpha, with its score in ``score_column`` and a ``chosen`` flag."""
    alpha_scores = zip(EXPONENTS, ALPHAS, fit.scores) if fit else []
    rows = [
        (exponent, alpha, score, alpha == fit.alpha)
        for exponent, alpha, score in alpha_scores
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"exponent int, alpha double, {score_column} double, chosen boolean",
    )


def penalized_coefficients(spark: SparkSession, fit: PenalizedFit | None) -> DataFrame:
    """Return one row per term with its coefficient, the selected alpha and the objective value."""
    rows = (
        [(*term, fit.alpha, fit.objective) for term in fit.model.terms()] if fit else []
    )
    return create_local_dataframe(
        spark, rows, f"{COEFFICIENT_SCHEMA}, alpha double, objective double"
    )
