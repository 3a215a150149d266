"""Least-squares fitting from QR factors, and the model class shared by all linear fits."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridpanel.models.factors import Factor, collect_factors, factorize
from gridpanel.models.features import Observations
from gridpanel.models.splits import TRAIN
from gridpanel.operators.columns import require_columns
from gridpanel.session import create_local_dataframe
from gridpanel.storage.tables import load_table, save_table

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = "term string, coefficient double"

# Variation below this fraction of a column's norm is rounding noise; treat the column as constant.
CONSTANT_TOLERANCE = 1e-11

# For unit-norm features, a singular value below this threshold indicates exact collinearity.
RANK_TOLERANCE = 1e-9


class ScaledFeatures(NamedTuple):
    """The SVD ``left * singular @ right`` of the features scaled to unit norm.

    Constant features are excluded; ``varying`` is a mask of the remaining ones. The rows of
    ``dependences`` span the null space of the scaled features.
    """

    varying: np.ndarray
    norms: np.ndarray
    left: np.ndarray
    singular: np.ndarray
    right: np.ndarray
    dependences: np.ndarray

    def original_units(self, weights: np.ndarray) -> np.ndarray:
        """Convert scaled weights to coefficients in original units, with 0 for constant features."""
        coefficients = np.zeros(len(self.varying))
        coefficients[self.varying] = weights / self.norms
        return coefficients


def scale_features(factor: Factor, center: bool = True) -> ScaledFeatures:
    """Scale features to unit norm and compute their SVD, so rank does not depend on units."""
    design = (factor.centered if center else factor.r[:, 1:])[:, :-1]
    norms = np.linalg.norm(design, axis=0)
    varying = norms > CONSTANT_TOLERANCE * factor.magnitudes[:-1]
    u, singular, vt = np.linalg.svd(
        design[:, varying] / norms[varying], full_matrices=False
    )
    nonzero = singular > RANK_TOLERANCE
    # Zero out rounding noise, which would otherwise put every feature in every null-space vector.
    null_space = vt[~nonzero] * (np.linalg.norm(vt[~nonzero], axis=0) > RANK_TOLERANCE)
    return ScaledFeatures(
        varying,
        norms[varying],
        u[:, nonzero],
        singular[nonzero],
        vt[nonzero],
        null_space,
    )


def squared_error(factor: Factor, intercept: float, coefficients: np.ndarray) -> float:
    """Return the sum of squared errors on a factor's rows, or 0 if within rounding tolerance."""
    error = np.linalg.norm(
        factor.r @ np.concatenate([[intercept], coefficients, [-1.0]])
    )
    return (
        float(error**2) if error > CONSTANT_TOLERANCE * factor.magnitudes[-1] else 0.0
    )


def compute_intercept(factor: Factor, coefficients: np.ndarray) -> float:
    """Return the intercept that makes the mean prediction equal the mean label."""
    return float(factor.means[-1] - factor.means[:-1] @ coefficients)


class Solution(NamedTuple):
    """A least-squares fit. The variances of the estimates assume unit error variance."""

    intercept: float
    coefficients: np.ndarray
    sse: float
    rank: int
    variances: np.ndarray
    intercept_variance: float


def least_squares(factor: Factor, fit_intercept: bool = True) -> Solution:
    """Return the minimum-norm least-squares solution, with the norm measured in original units.

    The solution is otherwise not unique, as forecast error is exactly forecast minus actual load.
    """
    scaled = scale_features(factor, center=fit_intercept)
    label = (factor.centered if fit_intercept else factor.r)[:, -1]
    generalized_inv = (scaled.right / scaled.norms).T @ (
        scaled.left / scaled.singular
    ).T
    null_basis, _ = np.linalg.qr((scaled.dependences / scaled.norms).T)
    pinv = np.zeros((len(scaled.varying), len(label)))
    pinv[scaled.varying] = generalized_inv - null_basis @ (
        null_basis.T @ generalized_inv
    )
    coefficients = pinv @ label
    intercept = intercept_variance = 0.0
    if fit_intercept:
        intercept = compute_intercept(factor, coefficients)
        intercept_variance = factor.r[0, 0] ** -2 + np.sum(
            (factor.means[:-1] @ pinv) ** 2
        )
    return Solution(
        intercept=intercept,
        coefficients=coefficients,
        sse=squared_error(factor, intercept, coefficients),
        rank=len(scaled.singular),
        variances=np.sum(pinv**2, axis=1),
        intercept_variance=float(intercept_variance),
    )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature name, in original units."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def through_means(
        cls, factor: Factor, features: Sequence[str], coefficients: np.ndarray
    ) -> "LinearModel":
        """Build a model from coefficients, deriving the intercept from the factor's means."""
        coefficients_by_name = dict(zip(features, coefficients.tolist(), strict=True))
        return cls(compute_intercept(factor, coefficients), coefficients_by_name)

    def terms(self) -> list[tuple[str, float]]:
        """Return ``(term, coefficient)`` pairs, with the intercept last."""
        return [*self.coefficients.items(), (INTERCEPT, self.intercept)]

    def prediction(self) -> Column:
        """Return the prediction as a native Spark expression over the feature columns."""
        products = (
            f"{value!r}D * `{name}`" for name, value in self.coefficients.items()
        )
        return expr(" + ".join([f"{self.intercept!r}D", *products]))

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column. Raises if a feature column is missing."""
        require_columns(df.columns, self.coefficients)
        return df.withColumn(name, self.prediction())


def train_factor(observations: Observations) -> Factor | None:
    """Return the QR factor of the training set across all markets, or None if the set is empty."""
    factors_df = factorize(observations.train, ["split"], observations.features)
    return collect_factors(factors_df, "split").get(TRAIN)


def linear_model_from_factor(factor: Factor, features: Sequence[str]) -> LinearModel:
    """Fit a least-squares model with an intercept from a QR factor."""
    return LinearModel.through_means(
        factor, features, least_squares(factor).coefficients
    )


def fit_linear(observations: Observations) -> LinearModel | None:
    """Fit a least-squares model on the training set, or return None if the set is empty."""
    factor = train_factor(observations)
    return factor and linear_model_from_factor(factor, observations.features)


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the model's terms and coefficients as a DataFrame. Empty if the model is None."""
    return create_local_dataframe(
        spark, model.terms() if model else [], COEFFICIENT_SCHEMA
    )


def save_model(spark: SparkSession, model: LinearModel | None, folder: str) -> None:
    """Save a model, including its feature names, to the ``linear_model`` table."""
    save_table(coefficient_table(spark, model).coalesce(1), folder, "linear_model")


def load_model(spark: SparkSession, folder: str) -> LinearModel | None:
    """Load a model written by `save_model`, with no loss of precision."""
    terms = dict(
        load_table(spark, folder, "linear_model", COEFFICIENT_SCHEMA).collect()
    )
    return LinearModel(terms.pop(INTERCEPT), terms) if terms else None
