"""Modelling jobs: comparison of four regression models, and time-series analysis."""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis.profile import decompose_wind_price
from gridpanel.models import armax
from gridpanel.models.evaluation import Model, score_models
from gridpanel.models.features import Observations, prepare_observations
from gridpanel.models.forest import TOP_TREE_BINS, fit_forest, top_features
from gridpanel.models.lasso import fit_lasso, fold_factors
from gridpanel.models.linear import linear_model_from_factor, save_model
from gridpanel.models.penalties import penalized_coefficients
from gridpanel.models.ridge import fit_ridge
from gridpanel.models.splits import label_over_time
from gridpanel.panel.build import load_panel
from gridpanel.session import run_concurrently
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import scratch_scope


def _train_forest(
    observations: Observations, output: str, **params
) -> dict[str, Model | None]:
    forest = fit_forest(observations, **params)
    importances_df = top_features(observations.rows.sparkSession, forest)
    save_table(importances_df.coalesce(1), output, "forest_feature_importance")
    return {"forest": forest}


def _fit_linear_models(
    observations: Observations, output: str
) -> dict[str, Model | None]:
    """Fit the linear, ridge and lasso models from a single factorisation of the training data."""
    spark = observations.rows.sparkSession
    factors = fold_factors(observations)
    train_factor = sum(factors[1:], start=factors[0]) if factors else None
    linear_model = train_factor and linear_model_from_factor(
        train_factor, observations.features
    )
    save_model(spark, linear_model, output)
    fits = {
        "ridge": fit_ridge(observations, train_factor),
        "lasso": fit_lasso(observations, factors),
    }
    for name, fit in fits.items():
        save_table(
            penalized_coefficients(spark, fit).coalesce(1),
            output,
            f"{name}_coefficients",
        )
    return {
        "linear": linear_model,
        **{name: fit and fit.model for name, fit in fits.items()},
    }


def run_model_comparison(
    spark: SparkSession,
    panel_folder: str,
    output: str,
    max_depth: int | None = None,
    max_bins: int = TOP_TREE_BINS,
) -> DataFrame:
    """Fit forest, linear, ridge and lasso models on the same split; write and return their scores.

    Also writes the coefficients, the selected alphas and the forest's top features to ``output``.
    """
    forest_params = {"max_depth": max_depth, "max_bins": max_bins}
    with scratch_scope(spark):
        observations = prepare_observations(load_panel(spark, panel_folder)).stored()
        steps = {
            "forest": lambda: _train_forest(observations, output, **forest_params),
            "linear": lambda: _fit_linear_models(observations, output),
        }
        models = run_concurrently(spark, steps)
        scores_df = score_models(observations, models["forest"] | models["linear"])
        return save_table(scores_df.coalesce(1), output, "model_scores")


def run_time_series(spark: SparkSession, panel_folder: str, output: str) -> DataFrame:
    """Write the wind offer price's seasonal decomposition, chronological split and ARMAX fit.

    Also writes and returns the ARMAX model summary.
    """
    panel_df = load_panel(spark, panel_folder)
    steps = {
        "parts": lambda: save_table(
            decompose_wind_price(panel_df), output, "seasonal_decompose"
        ),
        "split": lambda: save_table(
            label_over_time(panel_df), output, "time_split_series"
        ),
        "fit": lambda: armax.fit_armax(
            armax.hourly_series(prepare_observations(panel_df))
        ),
    }
    fit = run_concurrently(spark, steps)["fit"]
    save_table(armax.estimate_table(spark, fit).coalesce(1), output, "armax_fit")
    return save_table(
        armax.summary_table(spark, fit).coalesce(1), output, "armax_summary"
    )
