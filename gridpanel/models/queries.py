"""Entry points that model the wind offer price from the raw tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis.trends import select_non_spike_hours
from gridpanel.models import armax, evaluation, linear, ols, splits
from gridpanel.models.bootstrap import bootstrap_bands
from gridpanel.models.features import (
    Observations,
    select_model_columns,
    prepare_observations,
)
from gridpanel.models.forest import TOP_TREE_BINS, fit_forest, top_features
from gridpanel.models.lasso import fit_lasso
from gridpanel.models.penalties import penalized_coefficients, score_table
from gridpanel.models.ridge import fit_ridge
from gridpanel.panel.build import panel_from_raw
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import materialize, output_folder


def _observations(spark: SparkSession, source: str) -> Observations:
    """Materialize the panel once and prepare the observations for all markets from it."""
    return prepare_observations(
        materialize(select_model_columns(panel_from_raw(spark, source)))
    )


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the label, split and features of every complete panel hour in long format."""
    return _observations(spark, source).long_form()


def shuffle_split(spark: SparkSession, source: str) -> DataFrame:
    """Shuffle the panel hours deterministically and hold out exactly a quarter for testing."""
    return splits.shuffle_hours(panel_from_raw(spark, source))


def time_split_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the wind offer price series, split into train and test at a cutoff date."""
    return splits.label_over_time(panel_from_raw(spark, source))


def linear_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares model with an intercept and return its coefficients."""
    return linear.coefficient_table(
        spark, linear.fit_linear(_observations(spark, source))
    )


def ols_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each no-intercept OLS term with its standard error, test and confidence interval."""
    return ols.term_tests(_observations(spark, source))


def ols_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    """Return goodness-of-fit metrics and information criteria for the no-intercept OLS model."""
    return ols.goodness_of_fit(_observations(spark, source))


def ols_residual_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test the no-intercept OLS residuals for serial correlation and normality."""
    return ols.residual_tests(_observations(spark, source))


def ridge_alpha_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the leave-one-out MSE for 30 ridge alphas, flagging the selected one."""
    return score_table(spark, fit_ridge(_observations(spark, source)), "loo_mse")


def ridge_cv(spark: SparkSession, source: str) -> DataFrame:
    """Return the ridge coefficients at the alpha selected by cross-validation."""
    fit = fit_ridge(_observations(spark, source))
    return penalized_coefficients(spark, fit).drop("objective")


def lasso_alpha_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the 3-fold cross-validation MSE for 30 lasso alphas, flagging the selected one."""
    return score_table(spark, fit_lasso(_observations(spark, source)), "cv_mse")


def lasso_cv(spark: SparkSession, source: str) -> DataFrame:
    """Return the sparse lasso coefficients at the alpha selected by cross-validation."""
    return penalized_coefficients(spark, fit_lasso(_observations(spark, source)))


def forest_predictions(
    spark: SparkSession,
    source: str,
    max_depth: int | None = None,
    max_bins: int = TOP_TREE_BINS,
) -> DataFrame:
    """Return random forest predictions and actual values for the test set."""
    observations = _observations(spark, source)
    forest = fit_forest(observations, max_depth=max_depth, max_bins=max_bins)
    return evaluation.predict(observations.test, forest).drop("split")


def forest_feature_importance(
    spark: SparkSession,
    source: str,
    max_depth: int | None = None,
    max_bins: int = TOP_TREE_BINS,
) -> DataFrame:
    """Return the top 15 features by random forest feature importance."""
    forest = fit_forest(
        _observations(spark, source), max_depth=max_depth, max_bins=max_bins
    )
    return top_features(spark, forest)


def saved_model_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and reload the linear model, score every complete hour and save the predictions."""
    output_dir = output_folder(spark, "saved_model_scoring", output)
    observations = _observations(spark, source)
    linear.save_model(spark, linear.fit_linear(observations), output_dir)
    predictions_df = evaluation.predict(
        observations.rows, linear.load_model(spark, output_dir)
    )
    return save_table(predictions_df, output_dir, "predictions")


def market_linear_fits(spark: SparkSession, source: str) -> DataFrame:
    """Compare each market's linear model with the model pooled across all markets."""
    return evaluation.compare_market_models(_observations(spark, source))


def monthly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Return the linear model's monthly error in an expanding-window backtest."""
    return evaluation.backtest_by_month(_observations(spark, source))


def armax_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit the ARMAX model (regression with moving-average errors) and return its estimates."""
    series = armax.hourly_series(_observations(spark, source))
    return armax.estimate_table(spark, armax.fit_armax(series))


def armax_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return the ARMAX model's one-step-ahead forecasts for the test period."""
    series = armax.hourly_series(_observations(spark, source))
    return armax.one_step_forecasts(series, armax.fit_armax(series))


def market_armax_fits(spark: SparkSession, source: str) -> DataFrame:
    """Fit a separate ARMAX model for each market."""
    return armax.fit_armax_by_market(armax.hourly_series(_observations(spark, source)))


def trend_band_bootstrap(spark: SparkSession, source: str) -> DataFrame:
    """Return each trend line with a 95% confidence band from 1,000 bootstrap resamples."""
    return bootstrap_bands(
        materialize(select_non_spike_hours(panel_from_raw(spark, source)))
    )
