"""Regression with first-order moving-average errors, fitted by conditional sum of squares.

Within each market, in time order and ignoring gaps, the error is
``e[t] = label[t] - const - beta . features[t] - theta * e[t - 1]``, and 0 before the first hour.
For a fixed theta this reduces to least squares on filtered columns, so only theta needs a search.
See Box and Jenkins, "Time Series Analysis: Forecasting and Control" (1970).
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import aggregate, collect_list, expr, lit, struct

from gridpanel.market import HOUR_KEY
from gridpanel.models import theta_search
from gridpanel.models.evaluation import OBSERVATIONS_PER_FEATURE
from gridpanel.models.factors import Factor, collect_factors, merge_factors
from gridpanel.models.features import CALENDAR_FEATURES, Observations
from gridpanel.models.filtering import (
    BLOCK_KEY,
    SUMMARY_SCHEMA,
    block_id,
    chain_blocks,
    apply_filter,
    summarize_block,
)
from gridpanel.models.linear import LinearModel, Solution, least_squares
from gridpanel.models.ols import information_criteria
from gridpanel.models.splits import TEST, TEST_PERIOD_START, split_by_time
from gridpanel.session import get_shuffle_partitions, create_local_dataframe


@dataclass(frozen=True)
class ArmaxFit:
    """The regression ``solution`` fitted on ``n`` training hours at the optimal ``theta``."""

    features: tuple[str, ...]
    n: int
    theta: float
    solution: Solution

    @property
    def regression(self) -> LinearModel:
        """The regression component of the model, without the moving-average term."""
        coefficients = dict(zip(self.features, self.solution.coefficients.tolist()))
        return LinearModel(self.solution.intercept, coefficients)


def hourly_series(
    observations: Observations, cut: date = TEST_PERIOD_START
) -> Observations:
    """Average observations per market and hour, drop calendar features, and split by time."""
    features = tuple(
        name for name in observations.features if name not in CALENDAR_FEATURES
    )
    means = [expr(f"avg({name}) AS {name}") for name in (*features, "label")]
    hourly_df = observations.rows.groupBy(*HOUR_KEY).agg(*means)
    return Observations(hourly_df.withColumn("split", split_by_time(cut)), features)


def _partition_by_block(hourly_df: DataFrame) -> DataFrame:
    """Repartition by block. A fixed partition count keeps this CPU-bound work parallel."""
    blocks = hourly_df.withColumn("block", block_id())
    return blocks.repartition(
        get_shuffle_partitions(hourly_df.sparkSession), *BLOCK_KEY
    )


def _summarize_blocks(
    blocks: DataFrame, features: tuple[str, ...], thetas: np.ndarray
) -> DataFrame:
    def summarize(block: pd.DataFrame) -> pd.DataFrame:
        return summarize_block(block, [*features, "label"], thetas)

    return blocks.groupBy(*BLOCK_KEY).applyInPandas(summarize, SUMMARY_SCHEMA)


def _sse_by_theta(factors: dict[float, Factor]) -> dict[float, float]:
    return {theta: least_squares(factor).sse for theta, factor in factors.items()}


def _pooled_factors(
    blocks: DataFrame, features: tuple[str, ...], thetas: np.ndarray
) -> dict[float, Factor]:
    """Compute each theta's R factor of the filtered rows, pooled across markets, in one pass."""

    def compute_factors(summaries: pd.DataFrame) -> pd.DataFrame:
        factors = chain_blocks(summaries).items()
        return pd.DataFrame(
            [(theta, factor.n, factor.r.ravel()) for theta, factor in factors]
        )

    by_market = _summarize_blocks(blocks, features, thetas).groupBy("iso")
    factors = by_market.applyInPandas(
        compute_factors, "theta double, n bigint, factor array<double>"
    )
    return collect_factors(merge_factors(factors, ["theta"]), "theta")


def fit_armax(series: Observations) -> ArmaxFit | None:
    """Fit one constant, beta and theta across all markets. Return None without training data."""
    blocks = _partition_by_block(series.train).persist()
    try:
        coarse_factors = _pooled_factors(
            blocks, series.features, theta_search.coarse_grid()
        )
        if not coarse_factors:
            return None
        fine_thetas = theta_search.fine_grid(_sse_by_theta(coarse_factors))
        fine_factors = _pooled_factors(blocks, series.features, fine_thetas)
        _, theta = theta_search.best_theta(fine_thetas, _sse_by_theta(fine_factors))
        factor = _pooled_factors(blocks, series.features, np.array([theta]))[theta]
    finally:
        blocks.unpersist()
    return ArmaxFit(series.features, factor.n, theta, least_squares(factor))


def fit_armax_by_market(series: Observations) -> DataFrame:
    """Return each market's optimal theta, with the error variance at that theta and at 0.

    The per-market grid searches run on the executors and share the same two passes over the data.
    """
    features = series.features
    blocks = _partition_by_block(series.train)
    row_threshold = OBSERVATIONS_PER_FEATURE * len(features)

    def build_fine_grid(summaries: pd.DataFrame) -> pd.DataFrame:
        if summaries["n"].sum() <= row_threshold:
            return pd.DataFrame()
        fine_thetas = theta_search.fine_grid(_sse_by_theta(chain_blocks(summaries)))
        return summaries[list(BLOCK_KEY)].assign(thetas=[fine_thetas] * len(summaries))

    def summarize(block: pd.DataFrame, grid: pd.DataFrame) -> pd.DataFrame:
        if grid.empty:
            return pd.DataFrame()
        return summarize_block(block, [*features, "label"], grid["thetas"].iloc[0])

    def select_theta(key: tuple, summaries: pd.DataFrame) -> pd.DataFrame:
        n = summaries["n"].sum()
        sse_by_theta = _sse_by_theta(chain_blocks(summaries))
        sse, theta = theta_search.best_theta(summaries["thetas"].iloc[0], sse_by_theta)
        return pd.DataFrame([(*key, n, theta, sse / n, sse_by_theta[0.0] / n)])

    coarse_pass = _summarize_blocks(
        blocks, features, theta_search.coarse_grid()
    ).groupBy("iso")
    grids = coarse_pass.applyInPandas(
        build_fine_grid, "iso string, block int, thetas array<double>"
    )
    fine_pass = blocks.groupBy(*BLOCK_KEY).cogroup(grids.groupBy(*BLOCK_KEY))
    return (
        fine_pass.applyInPandas(summarize, SUMMARY_SCHEMA)
        .groupBy("iso")
        .applyInPandas(
            select_theta,
            "iso string, n bigint, theta double, sigma2 double, sigma2_plain double",
        )
    )


def one_step_forecasts(series: Observations, fit: ArmaxFit | None) -> DataFrame:
    """Forecast each test hour from its features and the error of the market's previous hour.

    Each block's initial error is accumulated from the preceding blocks first, so that the blocks
    can then be forecast in parallel.
    """
    schema = "iso string, timestamp timestamp_ntz, actual double, forecast double"
    if fit is None:
        return create_local_dataframe(series.rows.sparkSession, [], schema)
    theta = fit.theta
    blocks = _partition_by_block(
        fit.regression.predict(series.rows).select(
            *HOUR_KEY, "split", "label", "prediction"
        )
    )

    def compute_end_state(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("timestamp")
        errors = apply_filter(
            (block["label"] - block["prediction"]).to_numpy(), theta, 0.0
        )
        return pd.DataFrame([(*key, errors[-1], (-theta) ** len(block))])

    def forecast(block: pd.DataFrame, initial_state: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("timestamp")
        initial_error = initial_state["carried"].iloc[0]
        errors = apply_filter(
            (block["label"] - block["prediction"]).to_numpy(), theta, initial_error
        )
        forecasts = block["prediction"] + theta * np.concatenate(
            [[initial_error], errors[:-1]]
        )
        result = block[list(HOUR_KEY)].assign(actual=block["label"], forecast=forecasts)
        return result[block["split"] == TEST]

    grouped = blocks.groupBy(*BLOCK_KEY)
    end_states = grouped.applyInPandas(
        compute_end_state, "iso string, block int, error double, fade double"
    )
    window = (
        Window.partitionBy("iso")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_states = end_states.withColumn(
        "ends", collect_list(struct("error", "fade")).over(window)
    )
    initial_error = aggregate(
        "ends", lit(0.0), lambda acc, x: x["error"] + x["fade"] * acc
    )
    initial_states = prior_states.select(*BLOCK_KEY, initial_error.alias("carried"))
    return grouped.cogroup(initial_states.groupBy(*BLOCK_KEY)).applyInPandas(
        forecast, schema
    )


def estimate_table(spark: SparkSession, fit: ArmaxFit | None) -> DataFrame:
    """Return each term's estimate and asymptotic standard error. ``ma1`` is theta."""
    rows = []
    if fit:
        solution = fit.solution
        sigma2 = fit.solution.sse / fit.n
        rows = [
            *zip(
                fit.features,
                solution.coefficients,
                np.sqrt(sigma2 * solution.variances),
            ),
            (
                "const",
                solution.intercept,
                math.sqrt(sigma2 * solution.intercept_variance),
            ),
            ("ma1", fit.theta, math.sqrt((1 - fit.theta**2) / fit.n)),
        ]
    return create_local_dataframe(
        spark, rows, "term string, estimate double, std_error double"
    )


def summary_table(spark: SparkSession, fit: ArmaxFit | None) -> DataFrame:
    """Return one row with the error variance and information criteria.

    The parameter count includes the constant, theta and the variance.
    """
    rows = []
    if fit:
        criteria = information_criteria(fit.n, fit.solution.sse, len(fit.features) + 3)
        rows = [(fit.n, fit.theta, fit.solution.sse / fit.n, *criteria)]
    schema = "n bigint, theta double, sigma2 double, log_likelihood double, aic double, bic double"
    return create_local_dataframe(spark, rows, schema)
