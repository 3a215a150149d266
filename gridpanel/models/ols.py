"""Summary statistics and diagnostics for the OLS model without an intercept.

A statistic is null if it would require division by zero or the logarithm of zero.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, skewness

from gridpanel.market import HOUR_KEY
from gridpanel.models import distributions
from gridpanel.models.features import Observations
from gridpanel.models.linear import LinearModel, least_squares, train_factor
from gridpanel.operators.series import squared_steps
from gridpanel.session import run_concurrently, create_local_dataframe
from gridpanel.sources.raw import double_fields

_TERM_SCHEMA = "term string, " + double_fields(
    ["estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"]
)
_FIT_SCHEMA = "n bigint, rank int, " + double_fields(
    ["r2", "adj_r2", "f_value", "log_likelihood", "aic", "bic", "condition_number"]
)
_RESIDUAL_SCHEMA = "n bigint, " + double_fields(
    [
        "durbin_watson",
        "skew",
        "kurtosis",
        "jarque_bera",
        "jarque_bera_p",
        "omnibus",
        "omnibus_p",
    ]
)


def information_criteria(
    n: int, sse: float, num_params: int
) -> tuple[float | None, ...]:
    """Return the Gaussian log-likelihood, AIC and BIC. All are None for a perfect fit."""
    if not sse:
        return None, None, None
    deviance = n * (math.log(2 * math.pi * sse / n) + 1)
    return -deviance / 2, deviance + 2 * num_params, deviance + num_params * math.log(n)


def term_tests(observations: Observations) -> DataFrame:
    """Return each coefficient's estimate, standard error, t-test and 95% confidence interval."""
    rows = []
    if factor := train_factor(observations):
        fit = least_squares(factor, fit_intercept=False)
        dof = factor.n - fit.rank
        t_crit = dof and distributions.student_t_critical_value(0.05, dof)
        for term, estimate, variance in zip(
            observations.features, fit.coefficients, fit.variances
        ):
            std_error = t = p = ci_low = ci_high = None
            if dof:
                std_error = math.sqrt(fit.sse / dof * variance)
                ci_low = estimate - t_crit * std_error
                ci_high = estimate + t_crit * std_error
            if std_error:
                t = estimate / std_error
                p = distributions.reported_p_value(
                    distributions.student_t_p_value(t, dof)
                )
            rows.append((term, estimate, std_error, t, p, ci_low, ci_high))
    return create_local_dataframe(observations.rows.sparkSession, rows, _TERM_SCHEMA)


def goodness_of_fit(observations: Observations) -> DataFrame:
    """Return a row of uncentred R-squared, F statistic, information criteria and condition number."""
    rows = []
    if factor := train_factor(observations):
        fit = least_squares(factor, fit_intercept=False)
        n = factor.n
        rank = fit.rank
        tss = factor.magnitudes[-1] ** 2
        singular = np.linalg.svd(factor.r[:, 1:-1], compute_uv=False)
        error_variance = fit.sse / (n - rank) if n > rank else None
        r2 = 1 - fit.sse / tss if tss else None
        adj_r2 = 1 - error_variance * n / tss if tss and n > rank else None
        f_value = (
            (tss - fit.sse) / rank / error_variance if rank and error_variance else None
        )
        condition_number = singular[0] / singular[rank - 1] if rank else None
        rows.append(
            (
                n,
                rank,
                r2,
                adj_r2,
                f_value,
                *information_criteria(n, fit.sse, rank),
                condition_number,
            )
        )
    return create_local_dataframe(observations.rows.sparkSession, rows, _FIT_SCHEMA)


def residual_tests(observations: Observations) -> DataFrame:
    """Test the training residuals for serial correlation and normality, returning one row."""
    spark = observations.rows.sparkSession
    factor = train_factor(observations)
    if not factor:
        return create_local_dataframe(spark, [], _RESIDUAL_SCHEMA)
    fit = least_squares(factor, fit_intercept=False)
    if not fit.sse:
        return create_local_dataframe(
            spark, [(factor.n, *[None] * 7)], _RESIDUAL_SCHEMA
        )

    model = LinearModel(
        0.0, dict(zip(observations.features, fit.coefficients.tolist()))
    )
    residual = (col("label") - model.prediction()).alias("residual")
    residuals_df = observations.train.select(*HOUR_KEY, residual)
    actions = {
        "steps": squared_steps(residuals_df, ["iso"], "residual")
        .agg(F.sum("squared_steps"))
        .first,
        "shape": residuals_df.agg(
            skewness("residual"), F.kurtosis("residual") + 3
        ).first,
    }
    (sum_squared_diffs,), (skew, kurtosis) = run_concurrently(spark, actions).values()

    stats = [factor.n, sum_squared_diffs / fit.sse, skew, kurtosis]
    for test in (distributions.jarque_bera, distributions.omnibus):
        statistic = None if skew is None else test(factor.n, skew, kurtosis)
        p = (
            None
            if statistic is None
            else distributions.reported_p_value(math.exp(-statistic / 2))
        )
        stats += [statistic, p]
    return create_local_dataframe(spark, [stats], _RESIDUAL_SCHEMA)
