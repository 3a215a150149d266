"""Test ARMAX (regression with moving-average errors) against a serial reference fit."""

from datetime import date, datetime

import pandas as pd
import pytest

from gridpanel.models import armax, theta_search
from tests import brute_force
from tests.brute_force import as_observations, make_synthetic_hours
from tests.support import collect_sorted_rows


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["iso", "timestamp"], ignore_index=True)


@pytest.fixture(scope="module")
def series(spark):
    """Build market series with different thetas, multiple yearly blocks and some duplicate hours."""
    hourly_pdf = pd.concat(
        [
            make_synthetic_hours(
                {"A": 400, "JUST ENOUGH": 25, "TOO SHORT": 24}, theta=0.7, step_hours=71
            ),
            make_synthetic_hours(
                {"B": 150, "NEW": 3}, theta=-0.3, step_hours=200, seed=1
            ),
            make_synthetic_hours({"EDGE": 60}, theta=-1.0, step_hours=500, seed=2),
        ]
    )
    restated_pdf = hourly_pdf[:9].assign(label=hourly_pdf["label"][:9] + 1)
    return armax.hourly_series(
        as_observations(spark, pd.concat([hourly_pdf, restated_pdf]))
    )


@pytest.fixture(scope="module")
def fit(series):
    return armax.fit_armax(series)


def test_series_have_one_row_per_hour_and_no_calendar_features(series):
    assert "hour" not in series.features
    assert series.rows.count() == 662
    assert series.train.toPandas()["timestamp"].max() < datetime(2016, 7, 1)


def test_pooled_fit_matches_serial_fit(spark, series, fit):
    train_pdf = to_sorted_pandas(series.train)
    assert fit.theta == pytest.approx(
        brute_force.grid_search_theta(train_pdf, series.features), abs=1e-6
    )
    sse, intercept, coefficients = brute_force.fit_armax_at_theta(
        train_pdf, series.features, fit.theta
    )

    estimates = armax.estimate_table(spark, fit).toPandas().set_index("term")
    assert list(estimates.index) == [*series.features, "const", "ma1"]
    assert list(estimates["estimate"]) == pytest.approx(
        [*coefficients, intercept, fit.theta], abs=1e-8
    )
    estimate, std_error = estimates.loc["price"]
    assert abs(estimate + 2) < 3 * std_error < 0.5

    summary = armax.summary_table(spark, fit).first()
    assert (summary.n, summary.sigma2) == pytest.approx(
        (len(train_pdf), sse / len(train_pdf))
    )
    assert summary.aic == pytest.approx(
        2 * (len(series.features) + 3) - 2 * summary.log_likelihood
    )


def test_estimates_theta_per_market(series):
    train_pdf = to_sorted_pandas(series.train)
    fits = {
        iso: stats
        for iso, *stats in collect_sorted_rows(armax.fit_armax_by_market(series))
    }
    assert list(fits) == ["A", "B", "EDGE", "JUST ENOUGH"]
    for iso, stats in fits.items():
        market_pdf = train_pdf[train_pdf["iso"] == iso]
        theta = brute_force.grid_search_theta(market_pdf, series.features)
        variances = [
            brute_force.fit_armax_at_theta(market_pdf, series.features, candidate)[0]
            / len(market_pdf)
            for candidate in (theta, 0)
        ]
        assert stats == pytest.approx([len(market_pdf), theta, *variances], abs=1e-6)
    assert fits["A"][1] == pytest.approx(0.7, abs=0.1)


def test_recovers_true_theta_from_long_series(spark):
    true_thetas = {"A": 0.7, "B": -0.3}
    hourly_pdf = pd.concat(
        make_synthetic_hours({iso: 4000}, theta, 7)
        for iso, theta in true_thetas.items()
    )
    fits_df = armax.fit_armax_by_market(
        armax.hourly_series(as_observations(spark, hourly_pdf))
    )
    assert dict(collect_sorted_rows(fits_df, "iso", "theta")) == pytest.approx(
        true_thetas, abs=0.05
    )


@pytest.mark.parametrize("cut", [date(2016, 7, 1), date(2014, 1, 1)])
def test_forecast_recursion_continues_across_blocks(series, fit, cut):
    slow_decay_fit = armax.ArmaxFit(fit.features, fit.n, 0.98, fit.solution)
    hourly_pdf = to_sorted_pandas(series.rows)
    x, y = brute_force.to_arrays(hourly_pdf, series.features)
    residuals = y - fit.solution.intercept - x @ fit.solution.coefficients
    hourly_pdf["forecast"] = y - brute_force.serial_filter(
        residuals, hourly_pdf["iso"].to_numpy(), 0.98
    )
    expected = hourly_pdf[hourly_pdf["timestamp"].dt.date >= cut]

    forecasts = to_sorted_pandas(
        armax.one_step_forecasts(armax.hourly_series(series, cut), slow_decay_fit)
    )
    assert list(forecasts["timestamp"]) == list(expected["timestamp"])
    assert list(forecasts["actual"]) == pytest.approx(list(expected["label"]))
    assert list(forecasts["forecast"]) == pytest.approx(list(expected["forecast"]))


@pytest.mark.parametrize(
    ("error", "best"),
    [
        (lambda theta: 1 + (theta - 0.123456) ** 2, 0.123456),
        (lambda theta: 2 + theta, -0.99),
        (lambda theta: 2 - theta, 0.99),
        (lambda theta: 1 + (theta + 0.6) ** 2 * ((theta - 0.5) ** 2 + 1e-6), -0.6),
        (lambda theta: 0.0, 0.0),
    ],
    ids=["inside", "lower limit", "upper limit", "two close minima", "perfect fit"],
)
def test_two_pass_grid_search_finds_global_minimum(error, best):
    candidates = theta_search.fine_grid(
        {theta: error(theta) for theta in theta_search.coarse_grid()}
    )
    actual = theta_search.best_theta(
        candidates, {theta: error(theta) for theta in candidates}
    )
    assert actual == pytest.approx((error(best), best), abs=1e-8)


def test_empty_training_set_returns_no_model(spark, series):
    holdout_only_series = armax.hourly_series(series, cut=date(2000, 1, 1))
    assert armax.fit_armax(holdout_only_series) is None
    assert armax.fit_armax_by_market(holdout_only_series).isEmpty()
    assert armax.one_step_forecasts(holdout_only_series, None).isEmpty()
    assert armax.estimate_table(spark, None).isEmpty()
    assert armax.summary_table(spark, None).isEmpty()
