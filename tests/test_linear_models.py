"""Tests for OLS, its diagnostics, ridge and lasso against reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.models import distributions, evaluation, factors, linear, ols
from gridpanel.models.lasso import fit_lasso, solve_lasso
from gridpanel.models.penalties import ALPHAS, penalized_coefficients, score_table
from gridpanel.models.ridge import fit_ridge
from tests import brute_force
from tests.brute_force import FEATURES, to_arrays, as_observations, make_synthetic_hours
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def observations(spark):
    hourly_pdf = make_synthetic_hours({"A": 120, "B": 60, "SHORT": 9}, step_hours=29)
    return as_observations(spark, pd.concat([hourly_pdf, hourly_pdf[:5]]))


@pytest.fixture(scope="module")
def train(observations):
    return observations.train.toPandas()


@pytest.fixture(scope="module")
def no_observations(spark):
    return as_observations(spark, make_synthetic_hours({"A": 1})[:0])


def test_least_squares_returns_minimum_norm_solution_for_collinear_features(
    observations, train
):
    model = linear.fit_linear(observations)
    intercept, coefficients = brute_force.linear_fit(*to_arrays(train, FEATURES))
    assert model.intercept == pytest.approx(intercept)
    assert list(model.coefficients.values()) == pytest.approx(coefficients, abs=1e-9)
    assert model.coefficients["constant"] == model.coefficients["zero"] == 0
    assert model.coefficients["price"] == pytest.approx(-2, abs=0.4)


def test_collinear_coefficients_are_accurate_with_poorly_scaled_features():
    rng = np.random.default_rng(0)
    actual = rng.integers(1e5, 1e6, 500)
    forecast_error = rng.integers(-999, 999, 500)
    small_feature = rng.random(500)
    x = np.column_stack(
        [actual, actual + forecast_error, forecast_error, small_feature * 1e-4]
    )
    min_norm_solution = np.array([1e-6, 3e-6, 2e-6, 1e4])
    augmented_matrix = np.column_stack([np.ones(500), x, x @ min_norm_solution])
    fit = linear.least_squares(
        factors.Factor(500, factors.qr_r_factor(augmented_matrix))
    )
    np.testing.assert_allclose(fit.coefficients, min_norm_solution, rtol=1e-10)


def test_tree_merge_of_qr_factors_matches_direct_merge(observations, monkeypatch):
    direct = linear.train_factor(observations)
    monkeypatch.setattr(factors, "MERGE_BRANCHES", 2)
    tree_merged = linear.train_factor(observations)
    assert tree_merged.n == direct.n
    np.testing.assert_allclose(
        tree_merged.r.T @ tree_merged.r, direct.r.T @ direct.r, rtol=1e-9, atol=1e-6
    )


def test_saved_model_round_trips_and_rejects_missing_features(
    spark, observations, tmp_path
):
    model = linear.fit_linear(observations)
    linear.save_model(spark, model, str(tmp_path))
    reloaded = linear.load_model(spark, str(tmp_path))
    assert reloaded == model

    predictions = evaluation.predict(observations.train, reloaded).toPandas()
    assert predictions["prediction"].mean() == pytest.approx(
        predictions["actual"].mean()
    )
    with pytest.raises(ValueError, match="price"):
        reloaded.predict(observations.rows.drop("price"))


def test_term_tests_and_goodness_of_fit(observations, train):
    x, y = to_arrays(train, FEATURES)
    x_pinv = np.linalg.pinv(x, rcond=1e-11)
    n = len(y)
    rank = len(FEATURES) - 2
    sse = np.sum((y - x @ x_pinv @ y) ** 2)
    std_errors = np.sqrt(sse / (n - rank) * np.diag(x_pinv @ x_pinv.T))

    terms = ols.term_tests(observations).toPandas().set_index("term")
    assert list(terms["estimate"]) == pytest.approx(x_pinv @ y)
    assert list(terms["std_error"]) == pytest.approx(std_errors)
    assert terms.loc["actual", "p_value"] == 0
    assert terms.loc["idle", "p_value"] > 0.01
    assert terms.loc["price", "ci_low"] < -2 < terms.loc["price", "ci_high"]
    assert terms.loc["zero", ["t_value", "p_value"]].isna().all()

    log_likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    singular_values = np.linalg.svd(x, compute_uv=False)
    assert ols.goodness_of_fit(observations).first().asDict() == pytest.approx(
        {
            "n": n,
            "rank": rank,
            "r2": 1 - sse / (y @ y),
            "adj_r2": 1 - sse / (y @ y) * n / (n - rank),
            "f_value": (y @ y - sse) / rank / (sse / (n - rank)),
            "log_likelihood": log_likelihood,
            "aic": 2 * rank - 2 * log_likelihood,
            "bic": rank * math.log(n) - 2 * log_likelihood,
            "condition_number": singular_values[0] / singular_values[rank - 1],
        }
    )


def test_residual_diagnostics_lag_across_months_but_not_markets(observations, train):
    x, y = to_arrays(train, FEATURES)
    residuals = train.assign(residual=y - x @ np.linalg.pinv(x, rcond=1e-11) @ y)
    residual_diffs = (
        residuals.sort_values(["timestamp", "residual"])
        .groupby("iso")["residual"]
        .diff()
    )
    centered = residuals["residual"] - residuals["residual"].mean()
    skew = np.mean(centered**3) / np.mean(centered**2) ** 1.5
    kurtosis = np.mean(centered**4) / np.mean(centered**2) ** 2

    diagnostics = ols.residual_tests(observations).first()
    assert diagnostics.durbin_watson == pytest.approx(
        (residual_diffs**2).sum() / (residuals["residual"] ** 2).sum()
    )
    assert (diagnostics.n, diagnostics.skew, diagnostics.kurtosis) == pytest.approx(
        (len(y), skew, kurtosis)
    )
    assert diagnostics.jarque_bera == pytest.approx(
        len(y) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    )
    assert diagnostics.omnibus_p == pytest.approx(math.exp(-diagnostics.omnibus / 2))


def test_inference_statistics_are_null_without_residual_degrees_of_freedom(spark):
    small_sample = as_observations(spark, make_synthetic_hours({"A": 4}))
    assert {row[2:] for row in collect_sorted_rows(ols.term_tests(small_sample))} == {
        (None,) * 5
    }
    fit = ols.goodness_of_fit(small_sample).first()
    assert (fit.rank, fit.r2, fit.adj_r2, fit.f_value, fit.aic) == (
        fit.n,
        1,
        None,
        None,
        None,
    )
    assert ols.residual_tests(small_sample).first()[1:] == (None,) * 7


@pytest.mark.parametrize(
    ("freedom", "critical"),
    [
        (1, 12.7062047362),
        (2, 4.3026527297),
        (10, 2.2281388520),
        (100, 1.9839715185),
        (1e12, 1.9599639845),
    ],
)
def test_student_t_critical_values_match_published_tables(freedom, critical):
    assert distributions.student_t_critical_value(0.05, freedom) == pytest.approx(
        critical, rel=1e-9
    )


@pytest.mark.parametrize("t", [0, 1e-9, 0.01, 1, -3, 7, 500])
def test_student_t_p_values_match_closed_forms(t):
    assert distributions.student_t_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-9
    )
    assert distributions.student_t_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-9
    )
    assert distributions.student_t_p_value(t, 1e15) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-9
    )


@pytest.mark.parametrize("n", [20, 400])
def test_omnibus_of_normal_samples_is_chi_squared_with_two_degrees_of_freedom(n):
    samples = np.random.default_rng(0).normal(size=(8000, n))
    z_scores = (samples - samples.mean(1, keepdims=True)) / samples.std(
        1, keepdims=True
    )
    sample_moments = zip(np.mean(z_scores**3, axis=1), np.mean(z_scores**4, axis=1))
    statistics = np.array(
        [distributions.omnibus(n, *moments) for moments in sample_moments]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.1)
    assert np.mean(statistics > 5.991) == pytest.approx(0.05, abs=0.012)


def test_omnibus_matches_published_example():
    assert distributions.omnibus(62, 1.0235, 4.5774) == pytest.approx(14.75, abs=0.01)
    assert distributions.omnibus(7, 1.0, 4.0) is None


def test_ridge_leave_one_out_scores_match_refits_with_high_leverage_row(spark):
    hourly_pdf = make_synthetic_hours({"A": 40}).assign(idle=0.0)
    outlier_timestamp = as_observations(spark, hourly_pdf).train.first().timestamp
    hourly_pdf.loc[hourly_pdf["timestamp"] == outlier_timestamp, "idle"] = 5.0
    observations = as_observations(spark, hourly_pdf)
    x, y = to_arrays(observations.train.toPandas(), FEATURES)
    z, norms = brute_force.normalize_features(x)

    fit = fit_ridge(observations)
    scores = np.array(
        [brute_force.ridge_leave_one_out(z, y, alpha) for alpha in ALPHAS]
    )
    assert fit.scores == pytest.approx(scores, rel=1e-8)
    assert fit.alpha == max(np.array(ALPHAS)[scores <= scores.min() * (1 + 1e-9)])
    weights = brute_force.ridge_fit(z, y, fit.alpha)[1]
    assert list(fit.model.coefficients.values()) == pytest.approx(weights / norms)
    assert collect_sorted_rows(
        score_table(spark, fit, "loo_mse").where("chosen"), "alpha"
    ) == [(fit.alpha,)]


def test_lasso_matches_exhaustive_sign_search(observations, train):
    fit = fit_lasso(observations)
    fold_ids = train["draw"] % 3
    for alpha in (1e-15, 1e-6, 1e-3, 1e-2, 1e-1, 1e3):
        fold_mses = []
        for fold in range(3):
            fold_fit = brute_force.lasso_fit(
                *to_arrays(train[fold_ids != fold], FEATURES), alpha
            )
            fold_mses.append(
                brute_force.rmse(
                    fold_fit, *to_arrays(train[fold_ids == fold], FEATURES)
                )
                ** 2
            )
        assert fit.scores[ALPHAS.index(alpha)] == pytest.approx(
            np.mean(fold_mses), rel=1e-8
        )

    assert fit.objective == pytest.approx(
        brute_force.lasso_fit(*to_arrays(train, FEATURES), fit.alpha)[2]
    )
    assert fit.scores[ALPHAS.index(fit.alpha)] == pytest.approx(min(fit.scores))
    assert fit.model.coefficients["constant"] == 0


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.integers(2, 30), st.integers(2, 12), st.integers(0, 10**6))
def test_lasso_solver_converges_with_duplicate_and_collinear_features(
    n_rows, n_features, seed
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, n_features))
    near_duplicate = x[:, 1] + 1e-5 * rng.normal(size=n_rows)
    design = brute_force.normalize_features(
        np.column_stack([x, x[:, 0], x[:, 0] - x[:, 1], near_duplicate])
    )[0]
    target = rng.normal(size=n_rows)
    weights = np.zeros(design.shape[1])
    for penalty in 10.0 ** np.arange(1, -15, -1):
        weights = solve_lasso(design, target, penalty, weights, 1e-11)
        neg_gradient = design.T @ (target - design @ weights)
        assert np.all(np.abs(neg_gradient) <= penalty + 1e-8)
        assert neg_gradient[weights != 0] == pytest.approx(
            penalty * np.sign(weights[weights != 0]), abs=1e-8
        )


def test_per_market_and_pooled_model_metrics_match_reference(observations, train):
    test = observations.test.toPandas()
    pooled_fit = brute_force.linear_fit(*to_arrays(train, FEATURES))
    comparison = collect_sorted_rows(evaluation.compare_market_models(observations))
    assert [row[0] for row in comparison] == ["A", "B"]
    for iso, *metrics in comparison:
        market_train, market_test = (
            to_arrays(pdf[pdf["iso"] == iso], FEATURES) for pdf in (train, test)
        )
        market_fit = brute_force.linear_fit(*market_train)
        expected_rmses = [
            brute_force.rmse(market_fit, *market_train),
            brute_force.rmse(market_fit, *market_test),
            brute_force.rmse(pooled_fit, *market_test),
        ]
        assert metrics == pytest.approx(
            [len(market_train[1]), len(market_test[1]), *expected_rmses]
        )


def test_backtest_trains_only_on_earlier_months(observations):
    pdf = observations.rows.toPandas()
    months = pdf["timestamp"].dt.to_period("M").dt.start_time.dt.date
    result = collect_sorted_rows(evaluation.backtest_by_month(observations))
    assert [row[0] for row in result] == sorted(
        month for month in set(months) if (months < month).sum() > 2 * len(FEATURES)
    )
    for month, *metrics in result:
        train_arrays, (x, y) = to_arrays(pdf[months < month], FEATURES), to_arrays(
            pdf[months == month], FEATURES
        )
        rmse = brute_force.rmse(brute_force.linear_fit(*train_arrays), x, y)
        assert metrics == pytest.approx(
            [len(train_arrays[1]), len(y), rmse, 1 - rmse**2 / y.var()]
        )


def test_empty_input_produces_empty_tables(spark, no_observations):
    tables = [
        linear.coefficient_table(spark, linear.fit_linear(no_observations)),
        ols.term_tests(no_observations),
        ols.goodness_of_fit(no_observations),
        ols.residual_tests(no_observations),
        penalized_coefficients(spark, fit_ridge(no_observations)),
        score_table(spark, fit_lasso(no_observations), "cv_mse"),
        evaluation.predict(no_observations.rows, None),
        evaluation.compare_market_models(no_observations),
        evaluation.backtest_by_month(no_observations),
    ]
    assert all(table.isEmpty() for table in tables)
