"""Tests for model entry points on the sample tables against reference fits on SQL-derived data."""

import numpy as np
import pytest

from gridpanel.models import queries
from gridpanel.plain_sql import find_definitions, standalone_sql
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["tiny_source", "sample_source"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def panel_built_once(spark, source):
    observations = queries._observations(spark, source)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "_observations", lambda *_: observations)
        yield


@pytest.fixture(scope="module")
def rows(source):
    """One row per observation, with a column per feature."""
    long_pdf = run_sql(
        source, standalone_sql("observation_cells", find_definitions())
    ).to_pandas()
    index_columns = ["observation", "iso", "timestamp", "draw", "split", "label"]
    return long_pdf.pivot(
        index=index_columns, columns="feature", values="value"
    ).reset_index()


@pytest.fixture(scope="module")
def features(rows):
    return list(rows.columns[6:])


@pytest.fixture(scope="module")
def train(rows, features):
    return brute_force.to_arrays(rows[rows["split"] == "train"], features)


@pytest.fixture(scope="module")
def hours(rows, features):
    hourly_means = rows.groupby(["iso", "timestamp"], as_index=False)[
        [*features, "label"]
    ].mean()
    return hourly_means.drop(columns=["hour", "month"])


def get_values_by_term(df, column, terms):
    return df.toPandas().set_index("term").loc[terms, column].to_numpy()


def test_linear_regression_and_saved_model_scoring_match_reference(
    spark, source, rows, features, train
):
    intercept, coefficients = brute_force.linear_fit(*train)
    estimates = get_values_by_term(
        queries.linear_regression(spark, source),
        "coefficient",
        [*features, "intercept"],
    )
    assert estimates == pytest.approx([*coefficients, intercept], abs=1e-8)

    predictions = queries.saved_model_scoring(spark, source).toPandas()
    expected = intercept + rows[features].to_numpy() @ coefficients
    assert np.sort(predictions["prediction"]) == pytest.approx(np.sort(expected))


def test_ols_summaries_match_reference_without_intercept(
    spark, source, features, train
):
    x, y = train
    x_pinv = np.linalg.pinv(x, rcond=1e-11)
    rank = np.linalg.matrix_rank(x, rtol=1e-11)
    residuals = y - x @ (x_pinv @ y)
    std_errors = np.sqrt(
        residuals @ residuals / (len(y) - rank) * np.sum(x_pinv**2, axis=1)
    )
    summary_df = queries.ols_summary(spark, source)
    assert get_values_by_term(summary_df, "estimate", features) == pytest.approx(
        x_pinv @ y, abs=1e-8
    )
    assert get_values_by_term(summary_df, "std_error", features) == pytest.approx(
        std_errors, abs=1e-8
    )
    assert queries.ols_diagnostics(spark, source).first()[:2] == (len(y), rank)
    skew = np.mean((residuals - residuals.mean()) ** 3) / residuals.std() ** 3
    assert queries.ols_residual_tests(spark, source).first().skew == pytest.approx(skew)


def test_ridge_coefficients_match_reference(spark, source, features, train):
    (z, norms), y = brute_force.normalize_features(train[0]), train[1]
    [(alpha,)] = collect_sorted_rows(
        queries.ridge_alpha_scores(spark, source).where("chosen"), "alpha"
    )
    estimates = get_values_by_term(
        queries.ridge_cv(spark, source), "coefficient", features
    )
    assert estimates == pytest.approx(brute_force.ridge_fit(z, y, alpha)[1] / norms)


def test_lasso_satisfies_kkt_conditions(spark, source, features, train):
    (x, y), z = train, brute_force.normalize_features(train[0])[0]
    [(alpha,)] = collect_sorted_rows(
        queries.lasso_alpha_scores(spark, source).where("chosen"), "alpha"
    )
    *estimates, intercept = get_values_by_term(
        queries.lasso_cv(spark, source), "coefficient", [*features, "intercept"]
    )
    subgradient = z.T @ (y - intercept - x @ estimates) / len(y) / alpha
    signs = np.sign(estimates)
    assert np.all(np.abs(subgradient) <= 1 + 1e-6)
    assert subgradient[signs != 0] == pytest.approx(signs[signs != 0])


def test_per_market_and_backtest_rmse_match_reference(spark, source, rows, features):
    market_scores = collect_sorted_rows(
        queries.market_linear_fits(spark, source), "iso", "test_rmse"
    )
    monthly_scores = collect_sorted_rows(
        queries.monthly_backtest(spark, source), "month", "rmse"
    )
    assert market_scores and monthly_scores
    is_train = rows["split"] == "train"
    month = rows["timestamp"].dt.to_period("M").dt.start_time.dt.date
    cases = [
        ((rows["iso"] == iso) & is_train, (rows["iso"] == iso) & ~is_train, rmse)
        for iso, rmse in market_scores
    ]
    cases += [(month < start, month == start, rmse) for start, rmse in monthly_scores]
    for train_mask, test_mask, rmse in cases:
        fit = brute_force.linear_fit(*brute_force.to_arrays(rows[train_mask], features))
        assert rmse == pytest.approx(
            brute_force.rmse(fit, *brute_force.to_arrays(rows[test_mask], features))
        )


def test_armax_models_match_reference(spark, source, hours):
    features = list(hours.columns[2:-1])
    train = hours[hours["timestamp"] < "2016-07-01"]
    *estimates, theta = get_values_by_term(
        queries.armax_fit(spark, source), "estimate", ["const", *features, "ma1"]
    )
    assert theta == pytest.approx(
        brute_force.grid_search_theta(train, features), abs=1e-6
    )
    _, intercept, coefficients = brute_force.fit_armax_at_theta(train, features, theta)
    assert estimates == pytest.approx([intercept, *coefficients], abs=1e-7)
    assert queries.armax_forecast(spark, source).count() == len(hours) - len(train)

    market_thetas = collect_sorted_rows(
        queries.market_armax_fits(spark, source), "iso", "theta"
    )
    assert market_thetas
    for iso, theta in market_thetas:
        assert theta == pytest.approx(
            brute_force.grid_search_theta(train[train["iso"] == iso], features),
            abs=1e-6,
        )


def test_forest_outperforms_training_mean_baseline(
    spark, source, rows, features, train
):
    predictions = queries.forest_predictions(spark, source).toPandas()
    assert len(predictions) == (rows["split"] == "test").sum()
    assert predictions["prediction"].between(train[1].min(), train[1].max()).all()
    errors = predictions["actual"] - predictions["prediction"]
    assert np.mean(errors**2) < np.mean((predictions["actual"] - train[1].mean()) ** 2)
