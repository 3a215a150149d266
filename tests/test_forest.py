"""Tests for random forest accuracy on held-out data and reproducibility."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gridpanel.models.branches import Branch, grow_branch
from gridpanel.models.bundles import bundle_branches
from gridpanel.models.evaluation import predict, score_models
from gridpanel.models.features import Observations
from gridpanel.models.forest import fit_forest, top_features
from gridpanel.models.linear import fit_linear
from gridpanel.models.queries import forest_feature_importance
from tests.brute_force import as_observations, make_synthetic_hours
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def observations(spark):
    """Observations whose label peaks at mid-range prices, which a linear model cannot fit."""
    hourly_pdf = make_synthetic_hours({"A": 400, "B": 200})
    hourly_pdf["label"] = (
        30 * hourly_pdf["price"].between(2.5, 3.5) + 0.1 * hourly_pdf["label"]
    )
    return as_observations(spark, hourly_pdf)


@pytest.fixture(scope="module")
def forest(observations):
    return fit_forest(observations)


def test_forest_outperforms_linear_model_on_nonlinear_data(observations, forest):
    models = {"forest": forest, "linear": fit_linear(observations), "unfitted": None}
    scores = score_models(observations, models).toPandas().set_index(["model", "split"])
    assert (
        scores.loc[("forest", "test"), "r2"]
        > 0.9
        > 0.1
        > scores.loc[("linear", "test"), "r2"]
    )
    assert scores.loc["unfitted", "rmse"].isna().all()

    predictions = predict(observations.test, forest).toPandas()
    mse = np.mean((predictions["actual"] - predictions["prediction"]) ** 2)
    expected = [
        len(predictions),
        np.sqrt(mse),
        1 - mse / predictions["actual"].var(ddof=0),
    ]
    assert list(scores.loc[("forest", "test")]) == pytest.approx(expected)
    sse = (scores["n"] * scores["rmse"] ** 2)["linear"]
    assert sse["train"] + sse["test"] == pytest.approx(sse["all"])


def test_most_predictive_feature_ranks_first(spark, forest):
    ranked = collect_sorted_rows(top_features(spark, forest))
    importances = [importance for _, _, importance in ranked]
    assert ranked[0][:2] == (1, "price")
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert ranked[-2:] == [(7, "constant", 0), (8, "zero", 0)]
    assert top_features(spark, forest, count=3).count() == 3


def test_forest_is_independent_of_partitioning_and_test_labels(observations, forest):
    label = when(col("split") == "train", col("label")).otherwise(-1e6)
    perturbed = Observations(
        observations.rows.repartition(7).withColumn("label", label),
        observations.features,
    )
    assert_same_rows(
        predict(observations.test, fit_forest(perturbed)),
        predict(observations.test, forest),
    )


def test_branches_with_shared_rows_are_bundled_within_size_limits():
    row_ids = np.arange(100)
    leaves = np.stack([row_ids >= 50, row_ids < 50, row_ids >= 60], axis=1).astype(int)
    assert bundle_branches(leaves, [2, 2, 3], 60, 3) == [[0, 1], [1, 0], [0, 1, 2]]
    assert bundle_branches(leaves, [2, 2, 2], 59, 3) == [[0, 1], [1, 0], [2, 1]]
    assert bundle_branches(leaves, [2, 2, 2], 60, 2) == [[0, 1], [1, 0], [2, 3]]


def test_bundling_does_not_change_predictions(observations, monkeypatch):
    monkeypatch.setattr("gridpanel.models.forest._BUNDLE_ROWS", 0)
    unbundled = fit_forest(observations, trees=3)
    monkeypatch.setattr(
        "gridpanel.models.forest.bundle_branches",
        lambda _, counts, *__: [[0] * n for n in counts],
    )
    bundled = fit_forest(observations, trees=3)
    assert (
        unbundled.branches.select("bundle").distinct().count()
        == unbundled.branches.count()
    )
    assert_same_rows(
        *(predict(observations.test, model) for model in (unbundled, bundled))
    )


def test_fit_forest_returns_none_without_training_data(spark, observations):
    assert fit_forest(Observations(observations.test, observations.features)) is None
    assert top_features(spark, None).isEmpty()


def test_split_features_are_invariant_to_sample_weight_scale():
    values, labels = np.split(np.random.default_rng(0).random((200, 5)), [4], axis=1)
    unscaled, scaled = (
        grow_branch(
            values, labels[:, 0], np.full(200, weight), np.inf, np.random.default_rng(1)
        )
        for weight in (1, 2**20)
    )
    assert unscaled.feature.tolist() == scaled.feature.tolist()


def test_branch_selects_best_splits_and_fits_exactly_at_unlimited_depth():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(200, 4)).round(1)
    weights = rng.integers(1, 4, 200)
    labels = values[:, 1] ** 2 + values[:, 2] + rng.normal(size=200)

    def greedy_sse(mask: np.ndarray, depth: int) -> float:
        mean = np.average(labels[mask], weights=weights[mask])
        splits = [
            column <= threshold
            for column in values.T
            for threshold in np.unique(column[mask])[:-1]
        ]
        if not depth or not splits:
            return weights[mask] @ (labels[mask] - mean) ** 2
        left = min(
            splits,
            key=lambda split: greedy_sse(mask & split, 0)
            + greedy_sse(mask & ~split, 0),
        )
        return greedy_sse(mask & left, depth - 1) + greedy_sse(mask & ~left, depth - 1)

    shallow, full_depth = (
        grow_branch(values, labels, weights, depth, rng) for depth in (3, np.inf)
    )
    assert weights @ (labels - shallow.predict(values)) ** 2 == pytest.approx(
        greedy_sse(weights > 0, 3)
    )
    assert full_depth.predict(values) == pytest.approx(labels)
    assert full_depth.gain.sum() == pytest.approx(greedy_sse(weights > 0, 0))


def test_grow_branch_does_not_copy_sorted_rows():
    rng = np.random.default_rng(0)
    values = rng.random((5000, 100), np.float32)
    labels = rng.random(5000)
    tracemalloc.start()
    try:
        grow_branch(values, labels, np.ones(5000, np.int64), 5, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * values.nbytes


@pytest.mark.parametrize("depth", [0, 3, np.inf])
def test_branch_serialization_is_compact_and_preserves_predictions(depth):
    rng = np.random.default_rng(0)
    (x_train, x_test), labels = rng.normal(size=(2, 500, 4)), rng.normal(size=500)
    branch = grow_branch(x_train, labels, rng.integers(1, 4, 500), depth, rng)
    assert (
        Branch.unpack(branch.pack()).predict(x_test).tolist()
        == branch.predict(x_test).tolist()
    )
    assert len(branch.pack()) < 20 + 12 * len(branch.feature)


def test_full_depth_forest_outperforms_depth_ten_on_high_frequency_signal(spark):
    hourly_pdf = make_synthetic_hours({"A": 6000})
    hourly_pdf["label"] = np.sin(400 * hourly_pdf["price"])
    sine_data = as_observations(spark, hourly_pdf, features=["price"])
    forests = {
        "whole": fit_forest(sine_data),
        "cut": fit_forest(sine_data, max_depth=10),
    }
    test_rmse = dict(
        collect_sorted_rows(
            score_models(sine_data, forests).where("split = 'test'"), "model", "rmse"
        )
    )
    assert test_rmse["whole"] < 0.15 < 0.3 < test_rmse["cut"]


def test_feature_importance_report_ranks_top_fifteen_features(spark, tiny_source):
    ranks, features, importances = zip(
        *collect_sorted_rows(forest_feature_importance(spark, tiny_source))
    )
    assert ranks == tuple(range(1, 16))
    assert len(set(features)) == 15
    assert list(importances) == sorted(importances, reverse=True)
    assert 0.8 < sum(importances) <= 1
