"""Brute-force NumPy reference implementations of the models, and small synthetic datasets."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from gridpanel.models.features import Observations
from gridpanel.models.splits import row_hash, split_by_hash
from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import double_fields
from gridpanel.storage.workspace import materialize

FEATURES = ("actual", "forecast", "miss", "price", "idle", "constant", "zero", "hour")


def make_synthetic_hours(
    hours_per_market: dict[str, int],
    theta: float = 0.0,
    step_hours: int = 1,
    seed: int = 0,
):
    """Generate hourly data up to 2016-08-01 with label ``4 + 0.01 * actual - 2 * price`` plus noise.

    ``miss`` is collinear with two other features, ``idle`` has no effect on the label, and two
    features are constant.
    """
    rng, market_dfs = np.random.default_rng(seed), []
    for iso, n in hours_per_market.items():
        timestamps = [
            datetime(2016, 8, 1) - timedelta(hours=step_hours * (n - i))
            for i in range(n)
        ]
        actual = rng.normal(9000, 800, n).round(1)
        noise = rng.normal(0, 1, n + 1)
        market_df = pd.DataFrame(
            {"iso": iso, "timestamp": timestamps, "actual": actual}
        )
        market_df["forecast"] = (actual + rng.normal(0, 90, n)).round()
        market_df["miss"] = market_df["forecast"] - actual
        market_df["price"], market_df["idle"] = rng.uniform(2, 4, n), rng.normal(
            0, 1, n
        )
        market_df["constant"], market_df["zero"] = 1234.1, 0.0
        market_df["hour"] = market_df["timestamp"].dt.hour.astype(float)
        market_df["label"] = (
            4 + 0.01 * actual - 2 * market_df["price"] + noise[1:] + theta * noise[:-1]
        )
        market_dfs.append(market_df)
    return pd.concat(market_dfs, ignore_index=True)


def as_observations(
    spark: SparkSession, hourly_df: pd.DataFrame, features=FEATURES, num_partitions=3
):
    """Build materialized observations with the standard row hash and hash-based split."""
    columns = [*features, "label"]
    records = hourly_df[["iso", "timestamp", *columns]].itertuples(index=False)
    df = create_local_dataframe(
        spark, records, f"iso string, timestamp timestamp_ntz, {double_fields(columns)}"
    )
    df = df.withColumn("draw", row_hash()).withColumn(
        "split", split_by_hash(col("draw"))
    )
    return Observations(materialize(df.repartition(num_partitions)), tuple(features))


def to_arrays(df: pd.DataFrame, features) -> tuple[np.ndarray, np.ndarray]:
    return df[list(features)].to_numpy(float), df["label"].to_numpy(float)


def linear_fit(
    x: np.ndarray, y: np.ndarray, intercept_column=None
) -> tuple[float, np.ndarray]:
    """Return the OLS intercept and minimum-norm coefficients. ``intercept_column`` defaults to ones."""
    intercept_column = np.ones(len(y)) if intercept_column is None else intercept_column
    x_offset = intercept_column @ x / (intercept_column @ intercept_column)
    y_offset = intercept_column @ y / (intercept_column @ intercept_column)
    pseudoinverse = np.linalg.pinv(
        x - np.outer(intercept_column, x_offset), rcond=1e-11
    )
    coefficients = pseudoinverse @ (y - intercept_column * y_offset)
    return y_offset - x_offset @ coefficients, coefficients


def rmse(fit: tuple[float, np.ndarray], x: np.ndarray, y: np.ndarray) -> float:
    return float(np.sqrt(np.mean((y - fit[0] - x @ fit[1]) ** 2)))


def normalize_features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return centered, unit-norm features and their norms before scaling (infinite if constant)."""
    centered = x - x.mean(axis=0)
    norms = np.where(np.ptp(x, axis=0) > 1e-9, np.linalg.norm(centered, axis=0), np.inf)
    return centered / norms, norms


def ridge_fit(z: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    u, singular_values, vt = np.linalg.svd(z - z.mean(axis=0), full_matrices=False)
    regularized_inverse = np.where(
        singular_values > 1e-9, singular_values / (singular_values**2 + alpha), 0
    )
    weights = vt.T @ (regularized_inverse * (u.T @ (y - y.mean())))
    return y.mean() - z.mean(axis=0) @ weights, weights


def ridge_leave_one_out(z: np.ndarray, y: np.ndarray, alpha: float) -> float:
    """Compute the leave-one-out mean squared error by refitting once per held-out row."""
    fits = [
        ridge_fit(np.delete(z, i, 0), np.delete(y, i), alpha) for i in range(len(y))
    ]
    return float(np.mean([rmse(fit, z[i], y[i]) ** 2 for i, fit in enumerate(fits)]))


def lasso_fit(
    x: np.ndarray, y: np.ndarray, alpha: float
) -> tuple[float, np.ndarray, float]:
    """Return the lasso intercept, coefficients and objective by enumerating all sign patterns."""
    z, norms = normalize_features(x)
    nonconstant_indices = np.flatnonzero(np.isfinite(norms))
    y_centered = y - y.mean()
    best = (y_centered @ y_centered / (2 * len(y)), np.zeros(x.shape[1]))
    for pattern in np.ndindex(*[3] * len(nonconstant_indices)):
        signs = np.array(pattern) - 1
        active = nonconstant_indices[signs != 0]
        signs = signs[signs != 0]
        gram = z[:, active].T @ z[:, active]
        if len(active) and np.linalg.eigvalsh(gram)[0] > 1e-12:
            weights = np.zeros(x.shape[1])
            weights[active] = np.linalg.solve(
                gram, z[:, active].T @ y_centered - len(y) * alpha * signs
            )
            objective = (
                np.mean((y_centered - z @ weights) ** 2) / 2
                + alpha * np.abs(weights).sum()
            )
            best = min(best, (objective, weights), key=lambda candidate: candidate[0])
    coefficients = best[1] / norms
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients, best[0]


def serial_filter(values: np.ndarray, markets: np.ndarray, theta: float) -> np.ndarray:
    """Apply ``f[t] = values[t] - theta * f[t - 1]`` per market to rows sorted by market and time."""
    filtered = values.astype(float)
    for t in range(1, len(values)):
        if markets[t] == markets[t - 1]:
            filtered[t] -= theta * filtered[t - 1]
    return filtered


def fit_armax_at_theta(
    hourly_df: pd.DataFrame, features, theta: float
) -> tuple[float, float, np.ndarray]:
    """Return the minimum sum of squared errors, intercept and coefficients for a fixed theta."""
    x, y = to_arrays(hourly_df, features)
    filtered = serial_filter(
        np.column_stack([np.ones(len(y)), x, y]), hourly_df["iso"].to_numpy(), theta
    )
    intercept, coefficients = linear_fit(
        filtered[:, 1:-1], filtered[:, -1], filtered[:, 0]
    )
    return (
        float(np.sum((filtered @ [intercept, *coefficients, -1]) ** 2)),
        intercept,
        coefficients,
    )


def grid_search_theta(hourly_df: pd.DataFrame, features) -> float:
    """Find the theta that minimizes the squared error using a coarse-to-fine grid search."""
    grid = np.linspace(-0.99, 0.99, 67)
    for _ in range(16):
        best_index = int(
            np.argmin(
                [fit_armax_at_theta(hourly_df, features, theta)[0] for theta in grid]
            )
        )
        theta, grid = grid[best_index], np.linspace(
            grid[max(best_index - 1, 0)], grid[min(best_index + 1, len(grid) - 1)], 6
        )
    return float(theta)
