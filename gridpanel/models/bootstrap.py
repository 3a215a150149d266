"""Bootstrap confidence bands for the trend lines, with no assumption about the error distribution.

Resamples are never materialized. The Poisson bootstrap draws a weight for each row in each
resample, so a task can update the sums of all resamples with one matrix multiplication.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from gridpanel.analysis.trends import (
    FLAT_RANGE,
    fit_linear_trends,
    build_prediction_grid,
)
from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.operators.ordering import repartition_deterministically
from gridpanel.sources.raw import double_fields
from gridpanel.storage.workspace import materialize

RESAMPLES = 1000

_SUMS = ("n", "x", "y", "xx", "xy")
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8
_ROWS_PER_MATMUL = 2000

# A variance below this fraction of the mean square is treated as floating-point error.
_CANCELLATION_TOLERANCE = 1e-12


def _fit_resampled_lines(
    hourly_df: DataFrame,
    centers: dict[str, tuple[float, float]],
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Fit a line to the centered data per feature and resample, unless the feature is constant."""
    features = list(centers)
    x_means, y_means = np.reshape(list(centers.values()), (-1, 2)).T

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros((n_resamples, len(features) * len(_SUMS)))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                rows = batch[start : start + _ROWS_PER_MATMUL]
                x = rows[features].to_numpy(float) - x_means
                not_null = ~np.isnan(x)
                x = np.nan_to_num(x)
                y = not_null * (rows[[WIND_OFFER_PRICE]].to_numpy() - y_means)
                terms = np.stack([not_null, x, y, x * x, x * y], axis=2).reshape(
                    len(rows), -1
                )
                sums += (
                    rng.poisson(1.0, (len(rows), n_resamples)).astype(float).T @ terms
                )
        totals = pd.DataFrame(sums.reshape(-1, len(_SUMS)), columns=_SUMS)
        yield totals.assign(
            resample=np.repeat(np.arange(n_resamples), len(features)),
            feature=pd.Series(features * n_resamples, dtype=object),
        )

    n_partitions = max(
        _MIN_PARTITIONS, math.ceil(hourly_df.count() / _ROWS_PER_PARTITION)
    )
    means = (
        repartition_deterministically(hourly_df, HOUR_KEY, n_partitions)
        .mapInPandas(
            sum_partition, f"{double_fields(_SUMS)}, resample bigint, feature string"
        )
        .groupBy("feature", "resample")
        .agg(*(try_divide(F.sum(name), F.sum("n")).alias(name) for name in _SUMS[1:]))
    )
    x, y = col("x"), col("y")
    variance = col("xx") - x * x
    slope = (col("xy") - x * y) / variance
    non_constant = means.where(
        variance > _CANCELLATION_TOLERANCE * col("xx") + FLAT_RANGE**2 / 4
    )
    return non_constant.select(
        "feature", slope.alias("slope"), (y - slope * x).alias("level")
    )


def bootstrap_bands(
    hourly_df: DataFrame, n_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return each trend line with its 95% percentile bootstrap interval at every grid point.

    ``hourly_df`` is scanned several times, so pass a materialized table. The draws are
    deterministic for the same rows and seed, regardless of the input's physical layout.
    """
    lines = materialize(fit_linear_trends(hourly_df))
    centers = {
        line.feature: (line.x_mean, line.y_mean) for line in sorted(lines.collect())
    }

    def add_band(grid: pd.DataFrame, resampled: pd.DataFrame) -> pd.DataFrame:
        if grid.empty:
            return pd.DataFrame()
        offsets = (grid["x"] - grid["x_mean"]).to_numpy()
        fits = (
            resampled[["level"]].to_numpy() + resampled[["slope"]].to_numpy() * offsets
        )
        low, high = np.percentile(fits, [2.5, 97.5], axis=0) + grid["y_mean"].to_numpy()
        return grid[["feature", "grid_index", "x", "fit"]].assign(
            band_low=low, band_high=high
        )

    resampled = _fit_resampled_lines(hourly_df, centers, n_resamples, seed).groupBy(
        "feature"
    )
    schema = f"feature string, grid_index int, {double_fields(['x', 'fit', 'band_low', 'band_high'])}"
    return (
        build_prediction_grid(lines)
        .groupBy("feature")
        .cogroup(resampled)
        .applyInPandas(add_band, schema)
    )
