"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sqrt, try_divide, when, zeroifnull

from gridpanel.executors import map_batches
from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import double_fields

# Below this tolerance, a column's range is treated as zero (constant), and so is a correlation.
ZERO_TOLERANCE = 1e-9

_STATISTICS = ("mean", "squares", "low", "high")
_STATISTIC_COLUMNS = [f"{stat}_{side}" for side in "ab" for stat in _STATISTICS]
_MOMENTS_SCHEMA = f"a bigint, b bigint, n bigint, products double, {double_fields(_STATISTIC_COLUMNS)}"
_PAIRS_SCHEMA = "a bigint, b bigint, column_a string, column_b string"


def _pair_moments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute centred moments for each column pair with at least one complete row in the batch.

    Entry (i, j) of each matrix describes column i over the rows where column j is non-null. Columns
    with the same null mask, such as one technology's measures, are processed together.
    """
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    n, products, *stat_matrices = np.zeros(
        (2 + len(_STATISTICS), len(values), len(values))
    )
    columns_by_mask: dict[bytes, list[int]] = {}
    for column in np.flatnonzero(not_null.any(axis=1)):
        columns_by_mask.setdefault(not_null[column].tobytes(), []).append(column)
    for columns in columns_by_mask.values():
        subset = values.compress(not_null[columns[0]], axis=1)
        counts = (~np.isnan(subset)).sum(axis=1)
        means = np.nansum(subset, axis=1) / np.maximum(counts, 1)
        centered = np.nan_to_num(subset - means[:, None])
        products[:, columns] = centered @ centered[columns].T
        min_max = np.fmin.reduce(subset, axis=1), np.fmax.reduce(subset, axis=1)
        stats = (counts, means, (centered**2).sum(axis=1), *min_max)
        for matrix, stat in zip((n, *stat_matrices), stats):
            matrix[:, columns] = stat[:, None]

    a, b = np.nonzero(np.triu(n, 1))
    pair_stats = [
        matrix[indices] for indices in ((a, b), (b, a)) for matrix in stat_matrices
    ]
    columns = [a, b, n[a, b].astype(np.int64), products[a, b], *pair_stats]
    return pa.record_batch(columns, ["a", "b", "n", "products", *_STATISTIC_COLUMNS])


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``correlation`` and complete row count ``n`` for each ``column_a < column_b``.

    The correlation is null if either column is constant over those rows. Each task computes partial
    moments with matrix products. These are pooled around each pair's own means to avoid
    catastrophic cancellation.
    """
    names = sorted(columns)
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in names))
    moments_df = map_batches(
        numeric_df, lambda batches: map(_pair_moments, batches), _MOMENTS_SCHEMA
    )

    def compute_mean_shift(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def compute_norm(side: str) -> Column:
        has_variance = F.max(f"high_{side}") - F.min(f"low_{side}") >= ZERO_TOLERANCE
        sum_squares = F.sum(col(f"squares_{side}") + n * col(f"shift_{side}") ** 2)
        return when(has_variance, sqrt(sum_squares))

    sum_products = F.sum(col("products") + n * col("shift_a") * col("shift_b"))
    pooled_df = (
        moments_df.withColumns(
            {f"shift_{side}": compute_mean_shift(side) for side in "ab"}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            try_divide(sum_products, compute_norm("a") * compute_norm("b")).alias("r"),
        )
    )
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pairs_df = create_local_dataframe(df.sparkSession, pairs, _PAIRS_SCHEMA)
    r = col("r")
    correlation = (
        when(F.abs(r) < ZERO_TOLERANCE, 0.0).when(F.abs(r) > 1, signum(r)).otherwise(r)
    )
    return pairs_df.join(pooled_df, ["a", "b"], "left").select(
        "column_a",
        "column_b",
        zeroifnull(n).alias("n"),
        correlation.alias("correlation"),
    )
