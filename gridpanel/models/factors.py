"""Per-group tall-and-skinny QR (TSQR) factorisation, the distributed step of every linear model.

A group's ``[1, features, label]`` rows are reduced to a small triangular R factor with the same
Gram matrix. This is sufficient to compute any least-squares fit, with or without regularisation,
and any sum of squared errors for the group. Factors merge like partial aggregates: each task
reduces its own partition, and only the R factors are shuffled. Unlike summing Gram matrices, this
does not square the condition number, so exact collinearity can be distinguished from near
collinearity.

See Demmel, Grigori, Hoemmen and Langou, "Communication-optimal parallel and sequential QR and LU
factorizations" (2012).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import ArrayType, DoubleType, StructType

from gridpanel.session import get_shuffle_partitions

# Above this many shuffle partitions, each group is first merged in this many salted buckets.
MERGE_BRANCHES = 256


def qr_r_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of ``rows``, zero-padded to a square. Supports batches of matrices."""
    factor = np.linalg.qr(rows, mode="r")
    padded = np.zeros((*rows.shape[:-2], rows.shape[-1], rows.shape[-1]))
    padded[..., : factor.shape[-2], :] = factor
    return padded


@dataclass(frozen=True)
class Factor:
    """The upper-triangular QR factor ``r`` of ``n`` rows of ``[1, features, label]``."""

    n: int
    r: np.ndarray

    @classmethod
    def unpack(cls, n: int, flat_r: Sequence[float]) -> "Factor":
        """Deserialise a factor from the ``n`` and ``factor`` columns of a factor DataFrame."""
        width = round(len(flat_r) ** 0.5)
        return cls(int(n), np.reshape(flat_r, (width, width)))

    def __add__(self, other: "Factor") -> "Factor":
        return Factor(self.n + other.n, qr_r_factor(np.vstack([self.r, other.r])))

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        return self.r[0, 1:] / self.r[0, 0]

    @property
    def centered(self) -> np.ndarray:
        """The R factor of the mean-centred features and label."""
        return self.r[1:, 1:]

    @property
    def magnitudes(self) -> np.ndarray:
        """The L2 norm of each feature, followed by that of the label."""
        return np.linalg.norm(self.r[:, 1:], axis=0)


def _merge_by_key(
    keys: Sequence[str], parts: Iterable[tuple[tuple, Factor]]
) -> Iterator[pd.DataFrame]:
    merged: dict[tuple, Factor] = {}
    for key, factor in parts:
        merged[key] = merged[key] + factor if key in merged else factor
    if merged:
        rows = [(*key, factor.n, factor.r.ravel()) for key, factor in merged.items()]
        yield pd.DataFrame(rows, columns=[*keys, "n", "factor"])


def merge_factors(
    factors_df: DataFrame, keys: Sequence[str], premerged: bool = False
) -> DataFrame:
    """Incrementally merge partial factors (columns ``n`` and ``factor``) into one row per key.

    A map-side combine runs before the shuffle unless ``premerged`` is set.
    """
    keys, schema = list(keys), factors_df.select(*keys, "n", "factor").schema

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_factors = (
            (tuple(key), Factor.unpack(n, flat_r))
            for batch in batches
            for *key, n, flat_r in batch[schema.names].itertuples(index=False)
        )
        return _merge_by_key(keys, partial_factors)

    if not premerged:
        factors_df = factors_df.mapInPandas(merge_partition, schema)
    if get_shuffle_partitions(factors_df.sparkSession) > MERGE_BRANCHES:
        salt = spark_partition_id() % MERGE_BRANCHES
        factors_df = factors_df.repartition(*keys, salt).mapInPandas(
            merge_partition, schema
        )
    return factors_df.repartition(*keys).mapInPandas(merge_partition, schema)


def factorize(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the count ``n`` and flattened R ``factor`` of the features and ``label`` per key."""
    keys, columns = list(keys), [*features, "label"]
    schema = StructType([rows.schema[key] for key in keys]).add("n", "long")

    def factorize_group(group_pdf: pd.DataFrame) -> Factor:
        values = group_pdf[columns].to_numpy(float)
        return Factor(len(values), qr_r_factor(np.insert(values, 0, 1, axis=1)))

    def factorize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_factors = (
            (key, factorize_group(group_pdf))
            for batch in batches
            for key, group_pdf in batch.groupby(keys, sort=False)
        )
        return _merge_by_key(keys, partial_factors)

    partial_df = rows.selectExpr(*keys, *columns).mapInPandas(
        factorize_partition, schema.add("factor", ArrayType(DoubleType()))
    )
    return merge_factors(partial_df, keys, premerged=True)


def collect_factors(factors_df: DataFrame, key: str) -> dict[object, Factor]:
    """Collect factors into a dict. Use only for low-cardinality keys such as split or month."""
    return {row[key]: Factor.unpack(row.n, row.factor) for row in factors_df.collect()}
