"""Random forest regression of the wind offer price with unlimited tree depth.

Spark ML trains the upper levels of each tree (the *top tree*), where nodes are too large for one
task, using one pass over the data per level. The rows of each top-tree leaf are then shuffled to a
single task, which trains the remaining subtree, or *branch* (as in PLANET: Panda et al., 2009).
A fully grown tree has more nodes than the data has rows, so branches are kept in a materialised
table and rows are shuffled to them for prediction. Branches of different trees that share most of
their rows are grouped into a *bundle* and processed by the same task.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from gridpanel.executors import ship_package
from gridpanel.market import HOUR_KEY
from gridpanel.models.branches import Branch, grow_branch
from gridpanel.models.bundles import bundle_branches
from gridpanel.models.features import Observations
from gridpanel.operators.columns import require_columns
from gridpanel.operators.ordering import repartition_deterministically
from gridpanel.session import create_local_dataframe
from gridpanel.storage.workspace import materialize

# Bundle IDs, indexed by tree and then by top-tree leaf.
Bundles = list[list[int]]

TREES = 20
FOREST_SEED = 1

# Top trees evaluate this many thresholds per feature. Branches evaluate every threshold.
TOP_TREE_BINS = 128

# A top-tree node is split only if both children have at least this fraction or number of rows.
_BRANCH_FRACTION = 1 / 8
_BRANCH_ROWS = 100_000
_MAX_TOP_TREE_DEPTH = 30

# Per-task memory for split statistics. Spark's 256 MB default exhausts a default-sized executor.
_STATISTICS_MB = 48

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4

# Approximate maximum number of distinct rows in a multi-branch bundle.
_BUNDLE_ROWS = 400_000

# Approximate maximum sample size for estimating row overlap between branches.
_OVERLAP_SAMPLE = 100_000

_BRANCH_SCHEMA = (
    "bundle int, tree int, leaf int, weight bigint, mean double, feature_gains array<double>, "
    "nodes binary"
)
_FINGERPRINT_COLUMNS = ["_high", "_low"]
_VOTES_SCHEMA = "_high bigint, _low bigint, total double, least double, most double"


def _single_precision(features: tuple[str, ...]) -> Column:
    """Build a float32 feature array. This precision suffices for trees and drops rounding noise."""
    return expr(f"array({', '.join(f'float({name})' for name in features)})")


def _to_matrix(table: pa.Table, name: str) -> np.ndarray:
    return (
        table[name].combine_chunks().flatten().to_numpy(False).reshape(len(table), -1)
    )


def _fingerprint(values: Column | str) -> dict[str, Column]:
    """Hash the features into a 128-bit join key to avoid shuffling them with the predictions."""
    return dict(zip(_FINGERPRINT_COLUMNS, [xxhash64(values), xxhash64(lit(1), values)]))


def _with_leaves(top_trees: RandomForestRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``leaves``, the index of the leaf that each row's ``values`` reach in each top tree."""
    routed_df = top_trees.transform(df.withColumn("vector", array_to_vector("values")))
    leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
    return routed_df.select(*df.columns, leaves)


def _choose_bundles(
    top_trees: RandomForestRegressionModel, df: DataFrame, count: int
) -> Bundles:
    """Group branches into bundles that each fit in a task, with enough bundles to use all cores."""
    modulus = math.ceil(count / _OVERLAP_SAMPLE)
    sample_df = (
        df.where(pmod(xxhash64("values"), modulus) == 0).select("values").distinct()
    )
    leaves = _with_leaves(top_trees, sample_df).select("leaves").toArrow()["leaves"]
    leaf_counts = [(tree.numNodes + 1) // 2 for tree in top_trees.trees]
    leaves = leaves.combine_chunks().flatten().to_numpy().reshape(-1, len(leaf_counts))
    target_tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    max_branches = math.ceil(sum(leaf_counts) / target_tasks)
    return bundle_branches(leaves, leaf_counts, _BUNDLE_ROWS / modulus, max_branches)


def _partition_by_bundle(df: DataFrame, bundles: Bundles) -> DataFrame:
    """Give each ``bundle`` its own partition so no task has to sort several bundles on disk."""
    return df.repartitionById(max(map(max, bundles)) + 1, "bundle")


def _explode_by_bundle(
    top_trees: RandomForestRegressionModel, bundles: Bundles, df: DataFrame
) -> DataFrame:
    """Add ``leaves`` and emit each row once per ``bundle`` containing a branch it is routed to."""
    lookup_sql = ", ".join(
        f"array({', '.join(map(str, bundle_ids))})" for bundle_ids in bundles
    )
    row_bundles = expr(
        f"transform(leaves, (leaf, tree) -> array({lookup_sql})[tree][leaf])"
    )
    routed_df = _with_leaves(top_trees, df)
    return _partition_by_bundle(
        routed_df.withColumn("bundle", explode(array_distinct(row_bundles))), bundles
    )


@dataclass(frozen=True)
class Forest:
    """A trained forest: top trees (``crowns``), bundle assignments, branches and feature names."""

    crowns: RandomForestRegressionModel
    bundles: Bundles
    branches: DataFrame
    features: tuple[str, ...]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the mean prediction across trees. Raises if a feature column is missing."""

        def predict_bundle(samples: pa.Table, branches: pa.Table) -> pa.Table:
            sums, mins, maxs = np.full((3, len(samples)), [[0], [np.inf], [-np.inf]])
            if len(samples):
                values = _to_matrix(samples, "values")
                leaves = _to_matrix(samples, "leaves")
                branch_keys = zip(
                    branches["tree"].to_pylist(), branches["leaf"].to_pylist()
                )
                for (tree, leaf), nodes in sorted(zip(branch_keys, branches["nodes"])):
                    idx = np.flatnonzero(leaves[:, tree] == leaf)
                    preds = Branch.unpack(nodes.as_py()).predict(values[idx])
                    sums[idx] += preds
                    mins[idx], maxs[idx] = np.fmin(mins[idx], preds), np.fmax(
                        maxs[idx], preds
                    )
            aggregates = {"total": sums, "least": mins, "most": maxs}
            return pa.table(
                {col: samples[col] for col in _FINGERPRINT_COLUMNS} | aggregates
            )

        require_columns(df.columns, self.features)
        values = _single_precision(self.features)
        distinct_df = df.select(values.alias("values")).distinct()
        partial_df = (
            _explode_by_bundle(self.crowns, self.bundles, distinct_df)
            .withColumns(_fingerprint("values"))
            .groupBy("bundle")
            .cogroup(
                _partition_by_bundle(self.branches, self.bundles).groupBy("bundle")
            )
            .applyInArrow(predict_bundle, _VOTES_SCHEMA)
        )
        mean = F.sum("total") / len(self.bundles)
        # Clamp the mean so rounding error cannot push it outside the range of tree predictions.
        mean = least(greatest(mean, F.min("least")), F.max("most"))
        predictions_df = partial_df.groupBy(*_FINGERPRINT_COLUMNS).agg(mean.alias(name))
        return (
            df.withColumns(_fingerprint(values))
            .join(predictions_df, _FINGERPRINT_COLUMNS)
            .drop(*_FINGERPRINT_COLUMNS)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's mean share of per-tree error reduction, uniform if no tree splits."""
        weight = F.col("weight")
        mean = F.col("mean")
        tree_window = Window.partitionBy("tree")
        tree_mean = F.sum(weight * mean).over(tree_window) / F.sum(weight).over(
            tree_window
        )
        gains_df = self.branches.select(
            "tree",
            "feature_gains",
            (weight * (mean - tree_mean) ** 2).alias("crown_gain"),
        )
        gain_sums = (
            F.sum(F.col("feature_gains")[i]) for i in range(len(self.features))
        )
        totals_df = gains_df.groupBy("tree").agg(F.sum("crown_gain"), array(*gain_sums))

        top_trees = self.crowns.trees
        scores = np.zeros(len(self.features))
        for tree, top_tree_gain, branch_gains in sorted(totals_df.collect()):
            gains = (
                top_tree_gain * top_trees[tree].featureImportances.toArray()
                + branch_gains
            )
            scores += gains / (gains.sum() or 1)
        scores = scores / scores.sum() if scores.any() else scores + 1 / len(scores)
        return dict(zip(self.features, scores.tolist(), strict=True))


def _leaf_depths(top_trees: RandomForestRegressionModel) -> list[list[int]]:
    """Return each top tree's leaf depths, which Spark exposes only as debug string indentation."""
    debug_strings = (tree.toDebugString for tree in top_trees.trees)
    return [list(map(len, re.findall("  ( *)Predict", text))) for text in debug_strings]


def _grow_branches(
    top_trees: RandomForestRegressionModel,
    bundles: Bundles,
    df: DataFrame,
    max_depth: int | None,
    seed: int,
) -> DataFrame:
    """Train each branch on a bootstrap sample of its rows.

    Rows with identical features are aggregated into one weighted row before being routed.
    """
    leaf_depths = None if max_depth is None else _leaf_depths(top_trees)

    def fit_bundle(key: tuple, samples: pa.Table) -> pa.Table:
        bundle = key[0].as_py()
        hash_order = np.argsort(samples["draw"].to_numpy(), kind="stable")
        values = _to_matrix(samples, "values")
        leaves = _to_matrix(samples, "leaves")
        labels = samples["label"].to_numpy()
        row_counts = samples["copies"].to_numpy()

        def fit_branch(tree: int, leaf: int) -> pa.Table:
            idx = hash_order[(leaves[:, tree] == leaf)[hash_order]]
            weights = np.zeros(len(idx))
            rng = np.random.default_rng([seed, tree, leaf])
            while not weights.any():
                weights = rng.poisson(row_counts[idx])
            in_bag = idx[weights > 0]
            weights = weights[weights > 0]
            depth_limit = (
                math.inf if leaf_depths is None else max_depth - leaf_depths[tree][leaf]
            )
            branch = grow_branch(
                values[in_bag], labels[in_bag], weights, depth_limit, rng
            )
            row = {
                "bundle": np.int32(bundle),
                "tree": np.int32(tree),
                "leaf": np.int32(leaf),
                "weight": weights.sum(),
                "mean": branch.mean[0],
                "feature_gains": np.bincount(
                    branch.feature.clip(0), branch.gain, values.shape[1]
                ),
                "nodes": branch.pack(),
            }
            return pa.table({name: [value] for name, value in row.items()})

        return pa.concat_tables(
            fit_branch(tree, leaf)
            for tree, bundle_ids in enumerate(bundles)
            for leaf in np.unique(leaves[:, tree]).tolist()
            if bundle_ids[leaf] == bundle
        )

    ship_package(df.sparkSession)
    deduped_df = df.groupBy("values").agg(
        avg("label").alias("label"), F.count("*").alias("copies")
    )
    routed_df = _explode_by_bundle(top_trees, bundles, deduped_df).withColumn(
        "draw", xxhash64("values")
    )
    return materialize(
        routed_df.groupBy("bundle").applyInArrow(fit_bundle, _BRANCH_SCHEMA)
    )


def fit_forest(
    observations: Observations,
    trees: int = TREES,
    max_depth: int | None = None,
    max_bins: int = TOP_TREE_BINS,
    seed: int = FOREST_SEED,
) -> Forest | None:
    """Fit a forest on bootstrap samples of the training set, using all features at every split.

    Spark samples per partition, so rows are first repartitioned deterministically by market and
    hour. The result depends on the training rows and the seed, not on their storage layout.
    """
    count = observations.train.count()
    if not count:
        return None
    train_df = observations.train.select(
        *HOUR_KEY, _single_precision(observations.features).alias("values"), "label"
    )
    num_partitions = max(_MIN_PARTITIONS, math.ceil(count / _ROWS_PER_PARTITION))
    partitioned_df = repartition_deterministically(train_df, HOUR_KEY, num_partitions)
    estimator = RandomForestRegressor(
        featuresCol="vector",
        predictionCol="",
        leafCol="leaves",
        numTrees=trees,
        maxDepth=(
            _MAX_TOP_TREE_DEPTH
            if max_depth is None
            else min(max_depth, _MAX_TOP_TREE_DEPTH)
        ),
        maxBins=max_bins,
        minInstancesPerNode=min(math.ceil(count * _BRANCH_FRACTION), _BRANCH_ROWS),
        featureSubsetStrategy="all",
        maxMemoryInMB=_STATISTICS_MB,
        seed=seed,
    )
    top_trees = estimator.fit(
        partitioned_df.withColumn("vector", array_to_vector("values"))
    )
    bundles = _choose_bundles(top_trees, train_df, count)
    branches_df = _grow_branches(top_trees, bundles, train_df, max_depth, seed)
    return Forest(top_trees, bundles, branches_df, observations.features)


def top_features(
    spark: SparkSession, forest: Forest | None, count: int = 15
) -> DataFrame:
    """Return the ``count`` most important features, ranked from 1 with ties broken by name."""
    importances = forest.importances() if forest else {}
    top_names = sorted(importances, key=lambda name: (-importances[name], name))[:count]
    rows = [
        (rank, name, importances[name]) for rank, name in enumerate(top_names, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "rank int, feature string, importance double"
    )
