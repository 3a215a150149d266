"""Aggregations and joins that stay parallel under data skew."""

from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, pmod, struct, xxhash64

from gridpanel.session import get_shuffle_partitions
from gridpanel.storage.workspace import materialize

# Tens of megabytes, assuming each row holds a few numbers or digests.
BROADCAST_ROWS = 1_000_000

_EDGES_PER_TASK = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it is small enough."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with unique keys, salting the join key by ``df``'s ``spread`` column.

    Each lookup row is replicated only for the salt values that actually occur with its key.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(spread), get_shuffle_partitions(df.sparkSession))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table of fixed-width rows: broadcast if small, else use `salted_join`."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, spread, how)


def aggregate_groups(
    input_df: DataFrame, key: str, having: str = "true", **aggregations: Column
) -> DataFrame:
    """Aggregate by ``key``, filter and materialize. Map-side aggregation avoids hot keys."""
    aggregated = input_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return materialize(aggregated.where(having))


def _min_endpoint(step: int) -> Column:
    if step % 2 == 0:
        return F.min(least("a", "b"))
    hashed = (
        struct(xxhash64(endpoint, lit(step)), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    return F.min(least(*hashed))["id"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Materialize the ``component`` of each ``node`` with an edge (``a``, ``b``) to another node.

    Each step merges every node into its lowest neighbour, until no edges remain. Steps alternate
    between id order, which collapses a star at once, and hash order, which shortens any chain by a
    constant fraction (randomised contraction: Bögeholz, Brand and Todor, 2020). The partition count
    decreases with the edge count.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    mappings = []
    edges = materialize(edges.select("a", "b").where("a != b"))
    n_edges = edges.count()
    for step in count():
        n_partitions = max(parallelism, ceil(n_edges / _EDGES_PER_TASK))
        nodes = edges.union(edges.select("b", "a")).groupBy(col("a").alias("node"))
        mappings.append(
            materialize(
                nodes.agg(_min_endpoint(step).alias("component")).coalesce(n_partitions)
            )
        )
        contracted = lookup_join(edges, mappings[-1].toDF("a", "x"), "a", spread="b")
        contracted = lookup_join(
            contracted, mappings[-1].toDF("b", "y"), "b", spread="a"
        ).where("x != y")
        contracted = contracted.selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        edges = materialize(contracted.distinct().coalesce(n_partitions))
        if not (n_edges := edges.count()):
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "later")
        resolved = lookup_join(mapping, next_mapping, "component", "node", "left")
        components = materialize(
            resolved.selectExpr("node", "nvl(later, component) AS component")
        )
    return components
