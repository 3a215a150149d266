"""Spark session utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Spark settings tuned for these jobs. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single panel query plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Offers compress about 40x, so a few megabytes of Parquet are enough input for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Scale the partition count to the row count. Runs a count, so pass a materialized table."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, ceil(df.count() / rows_per_task))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver rows, such as coefficients. Reading it runs no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
