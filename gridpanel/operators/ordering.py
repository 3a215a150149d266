"""Ranking operators that stay parallel under key or value skew.

A window over a whole key would sort that key in a single task. Instead, duplicate rows are first
collapsed into a *run* (one row with a count). Each key is then range-partitioned into *slices* that
are numbered in parallel and offset by the row counts of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from gridpanel.storage.workspace import materialize

# Maximum number of copies exploded from a single row. Longer runs are split across tasks.
RUN_CHUNK = 100_000


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so even a skewed key shuffles at most
    ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per key with the highest ``order_by`` values, treating nulls as lowest."""
    return top_k(df, keys, [desc_nulls_last(name) for name in order_by], 1).drop("rank")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def copies_before(window: WindowSpec) -> Column:
    """Return the running sum of ``copies`` over an ordered window, excluding the current row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("copies").over(cumulative_window) - col("copies")


def range_partition_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Collapse duplicates into runs, range-partition them and add the partition ID as ``slice``.

    Spark balances range partitions by sampling: small keys share a slice and a large key spans
    many. The result is materialized because the sampling is non-deterministic.
    """
    partitioned_df = count_duplicates(df).repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("slice", spark_partition_id()))


def assign_run_positions(
    runs_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` to range-partitioned runs: the sum of preceding ``copies`` within the key.

    Keys must not be null.
    """
    sizes_df = runs_df.groupBy(*keys, "slice").agg(F.sum("copies").alias("copies"))
    slice_offset = copies_before(Window.partitionBy(*keys).orderBy("slice"))
    offsets_df = sizes_df.select(*keys, "slice", slice_offset.alias("position"))
    run_offset = copies_before(Window.partitionBy(*keys, "slice").orderBy(*order_by))
    joined_df = runs_df.join(offsets_df, [*keys, "slice"])
    return joined_df.withColumn("position", col("position") + run_offset).drop("slice")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk: int = RUN_CHUNK,
) -> DataFrame:
    """Add a consecutive, 0-based ``position`` to the rows of each key.

    Rows are shuffled by value, so materialize the input first if it contains floating-point sums.
    """
    copies, first = col("copies"), col("first")
    chunk_starts = explode(sequence(lit(0), copies - 1, lit(chunk)))
    chunks_df = (
        count_duplicates(df)
        .withColumn("first", chunk_starts)
        .repartitionByRange(*keys, *order_by, "first")
    )
    exploded_df = chunks_df.sortWithinPartitions(*keys, *order_by).select(
        *df.columns, explode(sequence(first + 1, least(first + chunk, copies)))
    )
    id_columns = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    numbered_df = materialize(exploded_df.select(*df.columns).withColumns(id_columns))

    sizes_df = numbered_df.groupBy(*keys, "slice").agg(
        count("*").alias("copies"), F.min("position").alias("first")
    )
    offset = copies_before(Window.partitionBy(*keys).orderBy("slice")) - first
    offsets_df = sizes_df.select(*keys, "slice", offset.alias("shift"))
    # Materialize the offsets so that Spark knows their size and only reshuffles the rows if the
    # offsets are too large to broadcast.
    joined_df = numbered_df.join(materialize(offsets_df), [*keys, "slice"])
    return joined_df.select(
        *df.columns, (col("position") + col("shift")).alias("position")
    )


def duration_curve(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank each key's values in descending order, nulls last, with a 0-based ``position``."""
    numbered_df = number_rows(
        df.select(*keys, value_col), keys, [desc_nulls_last(value_col)]
    )
    return numbered_df.select(*keys, "position", value_col)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort the rows deterministically, regardless of the input partitioning.

    This makes random draws seeded per partition reproducible, including on task retries.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *non_key_columns
    )
