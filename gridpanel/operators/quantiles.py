"""Summary statistics with exact quartiles, without shuffling a whole column to a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from gridpanel.operators.ordering import assign_run_positions, range_partition_runs
from gridpanel.operators.reshape import unpivot_by_index
from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import double_fields

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Maximum rank error of an approximate quantile, as a fraction of the row count.
SKETCH_ERROR = 1e-3


class _Summary(NamedTuple):
    n: int = 0
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None
    brackets: Sequence[float] = ()


def describe(
    df: DataFrame, columns: Sequence[str], relative_error: float = SKETCH_ERROR
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and interpolated quartiles.

    The first pass computes the moments and brackets each quartile with approximate quantiles. The
    second keeps the values inside the brackets and only counts the rest, so about 1% of the values
    are shuffled and ranked. ``relative_error`` sets that fraction without affecting the result.
    The input is scanned several times, so pass a materialized DataFrame.
    """
    long_df = unpivot_by_index(df, columns)
    summaries = _summarize(long_df, len(columns), relative_error)
    moments_df = create_local_dataframe(
        df.sparkSession,
        [
            (index, columns[index], *summary[:-1])
            for index, summary in enumerate(summaries)
        ],
        f"column int, column_name string, n bigint, {double_fields(['mean', 'std', 'min', 'max'])}",
    )

    coarsened_df = long_df.withColumn(
        "value", _coarsen_value(summaries, relative_error)
    )
    ranked_df = assign_run_positions(
        range_partition_runs(coarsened_df, ["column"], ["value"]), ["column"], ["value"]
    )
    # The moments have only one row per column, so they are safe to broadcast.
    quartiles_df = (
        ranked_df.join(broadcast(moments_df), "column")
        .groupBy("column")
        .agg(*(_interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()))
    )
    return moments_df.join(quartiles_df, "column", "left").select(
        "column_name", "n", "mean", "std", "min", *QUARTILES, "max"
    )


def _summarize(
    long_df: DataFrame, num_columns: int, relative_error: float
) -> list[_Summary]:
    """Compute the first-pass summary for each column index."""
    probabilities = [
        q + sign * 2 * relative_error for q in QUARTILES.values() for sign in (-1, 1)
    ]
    summaries_df = long_df.groupBy("column").agg(
        count("value"),
        avg("value"),
        stddev_samp("value"),
        F.min("value"),
        F.max("value"),
        percentile_approx("value", probabilities, round(2 / relative_error)),
    )
    summary_by_index = {
        index: _Summary(*stats) for index, *stats in summaries_df.collect()
    }
    return [summary_by_index.get(index, _Summary()) for index in range(num_columns)]


def _coarsen_value(summaries: Sequence[_Summary], relative_error: float) -> Column:
    """Round a ``value`` outside the brackets down to the nearest upper bound, or -inf if none.

    This preserves its order relative to every bracketed value, which is sufficient for ranking. If
    a column has too few values to guarantee that a bracket contains both interpolation points, all
    of its values are left unchanged.
    """
    unbounded = [-math.inf, math.inf] * len(QUARTILES)
    brackets = [
        summary.brackets if summary.n * relative_error >= 2 else unbounded
        for summary in summaries
    ]

    def get_column_bound(bounds: Sequence[float]) -> Column:
        literals = ", ".join(f"double('{bound!r}')" for bound in bounds)
        return expr(f"array({literals})")[col("column")]

    value = col("value")
    bounds = [get_column_bound(bounds) for bounds in zip(*brackets)]
    capped = [
        when(value >= lower, least(value, upper))
        for lower, upper in zip(bounds[::2], bounds[1::2])
    ]
    return coalesce(*reversed(capped), lit(-math.inf))


def _interpolate_quantile(q: float) -> Column:
    """Aggregate ranked runs to the linearly interpolated value at position ``q * (n - 1)``."""
    target = q * (col("n") - 1)

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("position") <= position, col("value")))

    lower = get_value_at(floor(target))
    upper = get_value_at(ceil(target))
    return lower + (upper - lower) * F.max(target - floor(target))
