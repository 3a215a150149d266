"""Operators for grouped time series, where the key columns identify each series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gridpanel.functions.clock import (
    from_hour_number,
    hour_number,
    is_whole_hour,
    month_number,
)
from gridpanel.operators.ordering import number_rows
from gridpanel.storage.workspace import materialize

# Number of series positions per window partition when computing moving averages.
SERIES_BLOCK = 8192


def centered_averages(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods: Mapping[str, int],
    block_size: int = SERIES_BLOCK,
) -> DataFrame:
    """Add a centred moving average of ``value_col`` for each ``column name: period`` entry.

    Each row must have a non-null value and an integer ``position`` that is unique in its series. An
    even period spans one extra position, with half weight at both ends. The average is null if any
    position in its window is missing.

    Each series is partitioned into overlapping blocks by replicating the rows near a boundary.
    Averages use the difference of two running sums, so their cost does not depend on the period.
    """
    overlap = max(periods.values()) // 2
    position = col("position")
    block_ids = sequence(
        floor((position - overlap) / block_size),
        floor((position + overlap) / block_size),
    )
    window = Window.partitionBy(*keys, "_block").orderBy("position")
    running_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_average(period: int) -> Column:
        half_period = period // 2
        end_weight = 1.0 if period % 2 else 0.5
        upper_sum = lead(
            col("_sum") - (1 - end_weight) * col(value_col), half_period
        ).over(window)
        lower_sum = lag(col("_sum") - end_weight * col(value_col), half_period).over(
            window
        )
        span = lead(position, half_period).over(window) - lag(
            position, half_period
        ).over(window)
        return when(span == 2 * half_period, (upper_sum - lower_sum) / period)

    return (
        df.withColumn("_block", explode(block_ids))
        .withColumn("_sum", running_sum)
        .withColumns(
            {name: compute_average(period) for name, period in periods.items()}
        )
        .where(col("_block") == floor(position / block_size))
        .drop("_block", "_sum")
    )


def seasonal_profile(
    df: DataFrame, keys: Sequence[str], value_col: str, period: int
) -> DataFrame:
    """Compute each series' mean deviation from ``trend`` per ``phase``, centred to sum to zero.

    The phase is the position modulo the period, and ``n`` is the row count for each mean. A series
    is dropped if any of its phases has no trend value.
    """
    phase_means_df = (
        df.where(isnotnull("trend"))
        .groupBy(*keys, pmod("position", lit(period)).cast("int").alias("phase"))
        .agg(count("*").alias("n"), avg(col(value_col) - col("trend")).alias("mean"))
    )
    series_window = Window.partitionBy(*keys)
    seasonal = col("mean") - avg("mean").over(series_window)
    return (
        phase_means_df.withColumns(
            {"seasonal": seasonal, "phases": count("*").over(series_window)}
        )
        .where(col("phases") == period)
        .select(*keys, "phase", "n", "seasonal")
    )


def decompose(
    df: DataFrame, keys: Sequence[str], value_col: str, period: int
) -> DataFrame:
    """Decompose each series additively, so that ``observed = trend + seasonal + resid``.

    The period is measured in rows rather than hours, so gaps shift the phase. Nulls are dropped.
    """
    observed_df = df.select(
        *keys, "timestamp", col(value_col).alias("observed")
    ).dropna()
    numbered_df = number_rows(observed_df, keys, ["timestamp", "observed"])
    trend_df = materialize(
        centered_averages(numbered_df, keys, "observed", {"trend": period})
    )
    profile_df = seasonal_profile(trend_df, keys, "observed", period)
    resid = col("observed") - col("trend") - col("seasonal")
    return (
        trend_df.withColumn("phase", pmod("position", lit(period)).cast("int"))
        .join(profile_df, [*keys, "phase"], "left")
        .select(*keys, "position", "timestamp", "observed", "trend", "seasonal")
        .withColumn("resid", resid)
    )


def consecutive_runs(
    hourly_df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Group consecutive hours into maximal runs (gaps and islands) and apply ``aggregations``.

    Hours must be unique within a series, which also bounds the size of each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("timestamp")
    run_id = hour_number("timestamp") - row_number().over(window)
    return (
        hourly_df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            count("*").alias("hours"),
            *aggregations,
        )
        .drop("_run")
    )


def missing_runs(df: DataFrame, spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each series' maximal runs of missing whole hours from ``span_start`` to ``span_end``.

    Rows must lie within their spans. To avoid building a full hourly grid, each row emits a marker
    for its own hour and the next. Markers cancel out between consecutive hours, so only the
    remaining boundaries are sorted. Sentinel hours just outside each span close any leading or
    trailing gap.
    """
    hour_before = hour_number(col("span_start") - expr("INTERVAL 1 MICROSECOND"))
    sentinels_df = spans_df.where(col("span_start") <= col("span_end")).select(
        *keys, explode(array(hour_before, hour_number("span_end") + 1)).alias("hour")
    )
    observed_df = df.where(is_whole_hour(col("timestamp"))).select(
        *keys, hour_number("timestamp").alias("hour")
    )
    boundaries_df = (
        observed_df.unionByName(sentinels_df)
        .withColumn("step", explode(lit([0, 1])))
        .groupBy(*keys, (col("hour") + col("step")).alias("hour"))
        .agg(F.min("step").alias("step"), F.max("step").alias("other_step"))
        .where(col("step") == col("other_step"))
        .withColumn(
            "resumes", lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
        )
    )
    return boundaries_df.where((col("step") == 1) & isnotnull("resumes")).select(
        *keys,
        from_hour_number(col("hour")).alias("gap_start"),
        from_hour_number(col("resumes") - 1).alias("gap_end"),
        (col("resumes") - col("hour")).cast("bigint").alias("hours"),
    )


def squared_steps(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each series' sum of squared first differences as ``squared_steps``.

    Timestamp ties are broken by value. Months are aggregated in parallel, and the differences
    across month boundaries are then added using each month's first and last values.
    """
    sort_key = struct("timestamp", value_col)
    month_window = Window.partitionBy(*keys, "_month").orderBy("timestamp", value_col)
    monthly_stats_df = (
        df.select(
            *keys, "timestamp", value_col, month_number("timestamp").alias("_month")
        )
        .distinct()
        .withColumn("step", col(value_col) - lag(value_col).over(month_window))
        .groupBy(*keys, "_month")
        .agg(
            F.sum(col("step") ** 2).alias("within"),
            F.min(sort_key)[value_col].alias("first"),
            F.max(sort_key)[value_col].alias("last"),
        )
    )
    boundary_diff = col("first") - lag("last").over(
        Window.partitionBy(*keys).orderBy("_month")
    )
    sum_squares = zeroifnull("within") + zeroifnull(boundary_diff**2)
    monthly_totals_df = monthly_stats_df.withColumn("steps", sum_squares)
    return monthly_totals_df.groupBy(*keys).agg(F.sum("steps").alias("squared_steps"))
