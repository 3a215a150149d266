"""Joins and filters for aligning DataFrames in time."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from gridpanel.functions.clock import market_time, month_number
from gridpanel.operators.columns import require_distinct


def inner_join_all(dfs: Sequence[DataFrame], join_keys: Sequence[str]) -> DataFrame:
    """Inner join all DataFrames. Unmatched keys are dropped and duplicate keys fan out.

    Forces a sort-merge join. Spark estimates an exploded table's size from its much smaller source,
    and would otherwise broadcast inputs that grow with the data.
    """
    require_distinct(name for df in dfs for name in df.columns if name not in join_keys)
    return reduce(lambda acc, df: acc.join(df.hint("merge"), list(join_keys)), dfs)


def clip(df: DataFrame, spans_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Keep the rows between their key's ``span_start`` and ``span_end``, inclusive.

    Spans are exploded to one row per month so that the join partitions a skewed key by month.
    """
    start = col("span_start")
    end = col("span_end")
    months = explode(sequence(month_number(start), month_number(end)))
    return (
        df.withColumn("_month", month_number("timestamp"))
        .join(spans_df.withColumn("_month", months), [*join_keys, "_month"])
        .where(col("timestamp").between(start, end))
        .select(*df.columns)
    )


def filter_time_range(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep the rows between ``start`` and ``end``. Both bounds are inclusive and optional.

    If ``end`` is a date rather than a datetime, the whole day is included.
    """
    timestamp = col("timestamp")
    if start is not None:
        df = df.where(timestamp >= market_time(start))
    if isinstance(end, datetime):
        df = df.where(timestamp <= market_time(end))
    elif end is not None:
        df = df.where(timestamp < market_time(end + timedelta(days=1)))
    return df
