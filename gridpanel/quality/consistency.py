"""Consistency checks: duplicate keys within a feed, and reconciliation between sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count, inline, lit

from gridpanel.feeds.catalog import Feeds
from gridpanel.functions.clock import month_start
from gridpanel.market import FUELS, HOUR_KEY
from gridpanel.operators.columns import union_with_label
from gridpanel.operators.ordering import count_duplicates
from gridpanel.session import estimate_partition_count
from gridpanel.storage.workspace import materialize

# Feeds that can have duplicate hours, mapped to (series key within a market, value columns).
GRAINS = {
    "load": ("region", ("forecast_load", "actual_load")),
    "lmp": ("node", ("lmp",)),
    "wind": (None, ("wind_gen",)),
    "mix": (None, FUELS),
}

_ROWS_PER_TASK = 500_000


def find_duplicate_hours(feeds: Feeds) -> DataFrame:
    """Return the hours that appear more than once in a feed for the same region or node.

    ``variants`` is 1 for exact duplicates and higher when values conflict. Nearly all rows are
    distinct, so they are repartitioned before aggregation, with partitions scaled to the row count.
    """
    normalized_feeds = {
        name: feeds[name].select(
            *HOUR_KEY,
            (col(series_key) if series_key else lit("")).alias("member"),
            *(
                col(column).alias(f"value_{index}")
                for index, column in enumerate(value_columns)
            ),
        )
        for name, (series_key, value_columns) in GRAINS.items()
    }
    combined_df = materialize(union_with_label(normalized_feeds, "feed"))
    keys = ("feed", "iso", "member", "timestamp")
    return (
        count_duplicates(
            combined_df.repartition(
                estimate_partition_count(combined_df, _ROWS_PER_TASK), *keys
            )
        )
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .where(col("row_count") > 1)
    )


def compare_mix_sources(daily_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Reconcile daily reports with the archive by market, month and fuel, where both have values."""

    def select_fuel_array(mix_df: DataFrame, alias: str) -> DataFrame:
        return mix_df.select(*HOUR_KEY, array(*FUELS).alias(alias))

    matched_df = (
        select_fuel_array(daily_df, "daily")
        .join(select_fuel_array(archive_df, "archive").hint("merge"), list(HOUR_KEY))
        .withColumn("fuel", lit(list(FUELS)))
        .select(
            "iso",
            month_start("timestamp").alias("month"),
            inline(arrays_zip("fuel", "daily", "archive")),
        )
        .dropna()
    )
    return matched_df.groupBy("iso", "month", "fuel").agg(
        count("*").alias("pairs"),
        F.sum("daily").alias("daily_mw"),
        F.sum("archive").alias("archive_mw"),
        F.max(F.abs(col("daily") - col("archive"))).alias("max_abs_diff"),
    )
