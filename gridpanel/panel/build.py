"""Join the feeds into the hourly panel, and save or load the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridpanel.feeds.catalog import Feeds, build_feeds
from gridpanel.feeds.gas import forward_fill_gas_prices
from gridpanel.feeds.offers import offer_column_exprs, pack_offers
from gridpanel.feeds.prices import average_hub_prices
from gridpanel.functions.clock import (
    ALL_TIME,
    Period,
    hour_number,
    is_whole_hour,
    peak_flag,
)
from gridpanel.functions.measures import forecast_error, wind_share
from gridpanel.market import FUELS, HOUR_KEY, JOIN_KEY
from gridpanel.operators.joins import inner_join_all
from gridpanel.sources.raw import double_fields, read_raw_tables
from gridpanel.storage.monthly import MonthlyTable

# Every known technology gets four columns even if absent from the data, so the schema is fixed.
_OFFER_CELLS = offer_column_exprs()
_MEASURE_COLUMNS = (
    "forecast_load",
    "actual_load",
    "forecast_error",
    "wind_gen",
    "lmp",
    *FUELS,
    "total",
    *_OFFER_CELLS,
    "hh_price",
)
PANEL_SCHEMA = f"iso string, timestamp timestamp_ntz, {double_fields(_MEASURE_COLUMNS)}, peak int, wind_share double"
PANEL_TABLE = "panel"


def panel_inputs(feeds: Feeds) -> dict[str, DataFrame]:
    """Reshape each of the six feeds to market-hour grain.

    Prices, offers and gas have one row per hour. Load, wind and mix retain duplicate hours.
    """
    system_load_df = feeds["load"].where(col("region") == col("iso")).drop("region")
    return {
        "load": system_load_df.withColumn("forecast_error", forecast_error()),
        "wind": feeds["wind"],
        "lmp": average_hub_prices(feeds["lmp"]).drop("prices"),
        "mix": feeds["mix"],
        "offers": pack_offers(feeds["offers"]),
        "gas": forward_fill_gas_prices(feeds["gas"]).drop("quote_date"),
    }


def build_panel(feeds: Feeds) -> DataFrame:
    """Inner join the six feeds on market and hour. Duplicate hours in a feed produce extra rows.

    Partitioning by market and hour distributes even the largest market evenly. Five inputs have a
    bounded number of rows per hour and share one shuffle. Load is unbounded, so it is joined last,
    on the hour number. The new join key forces a separate shuffle on both sides, which adaptive
    query execution (AQE) needs to split a skewed hour across tasks.
    """
    inputs = panel_inputs(feeds)
    load_df = inputs.pop("load")
    hour = hour_number("timestamp")
    load_df = load_df.where(is_whole_hour(col("timestamp")))
    other_feeds_df = inner_join_all(list(inputs.values()), JOIN_KEY).withColumn(
        "hour", hour
    )
    joined_df = inner_join_all(
        [load_df.withColumn("hour", hour).drop("timestamp"), other_feeds_df],
        ["hour", "iso"],
    )
    enriched_df = joined_df.withColumns(
        {"peak": peak_flag("timestamp"), "wind_share": wind_share()}
    )
    measure_exprs = [_OFFER_CELLS.get(name, name) for name in _MEASURE_COLUMNS]
    return enriched_df.selectExpr(*HOUR_KEY, *measure_exprs, "peak", "wind_share")


def panel_from_raw(spark: SparkSession, source: str) -> DataFrame:
    """Build the panel from the raw tables as one lazy plan, so unused columns are pruned."""
    return build_panel(build_feeds(read_raw_tables(spark, source)))


def _panel_table(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, folder, PANEL_TABLE, PANEL_SCHEMA, "timestamp", JOIN_KEY)


def store_panel(panel_df: DataFrame, folder: str) -> DataFrame:
    """Write the panel partitioned by month and sorted by time, overwriting any in ``folder``."""
    return _panel_table(panel_df.sparkSession, folder).save(panel_df)


def load_panel(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the panel from ``folder``, scanning only the files that cover ``period``."""
    return _panel_table(spark, folder).read(period)
