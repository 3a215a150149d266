"""Hourly real-time prices, from daily reports with a column for every hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, hour, isnull, lit

from gridpanel.feeds.reasons import first_failure_reason, is_valid
from gridpanel.market import HOUR_KEY, JOIN_KEY
from gridpanel.operators.reshape import unpivot_hours
from gridpanel.sources.names import report_name

LMP_SCHEMA = (
    "iso string, timestamp timestamp_ntz, node string, node_type string, lmp_type string, "
    "lmp double"
)
NODE_COLUMNS = ("node", "node_type", "lmp_type")


def validate_prices(node_prices: DataFrame) -> DataFrame:
    """Add a validation ``reason`` to each raw price row. Node and price component are required."""
    reason = first_failure_reason(missing_value=isnull("node") | isnull("lmp_type"))
    return node_prices.withColumn("reason", reason)


def filter_total_lmp(node_prices: DataFrame) -> DataFrame:
    """Filter to total LMP rows, excluding the congestion and loss component rows."""
    return node_prices.where(col("lmp_type") == "LMP")


def filter_hub_prices(node_prices: DataFrame, price_hubs: DataFrame) -> DataFrame:
    """Filter to the daily total LMP rows of the listed hubs. Node names must match exactly."""
    return filter_total_lmp(node_prices).join(price_hubs, "node", "left_semi")


def unpivot_hourly_prices(
    node_prices: DataFrame, value_col: str = "price"
) -> DataFrame:
    """Unpivot each daily row into 24 hourly rows, keeping null values."""
    hourly_df = unpivot_hours(node_prices, ["iso", *NODE_COLUMNS], value_col)
    return hourly_df.select(*HOUR_KEY, *NODE_COLUMNS, value_col)


def hourly_hub_prices(node_prices: DataFrame, price_hubs: DataFrame) -> DataFrame:
    """Return hourly prices for the listed hubs, keeping duplicate and restated rows."""
    return unpivot_hourly_prices(filter_hub_prices(node_prices, price_hubs), "lmp")


def average_hub_prices(hub_prices: DataFrame) -> DataFrame:
    """Compute the unweighted mean ``lmp`` and count of non-null ``prices`` per market and hour."""
    means_df = hub_prices.groupBy(*JOIN_KEY).agg(
        count("lmp").alias("prices"), avg("lmp").alias("lmp")
    )
    return means_df.select(*HOUR_KEY, "prices", "lmp")


def account_for_prices(node_prices: DataFrame, price_hubs: DataFrame) -> DataFrame:
    """Return the `hourly_hub_prices` rows plus one row per raw row missing its node or component."""
    hubs_df = price_hubs.distinct().withColumn("is_hub", lit(True))
    daily_df = validate_prices(node_prices).where(
        ~is_valid() | (col("lmp_type") == "LMP")
    )
    daily_df = daily_df.join(hubs_df, "node", "left").where(~is_valid() | col("is_hub"))
    daily_df = daily_df.withColumn("report", report_name("lmp", col("report_date")))
    hourly_df = unpivot_hours(
        daily_df, ["iso", *NODE_COLUMNS, "report", "reason"], "lmp"
    )
    return hourly_df.where(is_valid() | (hour("timestamp") == 0))
