"""Daily gas quotes and hourly forward-filled gas prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from gridpanel.feeds.reasons import first_failure_reason, is_valid
from gridpanel.functions.clock import add_hours, days_between
from gridpanel.functions.parsing import parse_any_date
from gridpanel.operators.columns import with_columns_once
from gridpanel.operators.ordering import deduplicate_by_max

GAS_SCHEMA = "iso string, date date, hh_price double"

# Deduplication keeps each day's highest-ranking quote, ordered by these columns.
_DEDUP_ORDER = ("received_at", "hh_price")


def check_quotes(gas_quotes: DataFrame) -> DataFrame:
    """Add ``date`` and ``reason`` to each raw sheet row. Title and header rows get a null date."""
    parsed_date = parse_any_date("quote_date")
    reason = first_failure_reason(bad_date=isnull("date"))
    return with_columns_once(gas_quotes, date=parsed_date).withColumn("reason", reason)


def get_valid_quotes(gas_quotes: DataFrame) -> DataFrame:
    """Return the valid rows, including both original quotes and their corrections."""
    valid_df = check_quotes(gas_quotes).where(is_valid())
    return valid_df.select("iso", "date", "hh_price", "received_at")


def settle_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by market and date, keeping the latest received, then the highest price."""
    return deduplicate_by_max(quotes, ["iso", "date"], _DEDUP_ORDER)


def daily_gas(gas_quotes: DataFrame) -> DataFrame:
    """Return one price per market and trading day, null if the latest quote has no price."""
    return settle_quotes(get_valid_quotes(gas_quotes)).drop("received_at")


def account_for_gas(gas_quotes: DataFrame) -> DataFrame:
    """Return the `daily_gas` rows plus one row per market counting its unparseable dates."""
    grouped = check_quotes(gas_quotes).groupBy("iso", "date", "reason")
    return grouped.agg(
        F.max(struct(*_DEDUP_ORDER))["hh_price"].alias("hh_price"),
        count("*").alias("copies"),
        lit("gas price sheet").alias("report"),
    )


def build_quote_intervals(daily_quotes: DataFrame) -> DataFrame:
    """Add ``next_date``, the exclusive end of each quote's interval, null for a market's last quote.

    The window holds one row per trading day, regardless of the market's raw row count.
    """
    market_window = Window.partitionBy("iso").orderBy("date")
    return daily_quotes.withColumn("next_date", lead("date").over(market_window))


def explode_intervals_to_days(intervals: DataFrame) -> DataFrame:
    """Explode each quote interval into one row per ``day``."""
    last_day = coalesce(date_sub("next_date", 1), "date")
    return intervals.withColumn("day", explode(days_between(col("date"), last_day)))


def explode_intervals_to_hours(intervals: DataFrame) -> DataFrame:
    """Explode each quote interval into one row per hour. The last quote covers only hour 0."""
    last_hour = when(isnull("next_date"), 0).otherwise(23)
    hourly_df = explode_intervals_to_days(intervals).withColumn(
        "hour", explode(sequence(lit(0), last_hour))
    )
    return hourly_df.select(
        "iso",
        add_hours(col("day"), col("hour")).alias("timestamp"),
        col("date").alias("quote_date"),
        "hh_price",
    )


def forward_fill_gas_prices(daily_quotes: DataFrame) -> DataFrame:
    """Forward-fill prices to every hour from a market's first quote to its last.

    The fill covers weekends and holidays. A quote with a null price is propagated as null.
    """
    return explode_intervals_to_hours(build_quote_intervals(daily_quotes))
