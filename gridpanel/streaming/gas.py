"""Update hourly gas prices from a stream of new, late and corrected quotes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from gridpanel.feeds.gas import (
    GAS_SCHEMA,
    get_valid_quotes,
    explode_intervals_to_hours,
    build_quote_intervals,
    settle_quotes,
)
from gridpanel.market import HOUR_KEY
from gridpanel.storage.versioned import VersionedTable, market_month_table, stacked
from gridpanel.streaming.runner import start_stream


def _quote_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the daily quote table, bucketed by market only, as adjacent quotes can be years apart."""
    schema = f"{GAS_SCHEMA}, received_at timestamp_ntz"
    return VersionedTable(spark, f"{output}/gas_quotes", schema, lit(0), spread="iso")


def _hour_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "iso string, timestamp timestamp_ntz, quote_date date, hh_price double"
    return market_month_table(spark, f"{output}/gas_hours", schema)


def _upsert_hours(stored: DataFrame, revised: DataFrame) -> DataFrame:
    return stored.join(revised.hint("merge"), list(HOUR_KEY), "left_anti").unionByName(
        revised
    )


def apply_quotes(output: str, batch: str, gas_quotes: DataFrame) -> bool:
    """Merge a batch into the stored daily quotes, then upsert the affected hourly prices.

    Each date in the batch affects its own interval, up to the next quote, and the previous quote's
    interval, which grows when the series is extended.
    """
    spark = gas_quotes.sparkSession
    incoming_quotes = get_valid_quotes(gas_quotes)
    quote_table = _quote_table(spark, output)
    quote_table.merge(batch, settle_quotes(incoming_quotes), stacked(settle_quotes))

    incoming_dates = incoming_quotes.groupBy("iso", "date").agg(
        lit(True).alias("arrived")
    )
    stored_quotes = quote_table.read(quote_table.partitions_of(incoming_quotes))
    intervals = build_quote_intervals(
        stored_quotes.join(incoming_dates, ["iso", "date"], "left")
    )
    is_next_in_batch = lead("arrived").over(Window.partitionBy("iso").orderBy("date"))
    affected_intervals = intervals.withColumn(
        "affected", col("arrived") | is_next_in_batch
    ).where("affected")
    return _hour_table(spark, output).merge(
        batch, explode_intervals_to_hours(affected_intervals), _upsert_hours
    )


def follow_gas_quotes(
    gas_quotes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates hourly gas prices from raw quotes, with no limit on lateness."""
    return start_stream(gas_quotes, "gas", output, apply_quotes, interval)


def stored_gas_hours(spark: SparkSession, output: str) -> DataFrame:
    """Return the effective quote for every hour between each market's first and last quotes."""
    return _hour_table(spark, output).read()
