"""Streaming aggregation of the mean hub price and its spread over the wind offer price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from gridpanel.feeds.offers import get_valid_offers
from gridpanel.feeds.prices import hourly_hub_prices
from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE, WIND_UNIT_TYPE
from gridpanel.operators.columns import union_by_name
from gridpanel.storage.versioned import VersionedTable, market_month_table, stacked
from gridpanel.streaming.runner import start_stream

# Both tables store sums and counts per market and hour, so batches can be merged in any order.
_HUB_SCHEMA = "iso string, timestamp timestamp_ntz, lmp_sum double, prices bigint"
_SPREAD_SCHEMA = f"{_HUB_SCHEMA}, offer_sum double, priced_offers bigint"


def _hub_table(spark: SparkSession, output: str) -> VersionedTable:
    return market_month_table(spark, f"{output}/hub_price", _HUB_SCHEMA)


def _spread_table(spark: SparkSession, output: str) -> VersionedTable:
    return market_month_table(spark, f"{output}/wind_spread", _SPREAD_SCHEMA)


def _to_partial_aggregates(
    df: DataFrame, value_column: str, sum_column: str, count_column: str
) -> DataFrame:
    """Map each row to a partial sum and non-null count for its market and hour."""
    non_null_count = isnotnull(value_column).cast("bigint")
    return df.select(
        *HOUR_KEY,
        col(value_column).alias(sum_column),
        non_null_count.alias(count_column),
    )


def _hub_partial_aggregates(node_prices: DataFrame, price_hubs: DataFrame) -> DataFrame:
    return _to_partial_aggregates(
        hourly_hub_prices(node_prices, price_hubs), "lmp", "lmp_sum", "prices"
    )


def _merge_partial_aggregates(terms: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in terms.columns if name not in HOUR_KEY
    ]
    return terms.groupBy(*HOUR_KEY).agg(*sum_exprs)


def follow_hub_price(
    node_prices: DataFrame,
    price_hubs: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate hub prices by hour from a stream of price reports. ``price_hubs`` is static."""

    def merge_batch(output: str, batch: str, terms: DataFrame) -> None:
        _hub_table(terms.sparkSession, output).merge(
            batch, _merge_partial_aggregates(terms), stacked(_merge_partial_aggregates)
        )

    return start_stream(
        _hub_partial_aggregates(node_prices, price_hubs),
        "hub_price",
        output,
        merge_batch,
        interval,
    )


def stored_hub_price(spark: SparkSession, output: str) -> DataFrame:
    """Return the current mean ``lmp`` and the price count ``prices`` per market and hour."""
    lmp = try_divide("lmp_sum", "prices").alias("lmp")
    return _hub_table(spark, output).read().select(*HOUR_KEY, "prices", lmp)


def follow_wind_spread(
    da_offers: DataFrame,
    node_prices: DataFrame,
    price_hubs: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the offer and price streams by market and hour, regardless of arrival order.

    The streams are unioned and summed into one row per hour, which avoids buffering either side.
    """

    def merge_batch(output: str, batch: str, terms: DataFrame) -> None:
        _spread_table(terms.sparkSession, output).merge(
            batch, _merge_partial_aggregates(terms), stacked(_merge_partial_aggregates)
        )

    wind_offers = get_valid_offers(da_offers.where(col("unit_type") == WIND_UNIT_TYPE))
    offer_aggregates = _to_partial_aggregates(
        wind_offers, "wavg_price", "offer_sum", "priced_offers"
    )
    partial_aggregates = union_by_name(
        [_hub_partial_aggregates(node_prices, price_hubs), offer_aggregates]
    )
    return start_stream(
        partial_aggregates, "wind_spread", output, merge_batch, interval
    )


def stored_wind_spread(spark: SparkSession, output: str) -> DataFrame:
    """Return the hub price minus the wind offer price for hours with data from both streams."""
    matched_df = (
        _spread_table(spark, output)
        .read()
        .where("prices > 0 AND priced_offers IS NOT NULL")
    )
    offer_price = zeroifnull(try_divide("offer_sum", "priced_offers"))
    lmp = try_divide("lmp_sum", "prices")
    return matched_df.select(
        *HOUR_KEY,
        offer_price.alias(WIND_OFFER_PRICE),
        lmp.alias("lmp"),
        (lmp - offer_price).alias("spread"),
    )
