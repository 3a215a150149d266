"""Entry points that transform the raw tables in ``source`` into feeds.

Stored results are written under ``output``, which defaults to a new folder in the shared workspace.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridpanel.feeds import gas, mix, offers, pivot, prices
from gridpanel.feeds.catalog import publish_feed, report_skipped
from gridpanel.feeds.reasons import count_skipped, is_valid
from gridpanel.market import FUELS, HOUR_KEY
from gridpanel.sources.raw import read_raw, read_raw_tables
from gridpanel.sources.text import latest_deliveries
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import materialize, output_folder


def load_feed(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Store and return hourly forecast and actual load per market and region."""
    return publish_feed(
        spark, "load", source, output_folder(spark, "load_feed", output)
    )


def wind_feed(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Store and return hourly wind generation per market."""
    return publish_feed(
        spark, "wind", source, output_folder(spark, "wind_feed", output)
    )


def hub_price_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return hourly real-time prices for each listed hub."""
    return publish_feed(
        spark, "lmp", source, output_folder(spark, "hub_price_feed", output)
    )


def generation_mix_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return hourly MW per fuel and in total."""
    return publish_feed(
        spark, "mix", source, output_folder(spark, "generation_mix_feed", output)
    )


def offer_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return the mean offer price and offered capacity per unit type and hour."""
    return publish_feed(
        spark, "offers", source, output_folder(spark, "offer_feed", output)
    )


def gas_price_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return one gas quote per market and trading day."""
    return publish_feed(
        spark, "gas", source, output_folder(spark, "gas_price_feed", output)
    )


def daily_mix_scan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    layouts: Sequence[mix.MixLayout] = mix.MIX_LAYOUTS,
) -> DataFrame:
    """Parse daily fuel-mix reports of all layouts into one schema, and store skipped-row counts."""
    reports_df = latest_deliveries(read_raw(spark, source, "report_files"), "mix")
    validated_df = materialize(mix.validate_daily_mix(reports_df, layouts))
    output_dir = output_folder(spark, "daily_mix_scan", output)
    report_skipped(count_skipped(validated_df, "file_name"), output_dir, "daily_mix")
    return validated_df.where(is_valid()).select(*HOUR_KEY, *FUELS)


def archive_fuel_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the yearly fuel archives to one row per market and hour, with a column per fuel."""
    return mix.sum_archive(read_raw(spark, source, "fuel_archive"))


def mean_hub_price(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean hub price and count of non-null prices per market and hour."""
    raw_tables = read_raw_tables(spark, source, "node_prices", "price_hubs")
    return prices.average_hub_prices(prices.hourly_hub_prices(**raw_tables))


def weighted_offer_price(spark: SparkSession, source: str) -> DataFrame:
    """Return every offer, valid or not, with its total MW and capacity-weighted price."""
    priced_df = offers.check_offers(
        offers.with_offer_price(read_raw(spark, source, "da_offers"))
    )
    return priced_df.select(
        "iso", "unit_id", "unit_type", "timestamp", "total_mw", "wavg_price"
    )


def decode_technology(spark: SparkSession, source: str) -> DataFrame:
    """Return the offer feed with technology names in place of unit-type codes."""
    return offers.with_technology_name(
        offers.hourly_offers(read_raw(spark, source, "da_offers"))
    )


def offer_pivot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the offer feed as a wide hourly table, and return control totals for its columns."""
    wide_df = pivot.pivot_offers(
        offers.hourly_offers(read_raw(spark, source, "da_offers"))
    )
    stored_df = save_table(
        wide_df, output_folder(spark, "offer_pivot", output), "offer_pivot"
    )
    return pivot.column_totals(stored_df)


def gas_hourly_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return hourly gas prices, forward-filled across weekends and holidays."""
    return gas.forward_fill_gas_prices(
        gas.daily_gas(read_raw(spark, source, "gas_quotes"))
    )
