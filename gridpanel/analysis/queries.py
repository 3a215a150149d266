"""Entry points for panel and market reports, computed from the raw tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis import bidding, demand, prices, profile, sketches, trends
from gridpanel.feeds.gas import daily_gas
from gridpanel.feeds.load import hourly_load
from gridpanel.feeds.mix import hourly_mix
from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.panel.build import panel_from_raw
from gridpanel.sources.raw import read_raw, read_raw_tables
from gridpanel.storage.workspace import materialize


def _wind_prices(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        panel_from_raw(spark, source).select(*HOUR_KEY, WIND_OFFER_PRICE)
    )


def panel_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first five panel rows for each market."""
    return profile.first_rows(panel_from_raw(spark, source))


def panel_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric panel column."""
    return profile.describe_panel(materialize(panel_from_raw(spark, source)))


def panel_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of numeric panel columns to identify redundant features."""
    return profile.correlate_panel(panel_from_raw(spark, source))


def offer_price_series(spark: SparkSession, source: str) -> DataFrame:
    """Return each technology's offer price series in long format for charting."""
    return profile.price_series(panel_from_raw(spark, source))


def duration_curve(spark: SparkSession, source: str) -> DataFrame:
    """Rank each market's hourly wind offer prices in descending order."""
    return profile.wind_price_duration(_wind_prices(spark, source))


def seasonal_decompose(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each market's wind offer price into trend, 720-row seasonality and residual."""
    return profile.decompose_wind_price(_wind_prices(spark, source))


def trend_fits(spark: SparkSession, source: str) -> DataFrame:
    """Regress the wind offer price on each fuel and price feature, excluding price spikes."""
    return trends.line_summaries(
        trends.fit_linear_trends(
            trends.select_non_spike_hours(panel_from_raw(spark, source))
        )
    )


def trend_band(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each linear trend and its 95% confidence band at 100 feature values."""
    non_spike_hours = trends.select_non_spike_hours(panel_from_raw(spark, source))
    return trends.confidence_bands(trends.fit_linear_trends(non_spike_hours))


def wind_share_prices(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate hub prices and wind offer prices by wind share of load."""
    return prices.prices_by_wind_share(panel_from_raw(spark, source))


def node_price_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each node's hourly price with its centred daily and 30-day moving averages."""
    return prices.smooth_node_prices(read_raw(spark, source, "node_prices"))


def peak_offpeak_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly peak and off-peak prices and negative and spike hour counts per node."""
    return prices.monthly_peak_prices(read_raw(spark, source, "node_prices"))


def price_spike_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find the price spike episodes at each node."""
    return prices.find_spike_episodes(read_raw(spark, source, "node_prices"))


def node_hub_basis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly basis between each node's price and its market's mean hub price."""
    return prices.monthly_basis(
        **read_raw_tables(spark, source, "node_prices", "price_hubs")
    )


def duration_curve_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each market's price duration curve across all nodes at 101 points."""
    return sketches.price_duration_sketch(read_raw(spark, source, "node_prices"))


def load_forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute load forecast errors by region and month, for peak and off-peak hours."""
    return demand.forecast_accuracy(
        hourly_load(read_raw(spark, source, "load_history"))
    )


def load_seasonal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's detrended daily load profile."""
    return demand.daily_load_shape(hourly_load(read_raw(spark, source, "load_history")))


def monthly_fuel_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each fuel's monthly energy and share of the market's generation."""
    raw_tables = read_raw_tables(spark, source, "report_files", "fuel_archive")
    return demand.fuel_shares(hourly_mix(**raw_tables))


def unit_gas_fits(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the sensitivity of each unit's offer price to the effective gas price."""
    gas = daily_gas(read_raw(spark, source, "gas_quotes"))
    return bidding.fit_gas_sensitivity(read_raw(spark, source, "da_offers"), gas)


def owner_duration_curve(spark: SparkSession, source: str) -> DataFrame:
    """Rank each owner's offers by descending price."""
    return bidding.owner_price_duration(read_raw(spark, source, "da_offers"))


def owner_capacity_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each owner's monthly offered capacity and market share."""
    return bidding.capacity_shares(read_raw(spark, source, "da_offers"))


def offer_supply_curve(spark: SparkSession, source: str) -> DataFrame:
    """Build each market's hourly supply curve: cumulative total and wind MW at each price."""
    return bidding.supply_curves(read_raw(spark, source, "da_offers"))


def top_priced_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 units by mean offer price for each unit type and year."""
    return bidding.top_units_by_offer_price(read_raw(spark, source, "da_offers"))


def offer_describe_approx(spark: SparkSession, source: str) -> DataFrame:
    """Profile the raw offers by unit type, with approximate quartiles."""
    return sketches.describe_offers(read_raw(spark, source, "da_offers"))
