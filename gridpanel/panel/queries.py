"""Entry points that build the hourly panel from the raw tables in ``source``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridpanel.feeds.catalog import build_feeds
from gridpanel.functions.clock import Period
from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.operators.joins import filter_time_range
from gridpanel.panel.build import load_panel, panel_from_raw, store_panel
from gridpanel.panel.coverage import input_gaps, inputs_in_overlap
from gridpanel.sources.raw import read_raw_tables
from gridpanel.storage.tables import save_csv
from gridpanel.storage.workspace import output_folder

_EXTRACT_COLUMNS = (
    "actual_load",
    "forecast_error",
    "lmp",
    WIND_OFFER_PRICE,
    "hh_price",
    "peak",
    "wind_share",
)


def hourly_panel(spark: SparkSession, source: str) -> DataFrame:
    """Return hourly load, wind, hub price, fuel mix, offers by technology and gas price by market."""
    return panel_from_raw(spark, source)


def panel_csv_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the time-sorted panel as CSV for tools that cannot read Parquet, and return it."""
    sorted_df = panel_from_raw(spark, source).orderBy(*HOUR_KEY)
    return save_csv(
        sorted_df, output_folder(spark, "panel_csv_export", output), "panel_csv"
    )


def panel_time_slice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    start: date | None = date(2015, 8, 1),
    end: date | None = date(2016, 7, 1),
) -> DataFrame:
    """Write the panel and return its main columns for dates ``start`` to ``end``, inclusive."""
    folder = output_folder(spark, "panel", output)
    store_panel(panel_from_raw(spark, source), folder)
    panel_df = load_panel(spark, folder, Period(start, end))
    return filter_time_range(panel_df, start, end).select(*HOUR_KEY, *_EXTRACT_COLUMNS)


def clip_to_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Filter each panel input to the range from its market's first load hour to last offer hour."""
    return inputs_in_overlap(build_feeds(read_raw_tables(spark, source)))


def panel_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the hours dropped from the panel, as contiguous ranges missing from each input."""
    return input_gaps(build_feeds(read_raw_tables(spark, source)))
