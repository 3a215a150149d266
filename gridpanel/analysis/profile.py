"""Panel profiling: row previews, column statistics and price series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.operators.columns import match_columns
from gridpanel.operators.correlation import correlate_columns
from gridpanel.operators.ordering import duration_curve, top_k
from gridpanel.operators.quantiles import describe
from gridpanel.operators.reshape import melt
from gridpanel.operators.series import decompose

PREVIEW_COLUMNS = (
    "timestamp",
    "forecast_load",
    "actual_load",
    "wind_gen",
    "lmp",
    "total",
    WIND_OFFER_PRICE,
    "hh_price",
)

# Thirty days of hourly rows.
SEASONAL_PERIOD = 720


def first_rows(panel: DataFrame, count: int = 5) -> DataFrame:
    """Return each market's earliest rows, breaking timestamp ties on the other preview columns."""
    ranked = top_k(
        panel.select("iso", *PREVIEW_COLUMNS), ["iso"], PREVIEW_COLUMNS, count
    )
    return ranked.select("iso", (col("rank") - 1).alias("position"), *PREVIEW_COLUMNS)


def describe_panel(panel: DataFrame) -> DataFrame:
    """Compute summary statistics for a materialized panel's numeric columns, across markets."""
    return describe(panel, [name for name in panel.columns if name not in HOUR_KEY])


def correlate_panel(panel: DataFrame) -> DataFrame:
    """Correlate each pair of numeric columns across markets, using rows where both are non-null."""
    return correlate_columns(
        panel, [name for name in panel.columns if name not in HOUR_KEY]
    )


def get_chart_price_columns(columns: Iterable[str]) -> list[str]:
    """Return the offer price columns used in exploratory charts: all except run-of-river."""
    return match_columns(columns, "_wavg_price$", without=["run_of_river_wavg_price"])


def price_series(panel: DataFrame) -> DataFrame:
    """Unpivot each technology's offer price series into long format."""
    return melt(
        panel, HOUR_KEY, get_chart_price_columns(panel.columns), "series", "price"
    )


def wind_price_duration(panel: DataFrame) -> DataFrame:
    """Rank each market's hourly wind offer prices in descending order."""
    prices = panel.select("iso", col(WIND_OFFER_PRICE).alias("price"))
    return duration_curve(prices, ["iso"], "price")


def decompose_wind_price(panel: DataFrame, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Decompose each market's wind offer price into trend, seasonal and residual components."""
    return decompose(panel, ["iso"], WIND_OFFER_PRICE, period)
