"""Reports on real-time nodal prices.

A node's hourly price is the mean of all total LMP values reported for that hour. Prices are
shuffled as one array per day and exploded into hourly rows as late as possible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from gridpanel.feeds.prices import filter_hub_prices, filter_total_lmp
from gridpanel.functions.clock import add_hours, month_start
from gridpanel.market import HOUR_COLUMNS, PEAK_HOURS, SPIKE_PRICE, WIND_OFFER_PRICE
from gridpanel.operators.ordering import copies_before
from gridpanel.operators.series import centered_averages, consecutive_runs

NODE_KEY = ("iso", "node")

# Moving average window sizes in hours: one day and thirty days.
TREND_PERIODS = (24, 720)

# Each band is five percentage points wide.
_WIND_SHARE_BANDS = 20


def _aggregate_daily_prices(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Aggregate to one row per key and day, with an array of the 24 hourly mean prices."""
    avg_exprs = ", ".join(f"avg({column})" for column in HOUR_COLUMNS)
    return df.groupBy(*keys, "report_date").agg(expr(f"array({avg_exprs})").alias(name))


def _daily_node_prices(node_prices: DataFrame) -> DataFrame:
    return _aggregate_daily_prices(
        filter_total_lmp(node_prices).where(isnotnull("node")), NODE_KEY, "prices"
    )


def _explode_hourly_prices(daily: DataFrame) -> DataFrame:
    """Explode daily arrays into rows of ``hour``, ``timestamp`` and non-null ``lmp``."""
    hourly = daily.select("*", posexplode("prices").alias("hour", "lmp")).where(
        isnotnull("lmp")
    )
    return hourly.withColumn("timestamp", add_hours(col("report_date"), col("hour")))


def smooth_node_prices(
    node_prices: DataFrame, periods: Sequence[int] = TREND_PERIODS
) -> DataFrame:
    """Return each node's non-null hourly prices with centred moving averages, without gap filling.

    Row positions come from a running count over the node's daily rows, at most 366 per year.
    """
    indexed_prices = transform(
        "prices", lambda lmp, hour: struct(hour.alias("hour"), lmp.alias("lmp"))
    )
    daily = (
        _daily_node_prices(node_prices)
        .withColumn(
            "priced", F.filter(indexed_prices, lambda entry: entry["lmp"].isNotNull())
        )
        .withColumn("copies", size("priced"))
        .withColumn(
            "earlier",
            copies_before(Window.partitionBy(*NODE_KEY).orderBy("report_date")),
        )
    )
    hourly = daily.select("*", posexplode("priced").alias("index", "entry")).select(
        *NODE_KEY,
        add_hours(col("report_date"), col("entry.hour")).alias("timestamp"),
        "entry.lmp",
        (col("earlier") + col("index")).alias("position"),
    )
    window_sizes = {f"trend_{period}": period for period in periods}
    return centered_averages(hourly, NODE_KEY, "lmp", window_sizes).drop("position")


def monthly_peak_prices(
    node_prices: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Compute monthly peak and off-peak means and negative and spike hour counts per node."""
    lmp = col("lmp")
    is_peak = col("hour").between(*PEAK_HOURS)
    hourly = _explode_hourly_prices(
        _daily_node_prices(node_prices).withColumn("month", month_start("report_date"))
    )
    return hourly.groupBy(*NODE_KEY, "month").agg(
        count("*").alias("hours"),
        avg(when(is_peak, lmp)).alias("peak_lmp"),
        avg(when(~is_peak, lmp)).alias("offpeak_lmp"),
        count_if(lmp < 0).alias("negative_hours"),
        count_if(lmp >= spike_price).alias("spike_hours"),
    )


def find_spike_episodes(
    node_prices: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Find runs of consecutive spike hours per node. A non-spike or missing hour ends a run."""
    spike_days = _daily_node_prices(node_prices).where(
        array_max("prices") >= spike_price
    )
    spikes = _explode_hourly_prices(spike_days).where(col("lmp") >= spike_price)
    return consecutive_runs(
        spikes, NODE_KEY, F.max("lmp").alias("max_lmp"), avg("lmp").alias("mean_lmp")
    )


def monthly_basis(node_prices: DataFrame, price_hubs: DataFrame) -> DataFrame:
    """Compute each node's monthly basis to its market's mean hub price, over hours with both."""
    hub_prices = _aggregate_daily_prices(
        filter_hub_prices(node_prices, price_hubs), ["iso"], "hub"
    )
    joined = (
        _daily_node_prices(node_prices)
        .withColumnRenamed("prices", "own")
        .join(hub_prices, ["iso", "report_date"])
        .withColumn("month", month_start("report_date"))
        .select(*NODE_KEY, "month", inline(arrays_zip("own", "hub")))
        .dropna(subset=["own", "hub"])
    )
    return joined.groupBy(*NODE_KEY, "month").agg(
        count("*").alias("hours"),
        avg("own").alias("node_lmp"),
        avg("hub").alias("hub_lmp"),
        avg(F.abs(col("own") - col("hub"))).alias("mean_abs_basis"),
    )


def prices_by_wind_share(panel: DataFrame) -> DataFrame:
    """Compute mean hub and wind offer prices by market, peak flag and wind share of load band."""
    band = floor(col("wind_share") * _WIND_SHARE_BANDS).alias("band")
    return (
        panel.where(isnotnull("wind_share"))
        .groupBy("iso", "peak", band)
        .agg(
            count("*").alias("n"),
            avg("lmp").alias("mean_lmp"),
            avg(WIND_OFFER_PRICE).alias("mean_wind_offer"),
            count_if(col("lmp") < 0).alias("negative_rows"),
        )
    )
