"""Reports on bidding behaviour by unit and owner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    isnotnull,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
    year,
)

from gridpanel.feeds.gas import explode_intervals_to_days, build_quote_intervals
from gridpanel.feeds.offers import get_valid_offers
from gridpanel.functions.clock import is_whole_hour, month_start
from gridpanel.functions.measures import offer_price
from gridpanel.market import HOUR_KEY, OFFER_SEGMENTS, WIND_UNIT_TYPE
from gridpanel.operators.ordering import duration_curve, top_k
from gridpanel.session import estimate_partition_count

UNIT_KEY = ("iso", "unit_id")

# Round means to this many decimals before ranking, as further digits depend on summation order.
_RANKED_DECIMALS = 10

# Number of offers whose segments one task can sort in memory.
_OFFERS_PER_TASK = 200_000


def fit_gas_sensitivity(da_offers: DataFrame, gas: DataFrame) -> DataFrame:
    """Fit a least-squares regression of offer price on the effective gas price for each unit.

    The gas price changes only at midnight, so offers are pre-aggregated by unit and day before the
    join, and the regression is weighted by the daily offer counts.
    """
    timestamp = col("timestamp")
    daily_offers = (
        get_valid_offers(da_offers)
        .where(is_whole_hour(timestamp))
        .groupBy(
            *UNIT_KEY,
            to_date(timestamp).alias("day"),
            (hour(timestamp) == 0).alias("midnight"),
        )
        .agg(count("wavg_price").alias("offers"), avg("wavg_price").alias("price"))
        .where(col("offers") > 0)
    )
    daily_gas = explode_intervals_to_days(build_quote_intervals(gas)).where(
        isnotnull("hh_price")
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("offers") * value)

    gas_price = col("hh_price")
    price = col("price")
    window = Window.partitionBy(*UNIT_KEY)
    joined = (
        daily_offers.join(daily_gas, ["iso", "day"])
        .where(isnotnull("next_date") | col("midnight"))
        .withColumn(
            "x",
            gas_price
            - weighted_sum(gas_price).over(window) / F.sum("offers").over(window),
        )
    )
    x, n = col("x"), F.sum("offers")
    slope = when(
        F.min(gas_price) < F.max(gas_price),
        try_divide(weighted_sum(x * price), weighted_sum(x * x)),
    )
    return joined.groupBy(*UNIT_KEY).agg(
        n.alias("n"),
        (weighted_sum(price) / n).alias("mean_price"),
        slope.alias("slope"),
        ((weighted_sum(price) - slope * weighted_sum(gas_price)) / n).alias(
            "intercept"
        ),
    )


def owner_price_duration(da_offers: DataFrame) -> DataFrame:
    """Rank each owner's offers by descending price, computing the ranks in parallel."""
    prices = da_offers.where(isnotnull("owner_id")).select(
        "owner_id", offer_price().alias("price")
    )
    return duration_curve(prices, ["owner_id"], "price")


def capacity_shares(da_offers: DataFrame) -> DataFrame:
    """Compute each owner's monthly offered energy and share of the market total."""
    unit_totals = (
        get_valid_offers(da_offers)
        .groupBy("iso", month_start("timestamp").alias("month"), "owner_id", "unit_id")
        .agg(count("*").alias("offers"), F.sum("economic_max").alias("offered_mwh"))
    )
    owner_totals = unit_totals.groupBy("iso", "month", "owner_id").agg(
        count("*").alias("units"),
        F.sum("offers").alias("offers"),
        F.sum("offered_mwh").alias("offered_mwh"),
    )
    market_total = F.sum("offered_mwh").over(Window.partitionBy("iso", "month"))
    return owner_totals.withColumn(
        "share", try_divide("offered_mwh", market_total)
    ).dropna(subset="owner_id")


def top_units_by_offer_price(da_offers: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` units by mean offer price per unit type and year, across markets."""
    unit_stats = (
        get_valid_offers(da_offers)
        .groupBy("unit_type", year("timestamp").alias("year"), "unit_id")
        .agg(avg("wavg_price").alias("mean_price"), count("wavg_price").alias("offers"))
        .where(col("offers") > 0)
    )
    order_by = [F.round("mean_price", _RANKED_DECIMALS).desc(), "unit_id"]
    ranked = top_k(unit_stats, ["unit_type", "year"], order_by, k)
    return ranked.select("unit_type", "year", "rank", "unit_id", "mean_price", "offers")


def supply_curves(da_offers: DataFrame) -> DataFrame:
    """Compute cumulative total and wind MW offered at each distinct price, per market and hour.

    Only a unit's latest offers for an hour are used. Its supply at a price is the maximum MW of its
    segments up to that price, so each segment contributes its increment over the cheaper ones.
    Offers are shuffled once, by the hour key, and deduplicated before being exploded into segments.
    """
    curve_cols = [f"{prefix}{n}" for n in OFFER_SEGMENTS for prefix in ("price", "mw")]
    segments = ", ".join(
        f"struct(price{n} AS price, mw{n} AS supply_mw)" for n in OFFER_SEGMENTS
    )
    unit_window = Window.partitionBy(*HOUR_KEY, "unit_id")
    hour_window = Window.partitionBy(*HOUR_KEY)
    preceding_window = unit_window.orderBy("price").rowsBetween(
        Window.unboundedPreceding, -1
    )
    mw_cols = ("supply_mw", "wind_mw")
    is_wind = col("unit_type") == WIND_UNIT_TYPE

    def incremental_mw(name: str) -> Column:
        return greatest(
            col(name) - coalesce(F.max(name).over(preceding_window), lit(0)), lit(0)
        )

    increments = (
        get_valid_offers(da_offers)
        .select(*HOUR_KEY, "unit_id", "unit_type", "received_at", *curve_cols)
        .repartition(estimate_partition_count(da_offers, _OFFERS_PER_TASK), *HOUR_KEY)
        .distinct()
        .withColumn("latest", F.max("received_at").over(unit_window))
        .where("received_at = latest")
        .selectExpr(*HOUR_KEY, "unit_id", "unit_type", f"inline(array({segments}))")
        .where("price IS NOT NULL AND supply_mw > 0")
        .withColumn("wind_mw", when(is_wind, col("supply_mw")).otherwise(0))
        .withColumns({name: incremental_mw(name) for name in mw_cols})
        .groupBy(*HOUR_KEY, "price")
        .agg(*(F.sum(name).alias(name) for name in mw_cols))
    )
    price_window = hour_window.orderBy("price")
    return increments.select(
        *HOUR_KEY,
        (row_number().over(price_window) - 1).cast("long").alias("position"),
        "price",
        *(F.sum(name).over(price_window).alias(name) for name in mw_cols),
    )
