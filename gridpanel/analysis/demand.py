"""Reports on load and generation mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, sqrt, try_divide

from gridpanel.functions.clock import hour_number, month_start, peak_flag
from gridpanel.functions.measures import forecast_error, generation_total
from gridpanel.market import FUELS, HOUR_KEY
from gridpanel.operators.reshape import melt
from gridpanel.operators.series import centered_averages, seasonal_profile

REGION_KEY = ("iso", "region")


def forecast_accuracy(load: DataFrame) -> DataFrame:
    """Compute load forecast errors by region, month and peak flag. ``mape`` excludes zero load."""
    error = forecast_error()
    grouped = load.groupBy(
        *REGION_KEY,
        month_start("timestamp").alias("month"),
        peak_flag("timestamp").alias("peak")
    )
    return grouped.agg(
        count("*").alias("n"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(try_divide(error, "actual_load"))).alias("mape"),
    )


def daily_load_shape(load: DataFrame) -> DataFrame:
    """Compute each region's mean deviation from its 24-hour load trend, by hour of day."""
    hourly_load = (
        load.groupBy(*REGION_KEY, "timestamp")
        .agg(avg("actual_load").alias("load"))
        .select(*REGION_KEY, "load", hour_number("timestamp").alias("position"))
    )
    with_trend = centered_averages(hourly_load, REGION_KEY, "load", {"trend": 24})
    return seasonal_profile(with_trend, REGION_KEY, "load", 24).withColumnRenamed(
        "phase", "hour"
    )


def fuel_shares(mix: DataFrame) -> DataFrame:
    """Compute each fuel's monthly energy and share, using hours with data for all six fuels."""
    hourly_mix = (
        mix.where(isnotnull("total"))
        .groupBy(*HOUR_KEY)
        .agg(*(avg(fuel).alias(fuel) for fuel in FUELS))
    )
    monthly_mix = (
        hourly_mix.groupBy("iso", month_start("timestamp").alias("month"))
        .agg(count("*").alias("hours"), *(F.sum(fuel).alias(fuel) for fuel in FUELS))
        .withColumn("total", generation_total())
    )
    unpivoted = melt(
        monthly_mix, ["iso", "month", "hours", "total"], FUELS, "fuel", "mwh"
    )
    share = try_divide("mwh", "total").alias("share")
    return unpivoted.select("iso", "month", "fuel", "hours", "mwh", share)
