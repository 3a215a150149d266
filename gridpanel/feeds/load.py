"""Hourly forecast and actual load per market and region, from year-to-date reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, year

from gridpanel.feeds.reasons import first_failure_reason, is_valid
from gridpanel.functions.clock import hour_start
from gridpanel.functions.parsing import parse_hour_ending, parse_us_date
from gridpanel.operators.columns import with_columns_once
from gridpanel.sources.names import report_name

LOAD_SCHEMA = "iso string, timestamp timestamp_ntz, region string, forecast_load double, actual_load double"


def check_load(load_history: DataFrame) -> DataFrame:
    """Validate raw load rows, adding ``timestamp`` and ``reason`` to each."""
    parsed_df = with_columns_once(
        load_history,
        day=parse_us_date("market_day"),
        hour=parse_hour_ending("hour_ending"),
    )
    reason = first_failure_reason(
        bad_date=isnull("day"),
        bad_hour=isnull("hour"),
        missing_value=isnull("region")
        | isnull("forecast_load")
        | isnull("actual_load"),
    )
    timestamp = hour_start(col("day"), col("hour"))
    return parsed_df.withColumns({"timestamp": timestamp, "reason": reason}).drop(
        "day", "hour"
    )


def get_latest_reports(load_history: DataFrame) -> DataFrame:
    """Return rows from the latest report per market and year, which supersedes earlier reports."""
    latest_dates_df = load_history.groupBy("iso", year("report_date")).agg(
        F.max("report_date").alias("report_date")
    )
    return load_history.join(latest_dates_df, ["iso", "report_date"], "left_semi")


def hourly_load(load_history: DataFrame) -> DataFrame:
    """Return the valid rows of the latest reports, keeping duplicate rows and hours."""
    valid_df = check_load(get_latest_reports(load_history)).where(is_valid())
    return valid_df.select("iso", "timestamp", "region", "forecast_load", "actual_load")


def account_for_load(load_history: DataFrame) -> DataFrame:
    """Return both valid and invalid rows of the latest reports, with their ``report`` name."""
    validated_df = check_load(get_latest_reports(load_history))
    return validated_df.withColumn("report", report_name("load", col("report_date")))
