"""Hourly wind generation per market, from year-to-date text reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, get, isnull, size, year

from gridpanel.feeds.reasons import first_failure_reason, is_valid
from gridpanel.functions.clock import hour_start
from gridpanel.functions.parsing import (
    csv_cells,
    parse_decimal,
    parse_hour_ending,
    parse_us_date,
)
from gridpanel.operators.columns import with_columns_once
from gridpanel.operators.ordering import deduplicate_by_max
from gridpanel.sources.text import (
    DELIVERY_ORDER,
    data_lines,
    dated_reports,
    report_lines,
)

WIND_SCHEMA = "iso string, timestamp timestamp_ntz, wind_gen double"


def validate_wind(
    reports: DataFrame, header_line: int = 4, footer_lines: int = 1
) -> DataFrame:
    """Parse reports into one row per data line, with ``timestamp``, ``wind_gen`` and ``reason``.

    Each line holds a date, an hour ending and a generation value. A report with no data lines
    produces a single row.
    """
    metadata_cols = [name for name in reports.columns if name != "body"]
    lines_df = reports.select(
        *metadata_cols, report_lines("body").alias("lines")
    ).select(
        *metadata_cols,
        explode_outer(data_lines(col("lines"), header_line, footer_lines)).alias(
            "line"
        ),
    )
    parsed_df = with_columns_once(
        lines_df.withColumn("cells", csv_cells(col("line"))),
        day=parse_us_date(get("cells", 0)),
        hour=parse_hour_ending(get("cells", 1)),
    )
    reason = first_failure_reason(
        no_data=isnull("line"),
        bad_cell_count=size("cells") != 3,
        bad_date=isnull("day"),
        bad_hour=isnull("hour"),
    )
    return parsed_df.select(
        *metadata_cols,
        hour_start(col("day"), col("hour")).alias("timestamp"),
        parse_decimal(get("cells", 2)).alias("wind_gen"),
        reason.alias("reason"),
    )


def get_latest_reports(report_files: DataFrame) -> DataFrame:
    """Return the latest wind report per market and year, even if it is malformed."""
    reports_df = dated_reports(report_files, "wind")
    return deduplicate_by_max(
        reports_df, ["iso", year("report_date")], ["report_date", *DELIVERY_ORDER]
    )


def hourly_wind(report_files: DataFrame) -> DataFrame:
    """Return the valid rows of the latest reports, keeping duplicates and null ``wind_gen`` values."""
    valid_df = validate_wind(get_latest_reports(report_files)).where(is_valid())
    return valid_df.select("iso", "timestamp", "wind_gen")


def account_for_wind(report_files: DataFrame) -> DataFrame:
    """Return both valid and invalid rows of the latest reports, plus one row per empty report."""
    return validate_wind(get_latest_reports(report_files)).withColumnRenamed(
        "file_name", "report"
    )
