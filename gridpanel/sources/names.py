"""Naming conventions for report files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    replace,
    substr,
    substring,
    when,
)

from gridpanel.functions.parsing import parse_date_key

# File name suffix after YYYYMMDD for each dated report, and the yearly mix archive name template.
REPORT_SUFFIXES = {
    "load": "_rfal_hist.xls",
    "wind": "_hwd_hist.csv",
    "lmp": "_rt_lmp_final.csv",
    "mix": "_sr_gfm.csv",
    "offers": "_da_co.csv",
}
ARCHIVE_NAME = "Historical_Gen_Fuel_Mix_%04d.xls"


def report_name(feed: str, day: Column) -> Column:
    """Build the report file name for a feed and date."""
    return concat(replace(day.cast("string"), lit("-")), lit(REPORT_SUFFIXES[feed]))


def archive_name(year: Column) -> Column:
    """Build the fuel mix archive file name for a year."""
    return format_string(ARCHIVE_NAME, year)


def named_date(file_name: Column | str) -> Column:
    """Parse the YYYYMMDD prefix of a file name, returning null if there is none."""
    return parse_date_key(substring(file_name, 1, 8))


def report_date(feed: str, file_name: Column) -> Column:
    """Return the date in a file name, or null unless it exactly matches the feed's pattern."""
    is_report = substr(file_name, lit(9)) == REPORT_SUFFIXES[feed]
    return when(is_report, named_date(file_name))
