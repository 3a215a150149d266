"""Parse text reports stored one per row, including their banner and footer lines.

Banners and footers can look like data and are only identifiable by position. Each report is
therefore split into an array of lines within its row, and processing is parallelized by report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, size, split

from gridpanel.operators.ordering import deduplicate_by_max
from gridpanel.sources.names import REPORT_SUFFIXES, report_date

# Ordering columns for deduplicating deliveries of the same report. The highest is kept.
DELIVERY_ORDER = ("received_at", "file_id")


def dated_reports(reports_df: DataFrame, feed: str) -> DataFrame:
    """Return all deliveries of a feed's reports, with ``report_date`` parsed from the file name."""
    file_name = col("file_name")
    return (
        reports_df.where(file_name.endswith(REPORT_SUFFIXES[feed]))
        .withColumn("report_date", report_date(feed, file_name))
        .where(col("report_date").isNotNull())
    )


def latest_deliveries(reports_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's latest delivery for each market and report date."""
    return deduplicate_by_max(
        dated_reports(reports_df, feed), ["iso", "report_date"], DELIVERY_ORDER
    )


def report_lines(body: Column | str) -> Column:
    """Split a report into non-blank lines (empty array for null). CRLF lines keep their CR."""
    lines = split(coalesce(body, lit("")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"\S"))


def data_lines(
    lines: Column, header_index: Column | int, num_footer_lines: Column | int
) -> Column:
    """Return the lines between the header and the footer. ``header_index`` is zero-based."""
    num_data_lines = greatest(size(lines) - header_index - 1 - num_footer_lines, lit(0))
    return F.slice(lines, lit(header_index) + 2, num_data_lines)
