"""Ingest daily mix reports as they arrive. A redelivered file replaces its earlier rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from gridpanel.feeds.mix import validate_daily_mix
from gridpanel.feeds.reasons import count_skipped, is_valid
from gridpanel.market import FUELS, HOUR_KEY
from gridpanel.operators.columns import union_with_label
from gridpanel.sources.raw import double_fields
from gridpanel.sources.text import DELIVERY_ORDER, latest_deliveries
from gridpanel.storage.versioned import VersionedTable, market_month_table
from gridpanel.streaming.runner import start_stream

# Invalid lines and unreadable files are also stored, with a rejection reason. This keeps an audit
# trail and prevents an older, out-of-order delivery from replacing a newer, unreadable one.
_SCHEMA = (
    "file_id bigint, iso string, file_name string, received_at timestamp_ntz, report_date date, "
    f"timestamp timestamp_ntz, {double_fields(FUELS)}, reason string"
)


def _mix_table(spark: SparkSession, output: str) -> VersionedTable:
    return market_month_table(spark, f"{output}/daily_mix", _SCHEMA, "report_date")


def _keep_latest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return all rows of each report's latest delivery, keeping one copy if it is in both inputs."""
    combined_df = union_with_label({"arrived": arrived, "stored": stored}, "side")
    sort_keys = [*map(desc, DELIVERY_ORDER), "side"]
    rank = F.rank().over(Window.partitionBy("iso", "report_date").orderBy(*sort_keys))
    return (
        combined_df.withColumn("rank", rank)
        .where(col("rank") == 1)
        .drop("rank", "side")
    )


def load_mix_deliveries(output: str, batch: str, report_files: DataFrame) -> bool:
    """Upsert each delivered report, unless a later delivery of it is already stored."""
    incoming_df = validate_daily_mix(latest_deliveries(report_files, "mix"))
    return _mix_table(report_files.sparkSession, output).merge(
        batch, incoming_df, _keep_latest
    )


def follow_mix_reports(
    report_files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads daily mix reports from a delivery stream, ignoring other files."""
    return start_stream(
        report_files, "daily_mix", output, load_mix_deliveries, interval
    )


def stored_daily_mix(spark: SparkSession, output: str) -> DataFrame:
    """Return the valid rows of each report's latest delivery, with their ``file_id``."""
    return (
        _mix_table(spark, output)
        .read()
        .where(is_valid())
        .select(*HOUR_KEY, *FUELS, "file_id")
    )


def stored_mix_faults(spark: SparkSession, output: str) -> DataFrame:
    """Count the rejected files and lines in the latest deliveries, by report and reason."""
    return count_skipped(_mix_table(spark, output).read(), "file_name")
