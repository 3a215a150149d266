"""The latest valid load for each hour, merged from successive year-to-date reports.

Unlike in the load feed, an hour missing from a newer report keeps its previous values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, size, struct

from gridpanel.feeds.load import LOAD_SCHEMA, check_load
from gridpanel.feeds.reasons import is_valid
from gridpanel.storage.versioned import VersionedTable, market_month_table, stacked

_KEY = ("iso", "region", "timestamp")

# Deduplication keeps each key's highest-ranking row, ordered by these columns.
_DEDUP_ORDER = ("report_date", "actual_load", "forecast_load")


def get_load_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the merged load table under ``output``. Each row lists all its source report dates."""
    schema = f"{LOAD_SCHEMA}, report_date date, report_dates array<date>"
    return market_month_table(spark, f"{output}/merged_load", schema)


def _deduplicate_hours(rows: DataFrame) -> DataFrame:
    """Keep one row per key. Using max and set union makes this order-independent and idempotent."""
    grouped = rows.withColumn("stated_on", explode("report_dates")).groupBy(*_KEY)
    deduplicated_df = grouped.agg(
        F.max(struct(*_DEDUP_ORDER)).alias("winner"),
        collect_set("stated_on").alias("report_dates"),
    )
    return deduplicated_df.select(*_KEY, "winner.*", "report_dates")


def merge_load_reports(output: str, batch: str, load_history: DataFrame) -> bool:
    """Merge a batch of raw reports, skipping it if the batch name has already been applied."""
    valid_df = check_load(load_history).where(is_valid())
    updates_df = _deduplicate_hours(
        valid_df.withColumn("report_dates", array("report_date"))
    )
    return get_load_table(load_history.sparkSession, output).merge(
        batch, updates_df, stacked(_deduplicate_hours)
    )


def read_stored_load(spark: SparkSession, output: str) -> DataFrame:
    """Read each hour's current load, source report date and number of reported ``versions``."""
    version_count = size("report_dates").cast("bigint").alias("versions")
    stored_df = get_load_table(spark, output).read()
    return stored_df.select(
        *_KEY, "forecast_load", "actual_load", "report_date", version_count
    )
