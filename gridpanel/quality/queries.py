"""Entry points that run data quality checks on the raw tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.feeds.catalog import build_feeds
from gridpanel.feeds.mix import scan_daily_mix, sum_archive
from gridpanel.quality import audit, consistency, quarantine
from gridpanel.sources.raw import (
    GARBLED_ROWS,
    MALFORMED_FILES,
    read_raw,
    read_raw_tables,
    rejected_table,
)
from gridpanel.storage import files
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import output_folder


def date_spine(spark: SparkSession, source: str) -> DataFrame:
    """Return every day in each market's date range, including days with no report."""
    return audit.market_days(read_raw(spark, source, "node_prices"))


def report_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return all report files expected from each market over its date range."""
    return audit.expected_reports(date_spine(spark, source))


def ingest_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the ingestion status of each expected report: ok, missing or malformed."""
    rejected_dfs = [
        rejected_table(spark, source, name).read()
        for name in (MALFORMED_FILES, GARBLED_ROWS)
        if files.exists(spark, f"{source}/{name}")
    ]
    audit_df = audit.audit_reports(
        read_raw_tables(spark, source, *audit.AUDITED_TABLES), rejected_dfs
    )
    return save_table(
        audit_df, output_folder(spark, "ingest_audit", output), "ingest_audit"
    )


def row_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows, and count all rows by table, market and reason."""
    raw = read_raw_tables(spark, source, *quarantine.ROW_CHECKS)
    return quarantine.quarantine_rows(
        raw, output_folder(spark, "row_quarantine", output)
    )


def feed_grain_check(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate feed hours, which cause join fan-out in the panel or bias the hub mean."""
    table_names = (
        "load_history",
        "report_files",
        "node_prices",
        "price_hubs",
        "fuel_archive",
    )
    feeds = build_feeds(
        read_raw_tables(spark, source, *table_names), consistency.GRAINS
    )
    return consistency.find_duplicate_hours(feeds)


def mix_source_compare(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the daily fuel mix reports with the yearly archive for overlapping hours."""
    daily_df = scan_daily_mix(read_raw(spark, source, "report_files"))
    archive_df = sum_archive(read_raw(spark, source, "fuel_archive"))
    return consistency.compare_mix_sources(daily_df, archive_df)
