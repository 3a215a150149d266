"""Schemas and readers for the seven raw tables that every job starts from."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date
from pyspark.sql.types import StructType

from gridpanel.functions.clock import ALL_TIME, Period
from gridpanel.functions.parsing import parse_any_date
from gridpanel.market import HOUR_COLUMNS, OFFER_LIMITS, OFFER_SEGMENTS
from gridpanel.sources.names import named_date
from gridpanel.storage.monthly import MONTH, MonthlyTable

RawTables = Mapping[str, DataFrame]


def double_fields(names: Iterable[str]) -> str:
    """Build a DDL schema fragment that declares each column as a double."""
    return ", ".join(f"`{name}` double" for name in names)


RAW_SCHEMAS = {
    "da_offers": (
        "unit_id bigint, owner_id bigint, iso string, report_date date, received_at timestamp_ntz, "
        f"region string, unit_type int, begin_time string, {double_fields(OFFER_LIMITS)}, "
        + "".join(f"price{n} double, mw{n} double, " for n in OFFER_SEGMENTS)
        + "remark string"
    ),
    "node_prices": (
        "iso string, report_date date, received_at timestamp_ntz, node string, node_type string, "
        f"lmp_type string, {double_fields(HOUR_COLUMNS)}"
    ),
    "price_hubs": "node string",
    "load_history": (
        "iso string, report_date date, market_day string, hour_ending string, region string, "
        "forecast_load double, actual_load double"
    ),
    "fuel_archive": (
        "iso string, archive_year int, sheet string, market_date string, hour_ending int, "
        "region string, fuel_type string, mw double"
    ),
    "gas_quotes": "iso string, quote_date string, hh_price double, received_at timestamp_ntz",
    "report_files": (
        "file_id bigint, iso string, file_name string, received_at timestamp_ntz, body string"
    ),
}

# Tables in which each report only contains data for its own report date.
DAILY_TABLES = ("da_offers", "node_prices")

# Locations, alongside the raw tables, of offer files and rows rejected during ingestion.
MALFORMED_FILES = "rejected/malformed_offer_files"
GARBLED_ROWS = "rejected/garbled_offer_rows"
REJECTED_SCHEMA = (
    "iso string, report_date date, path string, reason string, cells array<string>"
)


def raw_columns(name: str) -> list[str]:
    """Return the column names of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name]).names


def raw_table(spark: SparkSession, source: str, name: str) -> MonthlyTable:
    """Return a raw table partitioned by month of the report date (quote date for gas quotes)."""
    date_exprs = {
        "fuel_archive": make_date("archive_year", lit(12), lit(31)),
        "gas_quotes": parse_any_date("quote_date"),
        "report_files": named_date("file_name"),
    }
    date_column = date_exprs.get(name, "report_date")
    return MonthlyTable(
        spark, source, f"{name}.parquet", RAW_SCHEMAS[name], date_column
    )


def rejected_table(spark: SparkSession, source: str, name: str) -> MonthlyTable:
    """Return the `MALFORMED_FILES` table (with file headers in ``cells``) or `GARBLED_ROWS`."""
    return MonthlyTable(
        spark, source, name, REJECTED_SCHEMA, "report_date", order=["path"]
    )


def read_raw(
    spark: SparkSession, source: str, name: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which may be a single file or a folder.

    ``period`` only filters `DAILY_TABLES`, since any report in the other tables may affect it.
    """
    if name in DAILY_TABLES and period != ALL_TIME:
        return raw_table(spark, source, name).read(period)
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .parquet(f"{source}/{name}.parquet")
        .drop(MONTH)
    )


def stream_raw(
    spark: SparkSession, landing: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from the landing folder ``<landing>/<name>.parquet``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(RAW_SCHEMAS[name]).parquet(f"{landing}/{name}.parquet")


def read_raw_tables(spark: SparkSession, source: str, *names: str) -> RawTables:
    """Read the named raw tables, or all seven if no names are given."""
    return {name: read_raw(spark, source, name) for name in names or RAW_SCHEMAS}
