"""Completeness audit of expected versus delivered reports for each market."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    make_date,
    struct,
    when,
    year,
)

from gridpanel.feeds.load import check_load
from gridpanel.feeds.mix import check_archive, validate_daily_mix
from gridpanel.feeds.offers import aggregate_and_validate_offers
from gridpanel.feeds.prices import validate_prices
from gridpanel.feeds.reasons import count_valid
from gridpanel.feeds.wind import validate_wind
from gridpanel.functions.clock import days_between
from gridpanel.market import DAILY_MIX_START, MIX_ARCHIVE_END
from gridpanel.operators.columns import union_by_name
from gridpanel.sources.names import archive_name, report_name
from gridpanel.sources.raw import RawTables
from gridpanel.sources.text import latest_deliveries

AUDITED_TABLES = (
    "node_prices",
    "da_offers",
    "load_history",
    "fuel_archive",
    "report_files",
)


def market_days(node_prices_df: DataFrame) -> DataFrame:
    """Build a date spine from each market's first price report date to its last (``as_of``)."""
    date_ranges_df = node_prices_df.groupBy("iso").agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("as_of")
    )
    day = explode(days_between(col("first_day"), col("as_of")))
    return date_ranges_df.select("iso", day.alias("day"), "as_of")


def expected_reports(spine_df: DataFrame) -> DataFrame:
    """Return the report files expected for each market's date spine.

    Price, offer and fuel mix reports are daily, with the fuel mix lagging by one day. Yearly
    reports are expected on the market's last date in each year.
    """
    day, as_of = col("day"), col("as_of")
    year_end = make_date(year(day), lit(12), lit(31))
    is_last_in_year = day == least(year_end, as_of)
    schedule = {
        "lmp": lit(True),
        "offers": lit(True),
        "mix": (day >= DAILY_MIX_START) & (day < as_of),
        "load": is_last_in_year,
        "wind": is_last_in_year,
    }

    def make_struct(file_name: Column, feed: str, report_date: Column) -> Column:
        return struct(
            file_name.alias("file_name"),
            lit(feed).alias("feed"),
            report_date.alias("report_date"),
        )

    reports = [
        when(is_due, make_struct(report_name(feed, day), feed, day))
        for feed, is_due in schedule.items()
    ]
    archive_report = make_struct(archive_name(year(day)), "mix_archive", year_end)
    reports.append(when(is_last_in_year & (day < MIX_ARCHIVE_END), archive_report))
    return spine_df.select("iso", inline(array(*reports))).where(isnotnull("file_name"))


def delivered_reports(
    raw: RawTables, rejected_offers: Iterable[DataFrame] = ()
) -> DataFrame:
    """Return the ``file_name`` and ``usable_rows`` count of each report in the raw tables."""

    def count_by_report(
        validated_df: DataFrame, report_key: str, file_name: Column
    ) -> DataFrame:
        counts_df = validated_df.groupBy("iso", report_key).agg(
            count_valid(validated_df)
        )
        return counts_df.select("iso", file_name.alias("file_name"), "usable_rows")

    validated_feeds = {
        "lmp": validate_prices(raw["node_prices"]),
        "offers": union_by_name(
            [aggregate_and_validate_offers(raw["da_offers"]), *rejected_offers]
        ),
        "load": check_load(raw["load_history"]),
        "wind": validate_wind(latest_deliveries(raw["report_files"], "wind")),
        "mix": validate_daily_mix(latest_deliveries(raw["report_files"], "mix")),
    }
    count_dfs = [
        count_by_report(
            validated_df, "report_date", report_name(feed, col("report_date"))
        )
        for feed, validated_df in validated_feeds.items()
    ]
    archive_df = check_archive(raw["fuel_archive"])
    return union_by_name(
        [
            *count_dfs,
            count_by_report(
                archive_df, "archive_year", archive_name(col("archive_year"))
            ),
        ]
    )


def audit_reports(
    raw: RawTables, rejected_offers: Iterable[DataFrame] = ()
) -> DataFrame:
    """Classify each expected report as ``ok``, ``missing`` or ``malformed`` (no valid rows).

    Offer files and rows rejected during ingestion still mark their report as delivered.
    """
    usable_rows = col("usable_rows")
    status = (
        when(usable_rows > 0, "ok")
        .when(usable_rows == 0, "malformed")
        .otherwise("missing")
    )
    return (
        expected_reports(market_days(raw["node_prices"]))
        .join(delivered_reports(raw, rejected_offers), ["iso", "file_name"], "left")
        .select("iso", "file_name", "feed", status.alias("status"), "usable_rows")
        .fillna(0, "usable_rows")
    )
