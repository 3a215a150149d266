"""Hourly generation per fuel, from daily text reports and the yearly archives that predate them."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    transform,
    when,
)

from gridpanel.feeds.reasons import first_failure_reason, report_if_skipped, is_valid
from gridpanel.functions.clock import ALL_TIME, Period, hour_start, market_time
from gridpanel.functions.measures import generation_total
from gridpanel.functions.parsing import (
    csv_cells,
    parse_decimal,
    parse_hour_ending,
    parse_iso_date,
    strip,
)
from gridpanel.market import DAILY_MIX_START, FUELS, HOUR_KEY, JOIN_KEY, MIX_ARCHIVE_END
from gridpanel.operators.columns import with_columns_once
from gridpanel.sources.names import archive_name
from gridpanel.sources.raw import double_fields
from gridpanel.sources.text import (
    data_lines,
    dated_reports,
    latest_deliveries,
    report_lines,
)

MIX_SCHEMA = (
    f"iso string, timestamp timestamp_ntz, {double_fields(FUELS)}, total double"
)


class MixLayout(NamedTuple):
    """Positions of the market-wide values in daily reports, effective until the next layout.

    Indexes of non-blank lines and cells are zero-based. Cell 0 of a data line is its hour ending.
    """

    valid_from: date
    header_line: int
    first_fuel_cell: int
    footer_lines: int = 2


MIX_LAYOUTS = (
    MixLayout(date.min, header_line=8, first_fuel_cell=34),
    MixLayout(date(2016, 1, 4), header_line=4, first_fuel_cell=26),
)


def _layout_for_date(day: Column, layouts: Sequence[MixLayout]) -> Column:
    """Return the layout effective on ``day`` as a struct, or null before the earliest layout."""
    cases = []
    for valid_from, *positions in sorted(layouts, reverse=True):
        fields = [
            lit(pos).alias(name) for name, pos in zip(MixLayout._fields[1:], positions)
        ]
        cases.append(when(day >= lit(str(valid_from)).cast("date"), struct(*fields)))
    return coalesce(*cases)


def validate_daily_mix(
    reports: DataFrame, layouts: Sequence[MixLayout] = MIX_LAYOUTS
) -> DataFrame:
    """Parse daily reports into one row per data line, with ``timestamp``, fuels and ``reason``.

    The report date determines the position of the six fuel cells, and the header gives their order.
    A report that is empty or has unexpected headers at that position produces a single row.
    """
    metadata_cols = [name for name in reports.columns if name != "body"]
    header_line = col("layout.header_line")
    first_fuel_cell = col("layout.first_fuel_cell")
    headers = F.slice(
        csv_cells(get("lines", header_line)), first_fuel_cell + 1, len(FUELS)
    )
    fuel_index_exprs = [
        f"int(layout.first_fuel_cell + array_position(headings, '{fuel}') - 1) AS {fuel}_cell"
        for fuel in FUELS
    ]
    with_layout_df = (
        reports.select(
            *metadata_cols,
            report_lines("body").alias("lines"),
            _layout_for_date(col("report_date"), layouts).alias("layout"),
        )
        .withColumn("headings", transform(headers, lambda name: lower(strip(name))))
        .selectExpr(
            "*",
            f"sort_array(headings) <=> sort_array(array{FUELS}) AS fits",
            "size(lines) = 0 AS blank",
            *fuel_index_exprs,
        )
    )

    body = data_lines(col("lines"), header_line, col("layout.footer_lines"))
    lines_df = with_layout_df.withColumn("line", explode_outer(when(col("fits"), body)))
    parsed_df = with_columns_once(
        lines_df.withColumn("cells", csv_cells(col("line"))),
        timestamp=hour_start(col("report_date"), parse_hour_ending(get("cells", 0))),
    )
    fuel_cols = [
        parse_decimal(expr(f"get(cells, {fuel}_cell)")).alias(fuel) for fuel in FUELS
    ]
    reason = first_failure_reason(
        bad_header=expr("NOT fits AND NOT blank"),
        no_data=isnull("line"),
        bad_hour=isnull("timestamp"),
    )
    return parsed_df.select(
        *metadata_cols, "timestamp", *fuel_cols, reason.alias("reason")
    )


def scan_daily_mix(
    report_files: DataFrame, layouts: Sequence[MixLayout] = MIX_LAYOUTS
) -> DataFrame:
    """Return the valid rows from the latest delivery of each daily report, keeping duplicates."""
    validated_df = validate_daily_mix(latest_deliveries(report_files, "mix"), layouts)
    return validated_df.where(is_valid()).select(*HOUR_KEY, *FUELS)


def check_archive(fuel_archive: DataFrame) -> DataFrame:
    """Validate raw archive rows, adding ``timestamp`` and ``reason`` to each."""
    hour = when(col("hour_ending").between(1, 24), col("hour_ending"))
    reason = first_failure_reason(
        bad_date=isnull("day"),
        bad_hour=hour.isNull(),
        missing_value=isnull("fuel_type"),
    )
    return (
        with_columns_once(fuel_archive, day=parse_iso_date("market_date"))
        .withColumns({"timestamp": hour_start(col("day"), hour), "reason": reason})
        .drop("day")
    )


def _aggregate_and_validate_archive(
    fuel_archive: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum archive rows by hour, then validate. This is safe because dates have one valid format."""
    sums = [
        expr(f"sum(IF(fuel_type = '{fuel.upper()}', mw, NULL)) AS {fuel}")
        for fuel in FUELS
    ]
    grouped = fuel_archive.groupBy(
        "iso",
        strip("market_date").alias("market_date"),
        "hour_ending",
        when(isnotnull("fuel_type"), "any").alias("fuel_type"),
        *extra_keys,
    )
    return check_archive(grouped.agg(*sums, count("*").alias("copies")))


def sum_archive(fuel_archive: DataFrame) -> DataFrame:
    """Sum each fuel across all regions and sheets, returning one row per market and hour.

    Minor fuels are excluded from the sums, but an hour with only minor fuels still gets a row.
    """
    valid_df = _aggregate_and_validate_archive(fuel_archive).where(is_valid())
    return valid_df.select(*HOUR_KEY, *FUELS, generation_total().alias("total"))


def _latest_report_dates(report_files: DataFrame) -> DataFrame:
    grouped = dated_reports(report_files, "mix").groupBy("iso")
    return grouped.agg(F.max("report_date").alias("report_date"))


def filter_final_reports(report_files: DataFrame) -> DataFrame:
    """Return final daily reports, excluding trial reports and each market's incomplete last day."""
    return (
        latest_deliveries(report_files, "mix")
        .where(col("report_date") >= DAILY_MIX_START)
        .join(_latest_report_dates(report_files), ["iso", "report_date"], "left_anti")
    )


def _merge_daily_and_archive(
    daily: DataFrame, archive: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefer daily over archive rows per key. Uses a window, as an anti-join would parse reports twice."""
    return (
        archive.withColumn("daily", lit(False))
        .unionByName(daily.select(*archive.columns, lit(True).alias("daily")))
        .withColumn("has_daily", F.max("daily").over(Window.partitionBy(*keys)))
        .where(col("daily") | ~col("has_daily"))
        .select(*archive.columns, generation_total().alias("total"))
    )


def _is_archived() -> Column:
    return col("timestamp") < market_time(MIX_ARCHIVE_END)


def combine_mix(
    reports: DataFrame,
    fuel_archive: DataFrame,
    layouts: Sequence[MixLayout] = MIX_LAYOUTS,
) -> DataFrame:
    """Return the valid rows of the given daily reports, filling missing hours from the archive."""
    daily_df = validate_daily_mix(reports, layouts).where(is_valid())
    archive_df = sum_archive(fuel_archive).where(_is_archived()).drop("total")
    return _merge_daily_and_archive(daily_df, archive_df, JOIN_KEY)


def hourly_mix(
    report_files: DataFrame,
    fuel_archive: DataFrame,
    layouts: Sequence[MixLayout] = MIX_LAYOUTS,
) -> DataFrame:
    """Return MW per fuel and in total from the final daily reports, falling back to the archive."""
    return combine_mix(filter_final_reports(report_files), fuel_archive, layouts)


def account_for_mix(
    report_files: DataFrame, fuel_archive: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return the `hourly_mix` rows plus invalid rows from archives and daily reports, final or not.

    Only daily reports within ``period`` are read, so the result is valid only for those dates.
    """
    latest_dates_df = _latest_report_dates(report_files).withColumn(
        "is_last", lit(True)
    )
    reports_df = period.select(latest_deliveries(report_files, "mix"), "report_date")
    is_final = (col("report_date") >= DAILY_MIX_START) & isnull("is_last")
    daily_df = (
        validate_daily_mix(
            reports_df.join(latest_dates_df, ["iso", "report_date"], "left")
        )
        .where(~is_valid() | is_final)
        .withColumns({"report": report_if_skipped(col("file_name")), "copies": lit(1)})
    )
    keys = [*JOIN_KEY, "reason", "report"]
    archive_df = (
        _aggregate_and_validate_archive(fuel_archive, "archive_year")
        .where(~is_valid() | _is_archived())
        .withColumn("report", report_if_skipped(archive_name(col("archive_year"))))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*FUELS, "copies")))
    )
    return _merge_daily_and_archive(daily_df, archive_df, keys)
