"""Catalog of the six feeds: their source tables, build functions and storage layout."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from gridpanel.feeds import gas, load, mix, offers, prices, wind
from gridpanel.feeds.reasons import count_skipped, is_valid, raw_row_count
from gridpanel.functions.clock import ALL_TIME, Period
from gridpanel.session import run_concurrently
from gridpanel.sources.raw import RawTables, read_raw
from gridpanel.storage.monthly import MonthlyTable
from gridpanel.storage.tables import save_csv, save_table
from gridpanel.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

Feeds = Mapping[str, DataFrame]

# Approximate number of rows each task sorts and writes when saving a feed.
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Feed:
    """Feed definition. ``build`` and ``account`` take the raw tables in ``sources``, in order."""

    sources: tuple[str, ...]
    build: Callable[..., DataFrame]
    account: Callable[..., DataFrame]
    schema: str
    main_value: str
    moment: str = "timestamp"


FEEDS = {
    "load": Feed(
        sources=("load_history",),
        build=load.hourly_load,
        account=load.account_for_load,
        schema=load.LOAD_SCHEMA,
        main_value="actual_load",
    ),
    "wind": Feed(
        sources=("report_files",),
        build=wind.hourly_wind,
        account=wind.account_for_wind,
        schema=wind.WIND_SCHEMA,
        main_value="wind_gen",
    ),
    "lmp": Feed(
        sources=("node_prices", "price_hubs"),
        build=prices.hourly_hub_prices,
        account=prices.account_for_prices,
        schema=prices.LMP_SCHEMA,
        main_value="lmp",
    ),
    "mix": Feed(
        sources=("report_files", "fuel_archive"),
        build=mix.hourly_mix,
        account=mix.account_for_mix,
        schema=mix.MIX_SCHEMA,
        main_value="total",
    ),
    "offers": Feed(
        sources=("da_offers",),
        build=offers.hourly_offers,
        account=offers.account_for_offers,
        schema=offers.OFFERS_SCHEMA,
        main_value="wavg_price",
    ),
    "gas": Feed(
        sources=("gas_quotes",),
        build=gas.daily_gas,
        account=gas.account_for_gas,
        schema=gas.GAS_SCHEMA,
        main_value="hh_price",
        moment="date",
    ),
}


def build_feeds(raw: RawTables, names: Iterable[str] = FEEDS) -> Feeds:
    """Build lazy DataFrames for the named feeds (all six by default) from the raw tables.

    Constructing the plans takes thousands of short JVM calls, so they are built concurrently.
    """
    builders = {
        name: partial(FEEDS[name].build, *map(raw.get, FEEDS[name].sources))
        for name in names
    }
    return run_concurrently(next(iter(raw.values())).sparkSession, builders)


def _get_feed_table(
    spark: SparkSession, folder: str, name: str, compress: bool = False
) -> MonthlyTable:
    feed = FEEDS[name]
    layout = {"order": [feed.moment], "as_csv": True, "rows_per_task": _ROWS_PER_TASK}
    return MonthlyTable(
        spark, folder, name, feed.schema, feed.moment, compress=compress, **layout
    )


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the six feeds stored in ``folder``."""
    return {name: _get_feed_table(spark, folder, name).read() for name in FEEDS}


def report_skipped(skipped: DataFrame, output: str, name: str) -> None:
    """Write the skipped input counts to ``skipped/<name>`` and log their total."""
    stored = save_table(skipped, output, f"skipped/{name}")
    (total,) = stored.agg(zeroifnull(F.sum("skipped"))).first()
    level = logging.WARNING if total else logging.INFO
    log.log(
        level,
        "%s: skipped %d unusable rows or files, see %s/skipped",
        name,
        total,
        output,
    )


def _audit_and_save(
    name: str,
    raw: RawTables,
    output: str,
    period: Period,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read and validate the raw rows once, then write the feed and its skipped input report."""
    feed = FEEDS[name]
    # Daily mix reports share a table with other reports, so that feed must filter by period itself.
    validate = partial(feed.account, period=period) if name == "mix" else feed.account
    audited = validate(*map(raw.get, feed.sources))
    columns = StructType.fromDDL(feed.schema).names
    spark = audited.sparkSession
    row_count = raw_row_count(audited).alias("copies")
    report_name = (
        name
        if period == ALL_TIME
        else f"{name}_{period.first or ''}_{period.last or ''}"
    )
    with scratch_scope(spark):
        audited = materialize(audited.select(*columns, "reason", "report", row_count))
        writers = {
            "stored": partial(save, audited.where(is_valid()).select(*columns)),
            "skipped": partial(
                report_skipped, count_skipped(audited), output, report_name
            ),
        }
        return run_concurrently(spark, writers)["stored"]


def read_sources(
    spark: SparkSession, name: str, source: str, period: Period = ALL_TIME
) -> RawTables:
    """Read a feed's raw tables, filtering daily reports to ``period``."""
    return {
        table: read_raw(spark, source, table, period) for table in FEEDS[name].sources
    }


def store_feed(
    name: str,
    raw: RawTables,
    output: str,
    period: Period = ALL_TIME,
    compress: bool = False,
) -> DataFrame:
    """Overwrite a period of the monthly CSV table ``<output>/<name>`` and return the full table."""
    table = _get_feed_table(
        next(iter(raw.values())).sparkSession, output, name, compress
    )
    return _audit_and_save(
        name, raw, output, period, partial(table.save, period=period)
    )


def publish_feed(spark: SparkSession, name: str, source: str, output: str) -> DataFrame:
    """Export a full feed to ``<output>/<name>`` as unpartitioned CSV files for external tools."""
    save = partial(save_csv, folder=output, name=name)
    return _audit_and_save(
        name, read_sources(spark, name, source), output, ALL_TIME, save
    )
