"""Incremental maintenance of the stored hourly panel, rebuilding only days affected by new rows.

Offers are by far the largest input, so their raw history is never rescanned: each batch is upserted
into a stored offer feed, and the rebuild reads only the affected monthly partitions of that feed.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, to_date, year

from gridpanel.feeds import gas, load, mix, offers, prices, wind
from gridpanel.feeds.catalog import Feeds, build_feeds
from gridpanel.functions.clock import Period
from gridpanel.functions.parsing import strip
from gridpanel.incremental.offers import get_offer_table, upsert_offers
from gridpanel.operators.columns import union_by_name
from gridpanel.panel.build import PANEL_SCHEMA, build_panel
from gridpanel.session import run_concurrently
from gridpanel.sources.raw import RawTables
from gridpanel.storage.versioned import VersionedTable, market_month_table
from gridpanel.storage.workspace import materialize, scratch_scope


def get_panel_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned panel table stored under ``output``."""
    return market_month_table(spark, f"{output}/current_panel", PANEL_SCHEMA)


def initialize_panel(output: str, raw: RawTables) -> bool:
    """Run the initial full load of the panel. Return False if it was already initialized."""
    spark = raw["da_offers"].sparkSession
    batch = "start"
    upsert_offers(output, batch, raw["da_offers"])
    panel = build_panel(
        {**build_feeds(raw), "offers": get_offer_table(spark, output).read()}
    )
    return get_panel_table(spark, output).merge(batch, panel, DataFrame.unionByName)


def refresh_panel(
    output: str, batch: str, existing: RawTables, arrived: RawTables
) -> bool:
    """Update the panel built from the ``existing`` tables with the new rows in ``arrived``.

    ``arrived`` needs only the tables that have new rows. The refresh is idempotent: replaying a
    completed or interrupted batch neither loses nor duplicates rows. Returns False if there was
    nothing to apply.
    """
    spark = existing["price_hubs"].sparkSession
    table = get_panel_table(spark, output)
    if not table.version():
        raise ValueError(f"{output} holds no panel to refresh; start one first")
    if not arrived or table.holds(batch):
        return False
    combined = {
        **existing,
        **{name: existing[name].unionByName(df) for name, df in arrived.items()},
    }
    tasks = {
        "days": lambda: materialize(
            union_by_name(_find_affected_days(existing, arrived, combined)).distinct()
        )
    }
    if "da_offers" in arrived:
        tasks["offers"] = lambda: upsert_offers(output, batch, arrived["da_offers"])

    def replace_days(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
        return _join_by_day(stored_df, affected_days, "left_anti").unionByName(
            rebuilt_df
        )

    with scratch_scope(spark):
        affected_days = run_concurrently(spark, tasks)["days"]
        rebuilt_df = build_panel(
            _build_feeds_for_days(
                affected_days, combined, get_offer_table(spark, output)
            )
        )
        return table.merge(
            batch,
            rebuilt_df,
            replace_days,
            table.partitions_of(_to_midnight_timestamps(affected_days)),
        )


def _join_by_day(hours: DataFrame, days: DataFrame, how: str) -> DataFrame:
    dated_df = hours.withColumn("day", to_date("timestamp"))
    return dated_df.join(days.hint("merge"), ["iso", "day"], how).drop("day")


def _select_market_days(rows: DataFrame, moment: str = "timestamp") -> DataFrame:
    return rows.select("iso", to_date(moment).alias("day")).dropna()


def _to_midnight_timestamps(days: DataFrame) -> DataFrame:
    return days.select("iso", col("day").alias("timestamp"))


def _find_affected_days(
    existing: RawTables, arrived: RawTables, whole: RawTables
) -> Iterator[DataFrame]:
    """Yield the market days on which the new rows may change any feed.

    Offers, prices and archive rows affect only their own day. The other inputs supersede earlier
    records, so the affected partitions of their feeds are diffed before and after the batch.
    """

    def diff_feed(
        table_name: str,
        partition_expr: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        partitions = (
            arrived[table_name].select("iso", partition_expr.alias("_part")).distinct()
        )

        def build_signed_feed(raw: RawTables, sign: int) -> DataFrame:
            df = (
                raw[table_name]
                .withColumn("_part", partition_expr)
                .join(partitions, ["iso", "_part"], "left_semi")
            )
            return transform(df.drop("_part")).withColumn("_sign", lit(sign))

        signed_df = build_signed_feed(whole, 1).unionByName(
            build_signed_feed(existing, -1)
        )
        net_counts = signed_df.groupBy(*signed_df.columns[:-1]).agg(
            F.sum("_sign").alias("balance")
        )
        return net_counts.where(col("balance") != 0)

    def select_final_report_keys(report_files: DataFrame) -> DataFrame:
        return mix.filter_final_reports(report_files).select(
            "iso", "report_date", "file_id"
        )

    def build_gas_intervals(gas_quotes: DataFrame) -> DataFrame:
        return gas.build_quote_intervals(gas.daily_gas(gas_quotes))

    if "da_offers" in arrived:
        raw_offer_times = arrived["da_offers"].select("iso", "begin_time").distinct()
        yield _select_market_days(offers.with_offer_time(raw_offer_times))
    if "node_prices" in arrived:
        yield _select_market_days(
            prices.filter_hub_prices(arrived["node_prices"], whole["price_hubs"]),
            "report_date",
        )
    if "price_hubs" in arrived:
        yield _select_market_days(
            prices.filter_hub_prices(existing["node_prices"], arrived["price_hubs"]),
            "report_date",
        )
    if "fuel_archive" in arrived:
        yield _select_market_days(mix.sum_archive(arrived["fuel_archive"]))
    if "load_history" in arrived:
        yield _select_market_days(
            diff_feed("load_history", year("report_date"), load.hourly_load)
        )
    if "report_files" in arrived:
        yield _select_market_days(
            diff_feed("report_files", substring("file_name", 1, 4), wind.hourly_wind)
        )
        yield _select_market_days(
            diff_feed("report_files", lit(0), select_final_report_keys), "report_date"
        )
    if "gas_quotes" in arrived:
        yield _select_market_days(
            gas.explode_intervals_to_days(
                diff_feed("gas_quotes", lit(0), build_gas_intervals)
            ),
            "day",
        )


def _build_feeds_for_days(
    days: DataFrame, raw: RawTables, offer_table: VersionedTable
) -> Feeds:
    """Build the feeds that produce the panel for exactly the given market days.

    Filtering the offers is enough for correctness, since a panel hour requires all six feeds. The
    other inputs are pruned to the same markets and date range as an optimization.
    """
    date_range = Period(*days.agg(F.min("day"), F.max("day")).first())
    markets = materialize(days.select("iso").distinct())
    report_days = days.withColumnRenamed("day", "report_date")

    def filter_by_market(table_name: str) -> DataFrame:
        return raw[table_name].join(markets, "iso", "left_semi")

    def filter_by_day(reports: DataFrame) -> DataFrame:
        in_range_df = date_range.select(reports, "report_date")
        return in_range_df.join(report_days, ["iso", "report_date"], "left_semi")

    offers_df = offer_table.read(
        offer_table.partitions_of(_to_midnight_timestamps(days))
    )
    archive_df = filter_by_market("fuel_archive").where(
        strip("market_date").between(*map(str, date_range))
    )
    return {
        "load": date_range.select(
            load.hourly_load(filter_by_market("load_history")), "timestamp"
        ),
        "wind": date_range.select(
            wind.hourly_wind(filter_by_market("report_files")), "timestamp"
        ),
        "lmp": prices.hourly_hub_prices(
            filter_by_day(raw["node_prices"]), raw["price_hubs"]
        ),
        "mix": mix.combine_mix(
            filter_by_day(mix.filter_final_reports(filter_by_market("report_files"))),
            archive_df,
        ),
        "offers": _join_by_day(offers_df, days, "left_semi"),
        "gas": gas.daily_gas(filter_by_market("gas_quotes")),
    }
