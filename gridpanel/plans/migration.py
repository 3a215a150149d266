"""Import externally produced feeds and panels from staged CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridpanel.feeds.catalog import FEEDS
from gridpanel.feeds.offers import average_duplicates, offer_column_exprs
from gridpanel.operators.columns import union_with_label
from gridpanel.panel.build import PANEL_SCHEMA, build_panel, store_panel
from gridpanel.sources.stages import read_stage


def union_stages(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union staged feeds by column name. ``paths`` maps each feed name to its path."""
    staged_dfs = {
        name: read_stage(spark, path, FEEDS[name].schema)
        for name, path in paths.items()
    }
    return union_with_label(staged_dfs, "feed")


def import_feeds(
    spark: SparkSession, folder: str, output: str, market: str | None = None
) -> DataFrame:
    """Build and write the panel from six feeds staged as ``<folder>/<feed>.csv``."""
    feeds = {
        name: read_stage(spark, f"{folder}/{name}.csv", feed.schema, market)
        for name, feed in FEEDS.items()
    }
    return store_panel(
        build_panel({**feeds, "offers": average_duplicates(feeds["offers"])}), output
    )


def import_panel(
    spark: SparkSession, path: str, output: str, market: str | None = None
) -> DataFrame:
    """Import a panel staged as CSV. The per-technology offer columns are optional."""
    return store_panel(
        read_stage(spark, path, PANEL_SCHEMA, market, offer_column_exprs()), output
    )
