"""Hourly coverage of each panel input, used to explain which hours the join drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_element_at, when

from gridpanel.feeds.catalog import FEEDS, Feeds
from gridpanel.market import HOUR_KEY, WIND_UNIT_TYPE
from gridpanel.operators.columns import union_with_label
from gridpanel.operators.joins import clip
from gridpanel.operators.series import missing_runs
from gridpanel.panel.build import panel_inputs
from gridpanel.storage.workspace import materialize


def _union_inputs(feeds: Feeds) -> DataFrame:
    """Union all six inputs, with each row's ``feed`` name and that feed's main ``value``."""
    value_exprs = {name: col(feed.main_value) for name, feed in FEEDS.items()}
    value_exprs["offers"] = try_element_at("offers", lit(WIND_UNIT_TYPE))["wavg_price"]
    inputs = {
        name: df.select(*HOUR_KEY, value_exprs[name].alias("value"))
        for name, df in panel_inputs(feeds).items()
    }
    return union_with_label(inputs, "feed")


def _market_spans(inputs_df: DataFrame) -> DataFrame:
    """Return each market's span from its first load hour to its last offer hour, if both exist."""
    feed = col("feed")
    timestamp = col("timestamp")
    spans_df = inputs_df.groupBy("iso").agg(
        F.min(when(feed == "load", timestamp)).alias("span_start"),
        F.max(when(feed == "offers", timestamp)).alias("span_end"),
    )
    return spans_df.dropna()


def inputs_in_overlap(feeds: Feeds) -> DataFrame:
    """Return all input rows between each market's first load hour and last offer hour."""
    inputs_df = materialize(_union_inputs(feeds))
    return clip(inputs_df, _market_spans(inputs_df), ["iso"])


def input_gaps(feeds: Feeds) -> DataFrame:
    """Find each input's hourly gaps between the market's first load hour and last offer hour."""
    inputs_df = materialize(_union_inputs(feeds).drop("value"))
    spans_df = _market_spans(inputs_df)
    feed_spans_df = spans_df.withColumn("feed", explode(lit(list(FEEDS))))
    return missing_runs(
        clip(inputs_df, spans_df, ["iso"]), feed_spans_df, ["iso", "feed"]
    )
