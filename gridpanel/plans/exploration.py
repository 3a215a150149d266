"""Exploratory analysis job: profile a saved panel and build the source table for each chart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis import profile, trends
from gridpanel.panel.build import load_panel
from gridpanel.session import run_concurrently, create_local_dataframe
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import materialize


def run_exploration(spark: SparkSession, panel_folder: str, output: str) -> DataFrame:
    """Write the six exploration tables and return their row counts."""
    panel_df = load_panel(spark, panel_folder)
    trends_df = materialize(
        trends.fit_linear_trends(trends.select_non_spike_hours(panel_df))
    )
    builders = {
        "panel_preview": partial(profile.first_rows, panel_df),
        "panel_describe": partial(profile.describe_panel, panel_df),
        "offer_price_series": partial(profile.price_series, panel_df),
        "trend_fits": partial(trends.line_summaries, trends_df),
        "trend_band": partial(trends.confidence_bands, trends_df),
        "duration_curve": partial(profile.wind_price_duration, panel_df),
    }

    def save_and_count(name: str, builder: Callable[[], DataFrame]) -> int:
        return save_table(builder(), output, name).count()

    steps = {
        name: partial(save_and_count, name, builder)
        for name, builder in builders.items()
    }
    row_counts = run_concurrently(spark, steps)
    return create_local_dataframe(
        spark, row_counts.items(), "output string, row_count bigint"
    )
