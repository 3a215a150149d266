"""Entry points that run a job end to end from the raw tables in ``source``.

Results are written to ``output``, which defaults to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.models.forest import TOP_TREE_BINS
from gridpanel.panel.build import panel_from_raw, store_panel
from gridpanel.plans.exploration import run_exploration
from gridpanel.plans.modelling import run_model_comparison, run_time_series
from gridpanel.storage.workspace import output_folder


def _prepare_panel_folder(
    spark: SparkSession, source: str, job: str, output: str | None
) -> str:
    folder = output_folder(spark, job, output)
    store_panel(panel_from_raw(spark, source), folder)
    return folder


def exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the panel and its six exploration tables, and return those tables' row counts."""
    folder = _prepare_panel_folder(spark, source, "exploration_report", output)
    return run_exploration(spark, folder, folder)


def model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_depth: int | None = None,
    max_bins: int = TOP_TREE_BINS,
) -> DataFrame:
    """Write the panel, fit four models on the same split, and return their RMSE and R-squared."""
    folder = _prepare_panel_folder(spark, source, "model_comparison", output)
    return run_model_comparison(spark, folder, folder, max_depth, max_bins)


def time_series_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the panel and its time-series tables, and return the ARMAX model summary."""
    folder = _prepare_panel_folder(spark, source, "time_series_report", output)
    return run_time_series(spark, folder, folder)
