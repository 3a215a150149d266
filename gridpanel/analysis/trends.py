"""Simple linear regressions of the wind offer price on each feature, computed in a single pass."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gridpanel.analysis.profile import get_chart_price_columns
from gridpanel.market import HOUR_KEY, SPIKE_PRICE, WIND_OFFER_PRICE
from gridpanel.operators.reshape import melt

GRID_POINTS = 100

# A column whose range is below this tolerance is treated as constant.
FLAT_RANGE = 1e-9

# Z-score for a two-sided 95% confidence band.
_Z_95 = 1.96

# An unexplained variance fraction below this is rounding error, so the fit is treated as perfect.
_PERFECT_FIT = 1e-13


def get_trend_features(columns: Iterable[str]) -> list[str]:
    """Return the regression feature columns: five fuels, the gas price and the offer prices."""
    return [
        "wind",
        "coal",
        "gas",
        "nuclear",
        "hydro",
        "hh_price",
        *get_chart_price_columns(columns),
    ]


def select_non_spike_hours(
    panel: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Select trend features for hours with a wind offer and a hub price below ``spike_price``."""
    non_spike_hours = panel.where(
        (col("lmp") < spike_price) & isnotnull(WIND_OFFER_PRICE)
    )
    return non_spike_hours.selectExpr(*HOUR_KEY, *get_trend_features(panel.columns))


def fit_linear_trends(df: DataFrame) -> DataFrame:
    """Fit a least-squares line per feature, keeping the moments needed for its confidence band."""
    labelled = df.withColumn("y", col(WIND_OFFER_PRICE))
    unpivoted = melt(labelled, ["y"], get_trend_features(df.columns), "feature", "x")
    x_varies = F.max("x") - F.min("x") >= FLAT_RANGE
    y_varies = F.max("y") - F.min("y") >= FLAT_RANGE
    moments = unpivoted.groupBy("feature").agg(
        count("*").alias("n"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        avg("x").alias("x_mean"),
        avg("y").alias("y_mean"),
        when(x_varies, var_pop("x")).alias("x_variance"),
        when(y_varies, var_pop("y")).alias("y_variance"),
        covar_pop("x", "y").alias("covariance"),
    )
    slope = try_divide("covariance", "x_variance")
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": col("y_mean") - slope * col("x_mean"),
            "r2": try_divide(slope * col("covariance"), "y_variance"),
        }
    )


def line_summaries(lines: DataFrame) -> DataFrame:
    """Return each fit's slope, intercept and R-squared, which are null for a constant feature."""
    return lines.select("feature", "n", "slope", "intercept", "r2")


def build_prediction_grid(lines: DataFrame) -> DataFrame:
    """Predict ``fit`` at evenly spaced ``x`` values for lines with at least three observations."""
    steps = GRID_POINTS - 1
    x = col("x_min") + (col("x_max") - col("x_min")) * col("grid_index") / steps
    return (
        lines.where(isnotnull("slope") & (col("n") >= 3))
        .withColumn("grid_index", explode(sequence(lit(0), lit(steps))))
        .withColumn("x", x)
        .withColumn("fit", col("intercept") + col("slope") * col("x"))
    )


def confidence_bands(lines: DataFrame) -> DataFrame:
    """Evaluate each line and its large-sample 95% confidence band over a grid of feature values."""
    unexplained = 1 - col("r2")
    residual_var = when(
        unexplained > _PERFECT_FIT, unexplained * col("y_variance")
    ).otherwise(0)
    scaled_sq_distance = (col("x") - col("x_mean")) ** 2 / col("x_variance")
    margin = _Z_95 * sqrt(residual_var / (col("n") - 2) * (1 + scaled_sq_distance))
    return build_prediction_grid(lines).select(
        "feature",
        "grid_index",
        "x",
        "fit",
        (col("fit") - margin).alias("band_low"),
        (col("fit") + margin).alias("band_high"),
    )
