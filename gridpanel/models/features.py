"""Feature selection and preparation of the modelling dataset from the panel."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, month

from gridpanel.market import FUELS, HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.models.splits import TEST, TRAIN, row_hash, split_by_hash
from gridpanel.operators.columns import match_columns, with_columns_once
from gridpanel.operators.reshape import melt
from gridpanel.storage.workspace import materialize

CALENDAR_FEATURES = ("hour", "month")
MARKET_FEATURES = (
    "actual_load",
    "forecast_load",
    "forecast_error",
    *FUELS,
    "hh_price",
    "peak",
    "lmp",
)

# Offer columns never used as features: the label and the columns excluded from the study.
EXCLUDED_OFFER_COLUMNS = (
    WIND_OFFER_PRICE,
    "combined_cycle_aggregate_wavg_price",
    "run_of_river_wavg_price",
    "run_of_river_economic_max",
    "run_of_river_economic_min",
)


@dataclass(frozen=True)
class Observations:
    """Complete hourly panel rows with ``label``, features, ``draw`` (row hash) and ``split``."""

    rows: DataFrame
    features: tuple[str, ...]

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.where(col("split") == TEST)

    def stored(self) -> "Observations":
        """Return a materialised copy so multi-pass models do not repeat filtering and hashing."""
        return Observations(materialize(self.rows), self.features)

    def long_form(self) -> DataFrame:
        """Unpivot to one row per observation and feature."""
        return melt(
            self.rows, [*HOUR_KEY, "split", "label"], self.features, "feature", "value"
        )


def offer_candidates(columns: Iterable[str]) -> list[str]:
    """Return the offer price and economic limit columns that are eligible as features."""
    return match_columns(
        columns, "_(wavg_price|economic_max|economic_min)$", EXCLUDED_OFFER_COLUMNS
    )


def select_model_columns(panel_df: DataFrame) -> DataFrame:
    """Select only the panel columns used by the models."""
    offer_columns = offer_candidates(panel_df.columns)
    return panel_df.selectExpr(
        *HOUR_KEY, WIND_OFFER_PRICE, *MARKET_FEATURES, *offer_columns
    )


def choose_features(panel_df: DataFrame) -> tuple[str, ...]:
    """Return market and calendar features, plus offer columns that are at least 50% non-null."""
    candidates = offer_candidates(panel_df.columns)
    row_count, *non_null_counts = panel_df.selectExpr(
        "count(*)", *(f"count({name})" for name in candidates)
    ).first()
    selected = [
        name
        for name, count in zip(candidates, non_null_counts)
        if 2 * count >= row_count
    ]
    return (*MARKET_FEATURES, *CALENDAR_FEATURES, *selected)


def prepare_observations(panel_df: DataFrame) -> Observations:
    """Select features, drop rows with a null feature or label, and assign the train/test split.

    Models scan the observations several times, so pass a materialised panel.
    """
    features = choose_features(panel_df)
    # Use one predicate per column: after `dropna`, planning time doubles with each renamed column.
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (WIND_OFFER_PRICE, *features)
    )
    complete_df = (
        panel_df.withColumns({"hour": hour("timestamp"), "month": month("timestamp")})
        .where(is_complete)
        .selectExpr(
            *HOUR_KEY,
            f"{WIND_OFFER_PRICE} AS label",
            *(f"double({name}) AS {name}" for name in features),
        )
    )
    hashed_df = with_columns_once(complete_df, draw=row_hash())
    return Observations(
        hashed_df.withColumn("split", split_by_hash(col("draw"))), features
    )
