"""Deterministic train/test splits keyed on market and hour, independent of row order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from gridpanel.functions.clock import market_time
from gridpanel.market import HOUR_KEY, WIND_OFFER_PRICE
from gridpanel.operators.ordering import assign_run_positions, range_partition_runs

TRAIN, TEST = "train", "test"
SPLIT_SEED = 7
TEST_FRACTION = 0.25

# First day of the test period for time-series models. Earlier hours are used for training.
TEST_PERIOD_START = date(2016, 7, 1)

_HASH_RANGE = 2**32


def row_hash(seed: int = SPLIT_SEED) -> Column:
    """Hash the seed, market and hour to a deterministic integer in [0, 2**32)."""
    key = concat_ws(":", lit(str(seed)), "iso", col("timestamp").cast("string"))
    return conv(substring(md5(key), 1, 8), 16, 10).cast("bigint")


def split_by_hash(hash_value: Column, test_fraction: float = TEST_FRACTION) -> Column:
    """Assign approximately ``test_fraction`` of the rows to ``test`` and the rest to ``train``."""
    return when(hash_value < test_fraction * _HASH_RANGE, TEST).otherwise(TRAIN)


def split_by_time(cutoff: date = TEST_PERIOD_START) -> Column:
    """Assign rows before the cutoff date to ``train`` and the rest to ``test``."""
    return when(col("timestamp") < market_time(cutoff), TRAIN).otherwise(TEST)


def label_over_time(panel_df: DataFrame, cutoff: date = TEST_PERIOD_START) -> DataFrame:
    """Return each panel row's wind offer price as ``label``, with its time-based ``split``."""
    label = col(WIND_OFFER_PRICE).alias("label")
    return panel_df.select(*HOUR_KEY, split_by_time(cutoff).alias("split"), label)


def shuffle_hours(
    panel_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Shuffle the distinct panel hours deterministically and hold out an exact test fraction."""
    order_by = ["draw", *HOUR_KEY]
    hours_df = range_partition_runs(
        panel_df.select(*HOUR_KEY, row_hash(seed).alias("draw")), [], order_by
    )
    ranked_df = assign_run_positions(
        hours_df.withColumn("copies", lit(1)), [], order_by
    )
    split = when(col("position") < test_fraction * hours_df.count(), TEST).otherwise(
        TRAIN
    )
    return ranked_df.select(*HOUR_KEY, "draw", "position", split.alias("split"))
