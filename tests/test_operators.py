"""Tests for generic operators against pandas and NumPy, covering hot keys, ties, nulls and gaps."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gridpanel.operators import columns, joins, ordering, quantiles, series
from gridpanel.session import create_local_dataframe
from gridpanel.storage.workspace import materialize
from tests.support import collect_sorted_rows

SERIES_SCHEMA = "key string, timestamp timestamp_ntz, value double"
SPAN_SCHEMA = "key string, span_start timestamp_ntz, span_end timestamp_ntz"


@pytest.fixture(scope="module")
def spark(spark):
    """A session with AQE coalescing disabled, so small inputs span multiple shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def timestamp_at(hours: float) -> datetime:
    return datetime(2016, 1, 31) + timedelta(hours=hours)


def test_column_names_are_normalized_and_collisions_rejected():
    assert (
        columns.snake_case("Two Engine Jet - One Expander")
        == "two_engine_jet_one_expander"
    )
    assert columns.normalized_names(["Type", "LMP"], {"type": "node_type"}) == [
        "node_type",
        "lmp",
    ]
    assert columns.match_columns(["a_max", "b_max", "c"], "max", without=["b_max"]) == [
        "a_max"
    ]
    with pytest.raises(ValueError, match="value"):
        columns.normalized_names(["Value", "value"])


def test_inner_join_all_drops_unmatched_keys_and_fans_out_duplicates(spark):
    left_df = create_local_dataframe(
        spark, [(1, 10), (2, 20), (2, 21), (3, 30)], "key int, left int"
    )
    right_df = create_local_dataframe(
        spark, [(2, 5), (3, 6), (4, 7)], "key int, right int"
    )
    assert collect_sorted_rows(joins.inner_join_all([left_df, right_df], ["key"])) == [
        (2, 20, 5),
        (2, 21, 5),
        (3, 30, 6),
    ]
    with pytest.raises(ValueError, match="left"):
        joins.inner_join_all([left_df, left_df], ["key"])


@pytest.mark.parametrize(
    ("start", "end", "count"),
    [
        (None, None, 72),
        (date(2016, 2, 1), None, 48),
        (None, date(2016, 2, 1), 48),
        (None, datetime(2016, 2, 1), 25),
        (datetime(2016, 2, 1, 23), date(2016, 2, 1), 1),
    ],
)
def test_filter_time_range_includes_entire_end_date(spark, start, end, count):
    hourly_df = create_local_dataframe(
        spark, [("a", timestamp_at(hour), 0.0) for hour in range(72)], SERIES_SCHEMA
    )
    assert joins.filter_time_range(hourly_df, start, end).count() == count


def test_duration_curve_handles_data_skew_and_nulls(spark):
    rng = np.random.default_rng(0)
    values = {
        "hot": [*rng.normal(0, 50, 3000), *[7.0] * 2000, None, None],
        "small": [5, None, 9, 5],
        "void": [None],
    }
    df = create_local_dataframe(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value double",
    )
    expected = [
        (key, position, value)
        for key in sorted(values)
        for position, value in enumerate(
            sorted(values[key], key=lambda value: np.inf if value is None else -value)
        )
    ]
    assert (
        collect_sorted_rows(ordering.duration_curve(df, ["key"], "value")) == expected
    )
    assert ordering.duration_curve(df.limit(0), ["key"], "value").isEmpty()


def test_range_partitioning_balances_hot_key_with_clustered_values(spark):
    df = spark.range(8000).selectExpr(
        "IF(id < 6000, 0, id) AS key", "1e6 + pow(id, 4) * 1e-15 AS value"
    )
    partition_counts_df = (
        ordering.range_partition_runs(df, ["key"], ["value"]).groupBy("slice").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1600


def test_number_rows_spreads_long_run_of_ties_across_partitions(spark):
    df = spark.range(1005).selectExpr("'a' AS key", "least(id, 5) AS value")
    numbered_df = ordering.number_rows(df, ["key"], ["value"], chunk=64)
    actual = collect_sorted_rows(
        numbered_df.select("position", "value", spark_partition_id())
    )
    assert [row[:2] for row in actual] == [
        (position, min(position, 5)) for position in range(1005)
    ]
    assert len({partition_id for _, value, partition_id in actual if value == 5}) > 4


@pytest.mark.parametrize("error", [1e-3, 0.03])
def test_quartiles_are_exact_regardless_of_sketch_error(spark, error):
    rng, n = np.random.default_rng(0), 5002
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(0, 3, n),
            "tied": rng.choice([-1.0, 0.0, 0.0, 0.0, 2.0], n),
            "halves": np.repeat([1.0, 3.0], n // 2),
            "constant": 4.0,
            "sparse": [1.0, 2.0, 3.0, 4.0, *[np.nan] * (n - 4)],
            "single": [8.0, *[np.nan] * (n - 1)],
            "void": np.nan,
        }
    )
    df = materialize(spark.createDataFrame(pdf).replace(np.nan, None).repartition(5))
    summary = (
        quantiles.describe(df, list(pdf), error).toPandas().set_index("column_name")
    )
    np.testing.assert_allclose(summary.loc[list(pdf)], pdf.describe().T, rtol=1e-12)


@pytest.mark.parametrize("block", [3, 16, 1000])
def test_centered_averages_match_convolution_for_any_block_size(spark, block):
    values = np.random.default_rng(0).normal(size=90)
    values[50] = np.nan
    rows_with_gap = [
        ("a", index - 20, value) for index, value in enumerate(values) if index != 50
    ]
    df = create_local_dataframe(
        spark,
        [*rows_with_gap, ("short", 0, 1.0)],
        "key string, position int, value double",
    )
    averages_df = series.centered_averages(
        df, ["key"], "value", {"even": 10, "odd": 5}, block
    )
    actual = averages_df.toPandas().sort_values(["key", "position"])
    kernels = {"even": np.array([0.5, *[1] * 9, 0.5]) / 10, "odd": np.ones(5) / 5}
    for name, weights in kernels.items():
        padded = np.pad(values, len(weights) // 2, constant_values=np.nan)
        expected = np.delete(np.convolve(padded, weights, "valid"), 50)
        np.testing.assert_allclose(actual[name], [*expected, np.nan])


def test_decomposition_uses_row_positions_across_months_gaps_and_nulls(spark):
    values = [1.0, 3.0, None, 1.0, 3.0, 1.0, 3.0]
    rows = [
        ("a", timestamp_at(500 * index**2), value) for index, value in enumerate(values)
    ]
    rows += [("short", timestamp_at(0), 2.0)] * 3
    components_df = series.decompose(
        create_local_dataframe(spark, rows, SERIES_SCHEMA), ["key"], "value", period=2
    )
    assert collect_sorted_rows(
        components_df, "key", "position", "trend", "seasonal", "resid"
    ) == [
        ("a", 0, None, -1, None),
        ("a", 1, 2, 1, 0),
        ("a", 2, 2, -1, 0),
        ("a", 3, 2, 1, 0),
        ("a", 4, 2, -1, 0),
        ("a", 5, None, 1, None),
        ("short", 0, None, None, None),
        ("short", 1, 2, None, None),
        ("short", 2, None, None, None),
    ]


def test_consecutive_runs_cross_midnight_and_end_at_missing_hour(spark):
    hourly_df = create_local_dataframe(
        spark,
        [("a", timestamp_at(hour), float(hour)) for hour in (22, 23, 24, 26)],
        SERIES_SCHEMA,
    )
    runs_df = series.consecutive_runs(hourly_df, ["key"], F.max("value"))
    assert collect_sorted_rows(runs_df) == [
        ("a", timestamp_at(22), timestamp_at(24), 3, 24),
        ("a", timestamp_at(26), timestamp_at(26), 1, 26),
    ]


def test_missing_runs_extend_to_span_boundaries_and_ignore_half_hours(spark):
    df = create_local_dataframe(
        spark,
        [("a", timestamp_at(hour), None) for hour in (-9, 2, 2, 3, 4.5, 30, 99)],
        SERIES_SCHEMA,
    )
    spans = [
        ("a", timestamp_at(0), timestamp_at(40.5)),
        ("absent", timestamp_at(0.5), timestamp_at(3)),
        ("reversed", timestamp_at(900), timestamp_at(1)),
    ]
    spans = create_local_dataframe(spark, spans, SPAN_SCHEMA)
    assert collect_sorted_rows(
        series.missing_runs(joins.clip(df, spans, ["key"]), spans, ["key"])
    ) == [
        ("a", timestamp_at(0), timestamp_at(1), 2),
        ("a", timestamp_at(4), timestamp_at(29), 26),
        ("a", timestamp_at(31), timestamp_at(40), 10),
        ("absent", timestamp_at(1), timestamp_at(3), 3),
    ]
