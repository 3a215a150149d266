"""Tests for the physical plan properties required to scale to much larger datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from gridpanel.cli import REPORTS
from gridpanel.feeds.catalog import FEEDS, build_feeds
from gridpanel.feeds.offers import OFFERS_SCHEMA, average_duplicates, pack_offers
from gridpanel.panel.build import build_panel
from gridpanel.sources.raw import read_raw_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("weighted_offer_price", 0),
        ("archive_fuel_totals", 1),
        ("offer_describe_approx", 1),
        ("report_manifest", 1),
        ("decode_technology", 1),
        ("peak_offpeak_prices", 2),
        ("price_spike_runs", 2),
        ("top_priced_units", 2),
        ("node_price_trend", 3),
        ("offer_supply_curve", 2),
        ("owner_duration_curve", 4),
        ("hourly_panel", 20),
    ],
)
def test_plans_avoid_unscalable_operators_and_extra_shuffles(
    large, tiny_source, name, shuffles
):
    plan = get_executed_plan(REPORTS[name](large, tiny_source))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python|InPandas", plan)
    assert plan.count("Exchange ") <= shuffles


def test_panel_query_prunes_unused_columns(large, tiny_source):
    plan = get_executed_plan(REPORTS["time_split_series"](large, tiny_source))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "price10" in read_schemas
    assert not re.search(r"remark|owner_id|node_type|\bmw:", read_schemas)
    assert "EqualTo(lmp_type,LMP)" in plan


def test_time_slice_pushes_down_timestamp_filters(large, tiny_source):
    plan = get_executed_plan(REPORTS["panel_time_slice"](large, tiny_source))
    assert "GreaterThanOrEqual(timestamp,2015-08-01T00:00)" in plan
    assert "LessThan(timestamp,2016-07-02T00:00)" in plan


def test_time_slice_prunes_month_partitions(large, odd_source, tmp_path):
    date_range = date(2016, 3, 13), date(2016, 6, 29)
    slice_df = REPORTS["panel_time_slice"](
        large, odd_source, str(tmp_path), *date_range
    )
    assert re.search(
        r"PartitionFilters: .*>= 201603.*<= 201606", get_executed_plan(slice_df)
    )
    assert {row.timestamp.month for row in slice_df.collect()} == {3, 6}
    scan = slice_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value()
        == 2
        < len(list(tmp_path.rglob("*.parquet")))
    )


@pytest.mark.parametrize(
    ("name", "figures"),
    [
        ("load", ["actual_load"]),
        ("wind", ["body"]),
        ("lmp", ["he_24"]),
        ("mix", ["body", "mw"]),
        ("offers", ["begin_time"]),
        ("gas", ["quote_date"]),
    ],
)
def test_feed_and_skip_counts_share_one_scan(large, tiny_source, name, figures):
    tables = read_raw_tables(large, tiny_source, *FEEDS[name].sources).values()
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)", get_executed_plan(FEEDS[name].account(*tables))
        )
    )
    assert [read_schemas.count(f",{column}:") for column in figures] == [1] * len(
        figures
    )


def test_top_n_applies_partial_limit_before_shuffle(large, tiny_source):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(REPORTS["panel_preview"](large, tiny_source)),
    )


def test_skewed_load_hour_is_split_across_tasks(spark, tiny_source):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    feeds = build_feeds(read_raw_tables(session, tiny_source))
    iso, hour = build_panel(feeds).selectExpr("iso", "string(timestamp)").first()
    skewed_df = session.range(0, 40_000, numPartitions=8).selectExpr(
        f"'{iso}'", f"TIMESTAMP_NTZ '{hour}'", f"'{iso}'", "rand(1)", "-1"
    )
    panel = build_panel({**feeds, "load": feeds["load"].union(skewed_df)})
    load_df = panel.select("forecast_load", "actual_load")
    tasks_pdf = load_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert tasks_pdf[tasks_pdf["actual_load"] == -1]["task"].nunique() >= 4


def test_supply_curve_uses_one_shuffle_sized_by_offer_count(
    large, odd_source, monkeypatch
):
    monkeypatch.setattr("gridpanel.analysis.bidding._OFFERS_PER_TASK", 1)
    offer_count = read_raw_tables(large, odd_source)["da_offers"].count()
    [shuffle] = re.findall(
        "Exchange .*",
        get_executed_plan(REPORTS["offer_supply_curve"](large, odd_source)),
    )
    assert f", {max(offer_count, large.sparkContext.defaultParallelism)})" in shuffle


def test_grain_check_uses_one_shuffle_sized_by_row_count(
    large, tiny_source, monkeypatch
):
    monkeypatch.setattr("gridpanel.quality.consistency._ROWS_PER_TASK", 1)
    plan = get_executed_plan(REPORTS["feed_grain_check"](large, tiny_source))
    [num_partitions] = re.findall(r"Exchange .*, (\d+)\)", plan)
    assert (
        int(num_partitions)
        > build_feeds(read_raw_tables(large, tiny_source), ["load"])["load"].count()
    )
    assert "Aggregate" not in plan.partition("Exchange")[2]


def test_staged_offers_are_averaged_and_packed_in_one_shuffle(large):
    offers = large.createDataFrame([], OFFERS_SCHEMA)
    assert (
        get_executed_plan(pack_offers(average_duplicates(offers))).count("Exchange ")
        == 1
    )
