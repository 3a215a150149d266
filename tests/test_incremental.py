"""Tests that incrementally updated tables match a full rebuild."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from gridpanel.feeds.catalog import build_feeds
from gridpanel.feeds.offers import hourly_offers
from gridpanel.incremental import panel
from gridpanel.incremental.load import merge_load_reports, read_stored_load
from gridpanel.incremental.offers import get_offer_table, stored_offers, upsert_offers
from gridpanel.panel.build import build_panel
from gridpanel.sources.raw import read_raw, read_raw_tables
from gridpanel.storage.versioned import BUCKETS_SETTING
from tests.odd_markets import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_raw_df,
    collect_sorted_rows,
    write_source,
)


def test_offer_upserts_are_order_independent_and_idempotent(
    spark, odd_source, tmp_path
):
    offers_df = read_raw(spark, odd_source, "da_offers")
    output_dir = str(tmp_path)
    batch_key = pmod(F.hash("economic_max"), lit(3))
    applied = [
        upsert_offers(output_dir, f"part {index}", offers_df.where(batch_key == index))
        for index in (2, 0, 2, 1)
    ]
    assert applied == [True, True, False, True]
    assert get_offer_table(spark, output_dir).applied_batches() == [
        "part 2",
        "part 0",
        "part 1",
    ]
    assert_same_rows(
        stored_offers(spark, output_dir).drop("offer_count", "last_received_at"),
        hourly_offers(offers_df),
    )


def test_late_offer_rewrites_only_the_affected_file(spark, tmp_path):
    base_offer = {"unit_type": 61, "begin_time": "6/9/2016 7:00", "price1": 5, "mw1": 1}
    offers = [{**base_offer, "iso": f"M{n}"} for n in range(40)]
    late_offer = {**base_offer, "iso": "M7", "price1": 9}
    upsert_offers(
        str(tmp_path), "all markets", make_raw_df(spark, "da_offers", *offers)
    )
    files_before = set(stored_offers(spark, str(tmp_path)).inputFiles())

    new_session = spark.newSession()
    new_session.conf.set(BUCKETS_SETTING, "3")
    upsert_offers(
        str(tmp_path), "late", make_raw_df(new_session, "da_offers", late_offer)
    )
    stored_df = stored_offers(spark, str(tmp_path)).drop(
        "offer_count", "last_received_at"
    )
    assert_same_rows(
        stored_df, hourly_offers(make_raw_df(spark, "da_offers", *offers, late_offer))
    )
    [rewritten_file] = set(stored_df.inputFiles()) - files_before
    assert spark.read.parquet(rewritten_file).count() <= 2


def test_older_load_report_fills_missing_values_without_overwriting(spark, tmp_path):
    def make_report(day: int, *hourly_loads: tuple):
        common_fields = {
            "report_date": date(2016, 6, day),
            "market_day": "6/1/2016",
            "region": "A",
            "forecast_load": 1,
        }
        return make_raw_df(
            spark,
            "load_history",
            *(
                {**common_fields, "hour_ending": hour, "actual_load": mw}
                for hour, mw in hourly_loads
            ),
        )

    newer_df = make_report(9, ("1", 10), ("1.0", 11), ("2", None))
    older_df = make_report(2, ("1", 99), ("2", 20))
    for batch_id, batch_df in {
        "newer": newer_df,
        "older": older_df,
        "older under another name": older_df,
    }.items():
        merge_load_reports(str(tmp_path), batch_id, batch_df)
    merged_df = read_stored_load(spark, str(tmp_path))
    assert collect_sorted_rows(
        merged_df, "timestamp", "actual_load", "report_date", "versions"
    ) == [
        (datetime(2016, 6, 1, 0), 11, date(2016, 6, 9), 2),
        (datetime(2016, 6, 1, 1), 20, date(2016, 6, 2), 1),
    ]


@pytest.fixture(scope="module")
def kept_panel(spark, odd_source, tmp_path_factory):
    """A stored panel's output directory and source tables, shared and mutated by the tests below."""
    output_dir = str(tmp_path_factory.mktemp("panel"))
    existing_tables = dict(read_raw_tables(spark, odd_source))
    assert panel.initialize_panel(output_dir, existing_tables)
    assert not panel.initialize_panel(output_dir, existing_tables)
    return output_dir, existing_tables


LATE_ARRIVAL_FIELDS = {"received_at": datetime(2017, 1, 1)}

# Each batch changes one input per market, so another input's refresh cannot mask a missed day.
LATE_ARRIVAL_CASES = {
    "offer, price, archive row and gas quote": {
        "da_offers": {
            "iso": "LATE",
            "unit_type": 61,
            "begin_time": "6/29/2016 3:00",
            "price1": 900,
            "mw1": 1,
        },
        "node_prices": {
            "iso": "007",
            "report_date": date(2016, 3, 13),
            "node": "ONE.HUB",
            "lmp_type": "LMP",
            "he_4": 999,
        },
        "fuel_archive": {
            "iso": "EARLY",
            "market_date": "2015-07-30",
            "hour_ending": 4,
            "fuel_type": "COAL",
            "mw": 5,
        },
        "gas_quotes": {"iso": "Nø/rth=1 %", "quote_date": "2016-01-02", "hh_price": 77},
    },
    "reports that withdraw hours, and one that settles the last day": {
        "load_history": {"iso": "Nø/rth=1 %", "report_date": date(2016, 12, 31)},
        "report_files": [
            {"iso": "EARLY", "file_name": "20151231_hwd_hist.csv"},
            {"iso": "007", "file_name": "20160316_sr_gfm.csv"},
        ],
        "gas_quotes": {"iso": "LATE", "quote_date": "2016-08-01", "hh_price": 3},
    },
    "a new hub": {"price_hubs": {"node": "Côte"}},
}


@pytest.mark.parametrize("batch", LATE_ARRIVAL_CASES)
def test_incremental_refresh_matches_full_rebuild(spark, kept_panel, batch):
    (output_dir, existing_tables), incoming_tables = kept_panel, {}
    for name, rows in LATE_ARRIVAL_CASES[batch].items():
        incoming_tables[name] = make_raw_df(
            spark,
            name,
            *(
                {**LATE_ARRIVAL_FIELDS, **row}
                for row in (rows if isinstance(rows, list) else [rows])
            ),
        )
    rows_before = set(
        collect_sorted_rows(panel.get_panel_table(spark, output_dir).read())
    )

    assert panel.refresh_panel(output_dir, batch, existing_tables, incoming_tables)
    assert not panel.refresh_panel(output_dir, batch, existing_tables, incoming_tables)
    existing_tables.update(
        {
            name: existing_tables[name].unionByName(df)
            for name, df in incoming_tables.items()
        }
    )

    refreshed_df = panel.get_panel_table(spark, output_dir).read()
    assert_same_rows(refreshed_df, build_panel(build_feeds(existing_tables)))
    assert {row[0] for row in rows_before ^ set(collect_sorted_rows(refreshed_df))} == {
        row[0] for row in rows_before
    }


def test_refresh_rewrites_no_files_when_no_days_are_affected(spark, kept_panel):
    output_dir, existing_tables = kept_panel
    files_before = panel.get_panel_table(spark, output_dir).read().inputFiles()
    incoming_tables = {
        "da_offers": make_raw_df(spark, "da_offers", {"begin_time": "####"})
    }
    assert panel.refresh_panel(
        output_dir, "unreadable offer", existing_tables, incoming_tables
    )
    assert panel.get_panel_table(spark, output_dir).read().inputFiles() == files_before


def test_failed_refresh_resumes_without_rewriting_other_months(
    spark, tmp_path, monkeypatch
):
    source_data = generate_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "kept")
    full_tables = read_raw_tables(spark, write_source(tmp_path, source_data))
    is_late = (col("iso") == "007") & (col("unit_id") == 0)
    existing_tables = {
        **full_tables,
        "da_offers": full_tables["da_offers"].where(~is_late),
    }
    incoming_tables = {"da_offers": full_tables["da_offers"].where(is_late)}
    panel.initialize_panel(output_dir, existing_tables)
    files_before = set(panel.get_panel_table(spark, output_dir).read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(panel, "build_panel", lambda feeds: 1 / 0)
        panel.refresh_panel(output_dir, "late unit", existing_tables, incoming_tables)
    panel.refresh_panel(output_dir, "late unit", existing_tables, incoming_tables)

    refreshed_df = panel.get_panel_table(spark, output_dir).read()
    assert_same_rows(refreshed_df, build_panel(build_feeds(full_tables)))
    assert len(files_before - set(refreshed_df.inputFiles())) == 1
