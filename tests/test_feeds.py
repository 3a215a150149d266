"""Test each feed's transformations against hand-computed results, using synthetic reports."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from gridpanel.feeds import gas, load, mix, offers, prices, wind
from gridpanel.feeds.catalog import FEEDS, build_feeds, publish_feed
from gridpanel.feeds.pivot import pivot_offers
from gridpanel.feeds.reasons import count_skipped
from gridpanel.market import FUELS
from gridpanel.panel.build import PANEL_SCHEMA, build_panel
from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import read_raw_tables
from tests.odd_markets import make_mix_report, make_wind_report
from tests.support import make_raw_df, collect_sorted_rows, write_source

LOAD_ROW = {
    "market_day": "6/9/2016",
    "hour_ending": "1",
    "region": "A",
    "forecast_load": 2,
    "actual_load": 1,
}
OFFER_ROW = {"unit_type": 61, "begin_time": "06/09/2016 07:00:00"}


def make_mix_file_row(
    day: date, *lines: list, layout_of: date | None = None, **overrides
) -> dict:
    body = make_mix_report(layout_of or day, list(lines))
    return {"file_name": f"{day:%Y%m%d}_sr_gfm.csv", "body": body, **overrides}


def test_feeds_and_panel_match_declared_schemas(spark, odd_source):
    feeds = build_feeds(read_raw_tables(spark, odd_source))
    for name, feed in FEEDS.items():
        assert (
            feeds[name].dtypes == create_local_dataframe(spark, [], feed.schema).dtypes
        )
    assert (
        build_panel(feeds).dtypes
        == create_local_dataframe(spark, [], PANEL_SCHEMA).dtypes
    )


def test_uses_latest_load_report_per_year_even_if_invalid(spark):
    history_df = make_raw_df(
        spark,
        "load_history",
        {
            **LOAD_ROW,
            "report_date": date(2015, 12, 31),
            "market_day": "12/31/2015",
            "hour_ending": "24.0",
        },
        {**LOAD_ROW, "report_date": date(2016, 6, 9)},
        {**LOAD_ROW, "report_date": date(2016, 6, 10), "actual_load": None},
    )
    assert collect_sorted_rows(load.hourly_load(history_df)) == [
        ("A", datetime(2015, 12, 31, 23), "A", 2, 1)
    ]
    assert collect_sorted_rows(count_skipped(load.account_for_load(history_df))) == [
        ("A", "20160610_rfal_hist.xls", "missing_value", 1)
    ]


def test_parses_wind_lines_by_position_and_reports_errors(spark):
    lines = [
        "6/9/2016,1, 5.5 ",
        "6/9/2016,2,n/a",
        "6/9/2016,3",
        "6/9/2016,25,1",
        "6/31/2016,4,1",
    ]
    files_df = make_raw_df(
        spark,
        "report_files",
        {
            "file_name": "20160609_hwd_hist.csv",
            "body": make_wind_report(["6/9/2016,1,999"]),
        },
        {"file_name": "20160609_hwd_hist.csv", "body": make_wind_report(lines, "\r\n")},
        {
            "file_name": "20151230_hwd_hist.csv",
            "body": make_wind_report(["6/9/2015,1,1"]),
        },
        {"file_name": "20151231_hwd_hist.csv", "body": None},
    )
    assert collect_sorted_rows(wind.hourly_wind(files_df)) == [
        ("A", datetime(2016, 6, 9, 0), 5.5),
        ("A", datetime(2016, 6, 9, 1), None),
    ]
    assert collect_sorted_rows(
        count_skipped(wind.account_for_wind(files_df)), "report", "reason"
    ) == [
        ("20151231_hwd_hist.csv", "no_data"),
        ("20160609_hwd_hist.csv", "bad_cell_count"),
        ("20160609_hwd_hist.csv", "bad_date"),
        ("20160609_hwd_hist.csv", "bad_hour"),
    ]


def test_duplicate_hub_yields_24_hourly_rows_including_nulls(spark):
    node_components = [
        ("H", "LMP"),
        ("H", "MCC"),
        ("h", "LMP"),
        ("H ", "LMP"),
        (None, "LMP"),
    ]
    node_prices_df = make_raw_df(
        spark,
        "node_prices",
        *(
            {"node": node, "lmp_type": lmp_type, "he_24": -3}
            for node, lmp_type in node_components
        ),
    )
    hourly_prices = collect_sorted_rows(
        prices.hourly_hub_prices(
            node_prices_df,
            make_raw_df(spark, "price_hubs", {"node": "H"}, {"node": "H"}),
        ),
        "timestamp",
        "lmp",
    )
    assert hourly_prices == [
        (datetime(2016, 6, 9, hour), -3 if hour == 23 else None) for hour in range(24)
    ]


def test_hourly_price_is_unweighted_mean_of_offers_or_zero_if_unpriced(spark):
    offers_df = make_raw_df(
        spark,
        "da_offers",
        {
            **OFFER_ROW,
            "price1": 10,
            "mw1": 100,
            "price2": 20,
            "mw2": 300,
            "economic_max": 5,
        },
        {
            **OFFER_ROW,
            "begin_time": "6/9/2016 7:00",
            "mw1": 100,
            "price2": 20,
            "mw2": 100,
        },
        {**OFFER_ROW, "economic_max": 7},
        {**OFFER_ROW, "unit_type": 7},
        {**OFFER_ROW, "unit_type": None},
    )
    hourly_df = offers.hourly_offers(offers_df)
    actual = collect_sorted_rows(
        offers.with_technology_name(hourly_df),
        "technology",
        "wavg_price",
        "economic_max",
    )
    assert actual == [("7", 0, None), ("Wind", 13.75, 12)]
    assert pivot_offers(hourly_df).drop("iso", "timestamp").first().asDict() == {
        "7_wavg_price": 0,
        "wind_wavg_price": 13.75,
        "wind_economic_max": 12,
    }


def test_pivot_raises_when_unit_types_exceed_pivot_max_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    offers_df = make_raw_df(
        session, "da_offers", *({**OFFER_ROW, "unit_type": code} for code in range(3))
    )
    with pytest.raises(ValueError, match="pivotMaxValues"):
        pivot_offers(offers.hourly_offers(offers_df))


def test_mix_layout_is_selected_by_date_and_can_be_overridden(spark):
    old_layout_date = date(2016, 1, 3)
    new_layout_date = date(2016, 1, 4)
    line = [1, 1, 2, 3, 4, 5, 6]
    files_df = make_raw_df(
        spark,
        "report_files",
        make_mix_file_row(old_layout_date, line),
        make_mix_file_row(
            new_layout_date,
            body=make_mix_report(
                new_layout_date, [line[:-1]], [fuel.upper() for fuel in reversed(FUELS)]
            ),
        ),
        make_mix_file_row(date(2016, 1, 5), line, layout_of=old_layout_date),
    )
    assert collect_sorted_rows(mix.scan_daily_mix(files_df)) == [
        ("A", datetime(2016, 1, 3), 1, 2, 3, 4, 5, 6),
        ("A", datetime(2016, 1, 4), None, 5, 4, 3, 2, 1),
    ]
    skipped_df = count_skipped(
        mix.account_for_mix(files_df, make_raw_df(spark, "fuel_archive"))
    )
    assert collect_sorted_rows(skipped_df) == [
        ("A", "20160105_sr_gfm.csv", "bad_header", 1)
    ]

    custom_layouts = [mix.MixLayout(new_layout_date, header_line=8, first_fuel_cell=34)]
    rescanned_df = mix.scan_daily_mix(files_df, custom_layouts)
    assert collect_sorted_rows(rescanned_df, "timestamp") == [(datetime(2016, 1, 5),)]


def test_daily_mix_overrides_archive_except_on_trial_and_last_days(spark):
    days = [date(2015, 7, 31), date(2015, 8, 1), date(2015, 8, 2)]
    files_df = make_raw_df(
        spark,
        "report_files",
        *(make_mix_file_row(day, [1, 9, "", 9, 9, 9, 9]) for day in days),
    )
    archive_rows = [
        {
            "market_date": str(day),
            "hour_ending": hour,
            "fuel_type": fuel.upper(),
            "mw": 1,
            "sheet": fuel,
        }
        for day, hour in [
            (days[0], 1),
            (days[1], 1),
            (days[1], 2),
            (days[2], 1),
            (date(2016, 1, 1), 1),
        ]
        for fuel in FUELS
    ]
    combined_df = mix.hourly_mix(
        files_df, make_raw_df(spark, "fuel_archive", *archive_rows)
    )
    assert collect_sorted_rows(combined_df, "timestamp", "coal", "total") == [
        (datetime(2015, 7, 31), 1, 6),
        (datetime(2015, 8, 1), 9, None),
        (datetime(2015, 8, 1, 1), 1, 6),
        (datetime(2015, 8, 2), 1, 6),
    ]


def test_latest_received_gas_quote_is_forward_filled_over_weekend(spark):
    quotes_df = make_raw_df(
        spark,
        "gas_quotes",
        {
            "quote_date": "2016-03-11",
            "hh_price": 9,
            "received_at": datetime(2016, 3, 11),
        },
        {"quote_date": "3/11/2016", "hh_price": 2},
        {"quote_date": "03/11/2016", "hh_price": None},
        {"quote_date": "2016-03-14", "hh_price": 3},
        {"quote_date": "Date"},
    )
    hourly_prices = collect_sorted_rows(
        gas.forward_fill_gas_prices(gas.daily_gas(quotes_df)), "timestamp", "hh_price"
    )
    assert [price for _, price in hourly_prices] == [2] * 72 + [3]
    assert hourly_prices[-1][0] == datetime(2016, 3, 14)


def test_publish_feed_overwrites_output_and_reports_skipped_rows(
    spark, tmp_path, caplog
):
    source = write_source(
        tmp_path, {"load_history": [LOAD_ROW, {**LOAD_ROW, "hour_ending": "0"}]}
    )
    output = str(tmp_path / "feeds")
    with caplog.at_level(logging.WARNING):
        publish_feed(spark, "load", source, output)
    assert publish_feed(spark, "load", source, output).count() == 1

    [csv_path] = Path(output, "load").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "iso,timestamp,region,forecast_load,actual_load",
        "A,2016-06-09 00:00:00,A,2.0,1.0",
    ]
    assert "load: skipped 1 " in caplog.text
    skipped_df = spark.read.parquet(f"{output}/skipped/load")
    assert collect_sorted_rows(skipped_df, "reason", "skipped") == [("bad_hour", 1)]


def test_skipped_offers_prices_quotes_and_archive_rows_are_counted(spark):
    def collect_skipped_counts(feed_name: str, *tables) -> list[tuple]:
        return collect_sorted_rows(
            count_skipped(FEEDS[feed_name].account(*tables)).drop("iso")
        )

    timestamped_row = {"begin_time": "6/9/2016 7:00"}
    assert collect_skipped_counts(
        "offers",
        make_raw_df(
            spark,
            "da_offers",
            {},
            {},
            timestamped_row,
            {**timestamped_row, "unit_type": 4},
        ),
    ) == [
        ("20160609_da_co.csv", "bad_date", 2),
        ("20160609_da_co.csv", "missing_value", 1),
    ]
    node_prices_df = make_raw_df(
        spark, "node_prices", {}, {"node": "H"}, {"node": "H", "lmp_type": "MCC"}
    )
    hubs_df = make_raw_df(spark, "price_hubs", {"node": "H"}, {"node": "H"})
    assert collect_skipped_counts("lmp", node_prices_df, hubs_df) == [
        ("20160609_rt_lmp_final.csv", "missing_value", 2)
    ]
    quotes_df = make_raw_df(
        spark, "gas_quotes", {}, {"quote_date": "Date"}, {"quote_date": "6/9/2016"}
    )
    assert collect_skipped_counts("gas", quotes_df) == [
        ("gas price sheet", "bad_date", 2)
    ]
    days = (None, None, "?", "2015-06-09")
    archive_df = make_raw_df(
        spark, "fuel_archive", *({"market_date": day} for day in days)
    )
    assert collect_skipped_counts(
        "mix", make_raw_df(spark, "report_files"), archive_df
    ) == [
        ("Historical_Gen_Fuel_Mix_2015.xls", "bad_date", 3),
        ("Historical_Gen_Fuel_Mix_2015.xls", "bad_hour", 1),
    ]
