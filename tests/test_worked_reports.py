"""Tests that check reports against hand-calculated results on small synthetic datasets."""

import hashlib
from datetime import date, datetime, timedelta
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.types import StructType

from gridpanel.cli import REPORTS
from gridpanel.market import FUELS
from gridpanel.models.features import MARKET_FEATURES
from gridpanel.operators.correlation import correlate_columns
from gridpanel.panel.build import PANEL_SCHEMA
from gridpanel.session import create_local_dataframe
from tests.odd_markets import make_mix_report, make_wind_report
from tests.support import collect_sorted_rows, write_source

JUNE = date(2016, 6, 1)


def timestamp_at(hour: int) -> datetime:
    return datetime(2016, 6, 9) + timedelta(hours=hour)


def expected_sample_hash(iso: str, hour: int) -> int:
    return int(
        hashlib.md5(f"7:{iso}:{timestamp_at(hour)}".encode()).hexdigest()[:8], 16
    )


def make_offer_row(unit_id: int, hour: int, *curve: tuple, **overrides) -> dict:
    row = {
        "unit_id": unit_id,
        "unit_type": 4,
        "begin_time": f"{timestamp_at(hour):%m/%d/%Y %H:%M}",
        **overrides,
    }
    for n, (price, mw) in enumerate(curve, 1):
        row |= {f"price{n}": price, f"mw{n}": mw}
    return row


def load(hour: int, forecast: float, actual: float) -> dict:
    time_fields = {
        "market_day": f"{timestamp_at(hour):%m/%d/%Y}",
        "hour_ending": str(hour % 24 + 1),
    }
    return {
        **time_fields,
        "region": "A",
        "forecast_load": forecast,
        "actual_load": actual,
    }


def make_archive_rows(hour_ending: int, *generation_mw: float) -> list[dict]:
    time_fields = {"market_date": "2015-08-05", "hour_ending": hour_ending}
    return [
        {**time_fields, "fuel_type": fuel.upper(), "mw": mw}
        for fuel, mw in zip(FUELS, generation_mw)
    ]


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture
def of_tables(spark, tmp_path):
    """Provide a function that runs a report on raw tables and returns its sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        REPORTS[name](spark, write_source(tmp_path, tables))
    )


@pytest.fixture
def of_panel(spark, monkeypatch):
    """Provide a function that runs a report on panel rows and returns its sorted rows.

    Input rows default to consecutive hours in market A.
    """

    def run_panel_report(name: str, panel_rows: list[dict]) -> list[tuple]:
        columns = StructType.fromDDL(PANEL_SCHEMA).names
        keyed_rows = [
            {"iso": "A", "timestamp": timestamp_at(n), **row}
            for n, row in enumerate(panel_rows)
        ]
        panel = create_local_dataframe(
            spark, [list(map(row.get, columns)) for row in keyed_rows], PANEL_SCHEMA
        )
        monkeypatch.setattr(
            f"{REPORTS[name].__module__}.panel_from_raw", lambda *_: panel
        )
        return collect_sorted_rows(REPORTS[name](spark, "unused"))

    return run_panel_report


def test_feature_matrix(of_panel):
    panel_rows = [
        {
            **dict.fromkeys(MARKET_FEATURES, 1),
            "wind_wavg_price": None if n == 0 else n,
            "wind_economic_max": 5 if n < 10 else None,
            "wind_economic_min": 5 if n < 9 else None,
            "wind_emergency_max": 5,
            "run_of_river_economic_max": 5,
        }
        for n in range(20)
    ]
    feature_values = {
        **dict.fromkeys(MARKET_FEATURES, 1),
        "month": 6,
        "wind_economic_max": 5,
    }
    expected = [
        (
            "A",
            timestamp_at(n),
            "test" if expected_sample_hash("A", n) < 2**30 else "train",
            n,
            *feature,
        )
        for n in range(1, 10)
        for feature in sorted({**feature_values, "hour": n}.items())
    ]
    assert {row[2] for row in expected} == {"test", "train"}
    assert of_panel("feature_matrix", panel_rows) == expected


def test_shuffle_split(of_panel):
    shuffled_hours = sorted(range(5), key=lambda hour: expected_sample_hash("A", hour))
    splits = ["test", "test", "train", "train", "train"]
    assert of_panel(
        "shuffle_split", [{}] * 5 + [{"timestamp": timestamp_at(0)}]
    ) == sorted(
        ("A", timestamp_at(hour), expected_sample_hash("A", hour), n, splits[n])
        for n, hour in enumerate(shuffled_hours)
    )


TRENDING_HOURS = [
    {"lmp": lmp, "coal": coal, "gas": 7, "wind_wavg_price": price}
    for lmp, coal, price in [
        (-5, 0, 1),
        (149.9, 1, 5),
        (20, 2, 3),
        (150, 3, 99),
        (None, 4, 99),
    ]
]


def test_trend_fits(of_panel):
    assert of_panel("trend_fits", TRENDING_HOURS) == approx_rows(
        ("coal", 3, 1.0, 2.0, 0.25),
        ("gas", 3, None, None, None),
        ("wind_wavg_price", 3, 1.0, 0.0, 1.0),
    )


def test_trend_band(of_panel):
    rows = of_panel("trend_band", TRENDING_HOURS)
    half_width = 1.96 * sqrt(6 * (1 / 3 + 1 / 2))
    assert len(rows) == 200
    assert [rows[0], rows[99], rows[199]] == approx_rows(
        ("coal", 0, 0.0, 2.0, 2 - half_width, 2 + half_width),
        ("coal", 99, 2.0, 4.0, 4 - half_width, 4 + half_width),
        ("wind_wavg_price", 99, 5.0, 5.0, 5.0, 5.0),
    )


def test_panel_preview(of_panel):
    panel_rows = [{"forecast_load": 9}] * 6 + [
        {"timestamp": timestamp_at(4)},
        {"iso": "B", "forecast_load": 1},
    ]
    assert [row[:4] for row in of_panel("panel_preview", panel_rows)] == [
        *(("A", n, timestamp_at(n), 9) for n in range(4)),
        ("A", 4, timestamp_at(4), None),
        ("B", 0, timestamp_at(7), 1),
    ]


def test_wind_share_prices(of_panel):
    panel_rows = [
        {"peak": 1, "wind_share": share, "lmp": lmp, "wind_wavg_price": price}
        for share, lmp, price in [
            (0.15, -10, 4),
            (0.19, 30, None),
            (-0.01, None, 2),
            (None, 1, 1),
        ]
    ]
    assert of_panel("wind_share_prices", panel_rows) == [
        ("A", 1, -1, 1, None, 2, 0),
        ("A", 1, 3, 2, 10, 4, 1),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    x = [1, 2, 3, 4, None, 6]
    y = [1e9 + 1, 1e9 + 5, 1e9 + 3, None, 7, 1e9 + 4]
    rows = zip(x, y, [2, 2, 2, 8, None, None], [None] * 6)
    df = create_local_dataframe(
        spark, rows, "x double, y double, z double, empty double"
    ).repartition(3)
    assert collect_sorted_rows(correlate_columns(df, df.columns)) == approx_rows(
        *(("empty", column, 0, None) for column in "xyz"),
        ("x", "y", 4, np.corrcoef([1, 2, 3, 6], [1, 5, 3, 4])[0, 1]),
        ("x", "z", 4, sqrt(0.6)),
        ("y", "z", 3, None),
    )


def test_clip_to_overlap(of_tables):
    wind_report = make_wind_report(
        [f"6/9/2016,{hour + 1},{hour}" for hour in (1, 2, 4, 5)]
    )
    assert of_tables(
        "clip_to_overlap",
        load_history=[
            load(2, 0, 20),
            load(5, 0, 50),
            {**load(0, 0, 1), "region": "North"},
        ],
        da_offers=[
            make_offer_row(1, 1, (5, 1)),
            make_offer_row(1, 4, (5, 1)),
            make_offer_row(1, 3, (5, 1), iso="no load"),
        ],
        report_files=[{"file_name": "20160609_hwd_hist.csv", "body": wind_report}],
    ) == [
        ("load", "A", timestamp_at(2), 20),
        ("offers", "A", timestamp_at(4), None),
        ("wind", "A", timestamp_at(2), 2),
        ("wind", "A", timestamp_at(4), 4),
    ]


def test_report_manifest(of_tables):
    price_rows = [
        {"report_date": date(2015, 12, 31)},
        *[{"report_date": date(2016, 1, 2)}] * 2,
    ]
    rows = of_tables("report_manifest", node_prices=price_rows)
    daily = ["da_co.csv", "rt_lmp_final.csv"]
    yearly = ["hwd_hist.csv", "rfal_hist.xls"]
    assert [row[1] for row in rows[:-1]] == [
        *(f"20151231_{name}" for name in sorted([*daily, *yearly, "sr_gfm.csv"])),
        *(f"20160101_{name}" for name in [*daily, "sr_gfm.csv"]),
        *(f"20160102_{name}" for name in sorted([*daily, *yearly])),
    ]
    assert rows[-1] == (
        "A",
        "Historical_Gen_Fuel_Mix_2015.xls",
        "mix_archive",
        date(2015, 12, 31),
    )


def test_feed_grain_check(of_tables):
    wind_report = make_wind_report(["6/9/2016,1,", "6/9/2016,1,n/a", "6/9/2016,2,5"])
    assert of_tables(
        "feed_grain_check",
        load_history=[load(0, 1, 1), load(0, 1, 1), load(0, 2, 1), load(1, 1, 1)],
        report_files=[{"file_name": "20160609_hwd_hist.csv", "body": wind_report}],
    ) == [
        ("load", "A", "A", timestamp_at(0), 3, 2),
        ("wind", "A", "", timestamp_at(0), 2, 1),
    ]


def test_mix_source_compare(of_tables):
    daily_report = make_mix_report(
        date(2015, 8, 5), [[1, 10, "", 1, 1, 1, 1], [1, 15, 4, 1, 1, 1, 1]]
    )
    assert of_tables(
        "mix_source_compare",
        report_files=[{"file_name": "20150805_sr_gfm.csv", "body": daily_report}],
        fuel_archive=[
            *make_archive_rows(1, 5, 6),
            *make_archive_rows(1, 6),
            *make_archive_rows(2, 99),
        ],
    ) == [
        ("A", date(2015, 8, 1), "coal", 2, 25, 22, 4),
        ("A", date(2015, 8, 1), "gas", 1, 4, 6, 2),
    ]


def test_monthly_fuel_shares(of_tables):
    archive_rows = [
        *make_archive_rows(1, 4, 1, 0, 0, 3, 0),
        *make_archive_rows(2, 4, 1, 0, 2, 1, 0),
        *make_archive_rows(3, 99),
    ]
    assert [
        row[2:] for row in of_tables("monthly_fuel_shares", fuel_archive=archive_rows)
    ] == [
        ("coal", 2, 8, 0.5),
        ("gas", 2, 2, 0.125),
        ("hydro", 2, 0, 0),
        ("nuclear", 2, 2, 0.125),
        ("other", 2, 0, 0),
        ("wind", 2, 4, 0.25),
    ]


NODE_PRICES = [
    {"node": "N", "lmp_type": "LMP", "he_7": -4, "he_8": 100, "he_22": 50, "he_23": 10},
    {"node": "N", "lmp_type": "LMP", "he_8": 200},
    {"node": "N", "lmp_type": "MCC", "he_8": 999},
    {"node": "H", "lmp_type": "LMP", "he_8": 140, "he_22": 80},
]


def test_peak_offpeak_prices(of_tables):
    assert of_tables("peak_offpeak_prices", node_prices=NODE_PRICES) == [
        ("A", "H", JUNE, 2, 110, None, 0, 0),
        ("A", "N", JUNE, 4, 100, 3, 1, 1),
    ]


def test_node_hub_basis(of_tables):
    assert of_tables(
        "node_hub_basis", node_prices=NODE_PRICES, price_hubs=[{"node": "H"}]
    ) == [
        ("A", "H", JUNE, 2, 110, 110, 0),
        ("A", "N", JUNE, 2, 100, 110, 20),
    ]


def test_load_forecast_accuracy(of_tables):
    history = [load(6, 5, 0), load(7, 11, 10), load(21, 13, 20)]
    assert of_tables("load_forecast_accuracy", load_history=history) == approx_rows(
        ("A", "A", JUNE, 0, 1, 5, 5, 5, None),
        ("A", "A", JUNE, 1, 2, -3, 4, 5, 0.225),
    )


def test_load_seasonal_profile(of_tables):
    trending_series = [
        load(hour, 0, 100 + 2 * hour + 24 * (hour % 24 == 18)) for hour in range(48)
    ]
    short_series = [{**row, "region": "North"} for row in trending_series[:47]]
    assert of_tables(
        "load_seasonal_profile", load_history=trending_series + short_series
    ) == approx_rows(
        *(("A", "A", hour, 1, 23.0 if hour == 18 else -1.0) for hour in range(24))
    )


def test_unit_gas_fits(of_tables):
    quotes = [
        {"quote_date": "6/9/2016", "hh_price": 2},
        {"quote_date": "6/10/2016", "hh_price": 4},
    ]
    prices = [(1, 5, 19), (1, 6, 21), (1, 24, 26), (1, 25, 999), (2, 5, 7), (2, 6, 9)]
    offers = [make_offer_row(unit, hour, (price, 1)) for unit, hour, price in prices]
    assert of_tables(
        "unit_gas_fits", gas_quotes=quotes, da_offers=[*offers, make_offer_row(3, 5)]
    ) == approx_rows(
        ("A", 1, 3, 22.0, 3.0, 14.0),
        ("A", 2, 2, 8.0, None, None),
    )


def test_owner_capacity_shares(of_tables):
    limits = [(7, 1, 10), (7, 1, 10), (7, 2, 5), (8, 3, None), (None, 4, 75)]
    offers = [
        make_offer_row(unit, 0, owner_id=owner, economic_max=mw)
        for owner, unit, mw in limits
    ]
    assert of_tables("owner_capacity_shares", da_offers=offers) == [
        ("A", JUNE, 7, 2, 3, 25, 0.25),
        ("A", JUNE, 8, 1, 1, None, None),
    ]


def test_top_priced_units(of_tables):
    offers = [
        *(make_offer_row(unit, 0, (10, 1)) for unit in range(20)),
        make_offer_row(19, 1, (30, 5), iso="B"),
    ]
    assert of_tables("top_priced_units", da_offers=[*offers, make_offer_row(0, 2)]) == [
        (4, 2016, 1, 19, 20, 2),
        *((4, 2016, unit + 2, unit, 10, 1) for unit in range(14)),
    ]


def test_offer_supply_curve(of_tables):
    offers = [
        *[make_offer_row(1, 0, (20, 300), (10, 100), (25, 200), (None, 900), (5, 0))]
        * 2,
        make_offer_row(2, 0, (15, 50), unit_type=61),
        make_offer_row(2, 0, (1, 999), received_at=datetime(2016, 6, 1)),
        make_offer_row(3, 0, (2, 999), received_at=datetime(2016, 6, 1)),
        make_offer_row(3, 0),
    ]
    assert [row[2:] for row in of_tables("offer_supply_curve", da_offers=offers)] == [
        (0, 10, 100, 0),
        (1, 15, 150, 50),
        (2, 20, 350, 50),
        (3, 25, 350, 50),
    ]
