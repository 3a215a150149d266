"""Tests for field parsers, market time functions and measures against hand-computed results."""

import csv
import io
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridpanel.functions import clock, measures, parsing
from gridpanel.session import create_local_dataframe
from tests.support import make_raw_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    column = "value" if column_fn is parsing.parse_us_time else col("value")
    return df.select(column_fn(column)).toArrow().column(0).to_pylist()


PARSER_CASES = {
    parsing.parse_us_date: (
        {
            "06/09/2016": date(2016, 6, 9),
            " 6/9/2016\t": date(2016, 6, 9),
            "2/29/2016": date(2016, 2, 29),
        },
        [
            "2/29/2015",
            "13/45/2015",
            "6/9/16",
            "6/9/20160",
            "6/9/0000",
            "6/9/2016 x",
            "2016-06-09",
        ],
    ),
    parsing.parse_iso_date: (
        {" 2015-06-09 ": date(2015, 6, 9), "1500-01-01": date(1500, 1, 1)},
        ["2015", "2015-6-9", "2015-06-31", "2015-06-09T00", "Market Date"],
    ),
    parsing.parse_date_key: (
        {"20160609": date(2016, 6, 9)},
        ["20161301", "2016069", "notes.tx"],
    ),
    parsing.parse_us_time: (
        {
            "06/09/2016 07:00:00": datetime(2016, 6, 9, 7),
            " 6/9/2016 7:00 ": datetime(2016, 6, 9, 7),
            "3/13/2016 2:30:5": datetime(2016, 3, 13, 2, 30, 5),
        },
        [
            "6/9/2016",
            "6/9/2016 24:00",
            "6/9/2016 7:60",
            "6/9/2016 7:00:60",
            "6/9/2016 7:00 PM",
        ],
    ),
    parsing.parse_hour_ending: (
        {"1": 1, "07": 7, " 7.0 ": 7, "10": 10, "24.00": 24},
        ["0", "25", "-1", "7.5", "7d", "HE 7", "99999999999"],
    ),
    parsing.parse_decimal: (
        {" 1880.44 ": 1880.44, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0},
        ["NaN", "inf", "Infinity", "1e999", "1.5d", "0x10", "1,000", "#N/A", "."],
    ),
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_valid_formats_and_return_null_otherwise(spark, reader):
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    assert evaluate(spark, reader, valid_cases) == list(valid_cases.values())
    assert set(evaluate(spark, reader, [*invalid_inputs, None, "", " ", "a\nb"])) == {
        None
    }


def test_fixed_width_timestamp_parsing_matches_pattern_parsing(spark):
    template = "06/09/2016 07:00:00"
    inputs = [
        template[:offset] + "".join(typo) + template[offset + len(typo) :]
        for offset in range(len(template) - 1)
        for typo in [*product("039 /:-+T.Z", repeat=2), "0000"]
    ]
    df = create_local_dataframe(
        spark, [(text, f"{text} ") for text in inputs], "bare string, spaced string"
    )
    parsed_rows = df.select(
        parsing.parse_us_time("bare"), parsing.parse_us_time("spaced")
    ).collect()
    assert all(bare == spaced for bare, spaced in parsed_rows)
    assert any(bare for bare, _ in parsed_rows)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a1,". ', max_size=6), min_size=2, max_size=6),
        min_size=40,
        max_size=60,
    )
)
def test_csv_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, parsing.csv_cells, buffer.getvalue().splitlines()) == records


def test_malformed_quotes_do_not_shift_csv_fields(spark):
    lines = ['5" tall, 7 ,c', 'a,"7"\r', 'a,"open,c']
    expected = [['5" tall', " 7 ", "c"], ["a", "7\r"], ["a", "open,c"]]
    assert evaluate(spark, parsing.csv_cells, lines) == expected


def test_hour_conversions_ignore_daylight_saving_gap(spark):
    hour_starts = evaluate(
        spark,
        lambda hour: clock.hour_start(lit(date(2016, 3, 13)), hour),
        [1, 3, 24],
        "int",
    )
    assert hour_starts == [datetime(2016, 3, 13, hour) for hour in (0, 2, 23)]

    timestamps = [*hour_starts, datetime(1969, 12, 31, 23)]
    epoch_hours = evaluate(spark, clock.hour_number, timestamps, "timestamp_ntz")
    assert (
        epoch_hours[1] - epoch_hours[0],
        epoch_hours[2] - epoch_hours[0],
        epoch_hours[3],
    ) == (2, 23, -1)
    assert evaluate(spark, clock.from_hour_number, epoch_hours, "int") == timestamps


def test_peak_flag_covers_hours_7_through_21(spark):
    timestamps = [datetime(2016, 6, 5, hour) for hour in (0, 6, 7, 21, 22)]
    assert evaluate(spark, clock.peak_flag, timestamps, "timestamp_ntz") == [
        0,
        0,
        1,
        1,
        0,
    ]


def test_offer_price_weights_segments_by_mw(spark):
    offers_df = make_raw_df(
        spark,
        "da_offers",
        {"price1": 10, "mw1": 100, "price10": 20, "mw10": 300},
        {"mw1": 100, "price2": 20, "mw2": 100, "price3": 999},
        {"price1": 10, "mw1": 5, "mw2": -5},
        {},
    )
    metrics_df = offers_df.select(
        measures.offer_price(), measures.offered_mw(), measures.segment_count()
    )
    assert metrics_df.collect() == [
        (17.5, 400, 2),
        (10, 200, 2),
        (None, 0, 2),
        (None, 0, 0),
    ]
