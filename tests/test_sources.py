"""Tests for reading landing-zone report files and staged feeds. All file contents are synthetic."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpanel.cli import main
from gridpanel.feeds.catalog import FEEDS
from gridpanel.feeds.gas import daily_gas
from gridpanel.feeds.wind import hourly_wind
from gridpanel.functions.parsing import parse_decimal
from gridpanel.panel.queries import hourly_panel
from gridpanel.plans import migration
from gridpanel.quality.queries import ingest_audit
from gridpanel.sources import stages
from gridpanel.storage.workspace import materialize
from tests.odd_markets import make_wind_report
from tests.support import collect_sorted_rows

CURVE_HEADER = ",".join(f"MW{n},Price{n}" for n in range(1, 11))
OFFER_HEADER = (
    "Unit Type,Remark,Date/Time Beginning (EST),Unit Code,Owner,"
    f"Economic Min,Economic Max,Emergency Max,{CURVE_HEADER}\r\n"
)
SOURCE_FILES = {
    "20150609_da_co.csv": (
        OFFER_HEADER + '61,"a, ""b""\r\nc",6/9/2015 0:00,1,X,0,50,60,10,-7' + "," * 18
    ),
    "20150609_da_co(1).csv": OFFER_HEADER + "4.0,,####,2,X,0, ,60" + "," * 20,
    "20150609_da_co.csv.tmp": "half a file",
    "20150609_rt_lmp_final.csv": (
        'Prices, 5" tall\n\nH,Hub,LMP,99\nIn market time\n \nNode,Type,Value,HE 2,HE 1\n'
        'H,Hub,LMP,,30.5\r\n\r\n" a,\nb ",,MCC,2,NaN\n'
    ),
    "20151231_rfal_hist.csv": (
        ",Banner\n" * 5 + ",Day,HE,Region,F,A\n,6/9/2015,1.0,A,110,100\n\n,End\n"
    ),
    "20151231_hwd_hist.csv": make_wind_report(["6/9/2015,1,25"]),
    "Historical_Gen_Fuel_Mix_2015.csv": (
        'Title\n\nFuel Type,"RT Generation (State Estimated), MW",Market Date,HourEnding\r\n'
        "COAL,1.5,2015-06-09,1\r\n"
    ),
    "Historical_Gen_Fuel_Mix_2015(1).csv": 'COAL,2,2015-06-09,1\n"A ""B""",x,,25\n',
    "gas_prices.csv": "Title\nUnit\nDate,Price\n2015-06-08,2.5\n6/10/2015,\n",
}


def write_landing_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def landed(tmp_path) -> str:
    write_landing_files(tmp_path / "landing" / "iso=A", SOURCE_FILES)
    return str(tmp_path / "landing")


def test_union_stages_drops_row_index_and_keeps_timestamp_index(spark, tmp_path):
    csv_by_feed = {
        "wind": ",wind_gen,timestamp,iso\n17,2.5,2016-03-13 02:00:00, Nø \n",
        "lmp": 'timestamp,Node,Type,lmp_type,LMP,iso\n2016-01-01 00:00:00,H,"",LMP,-1,A\n',
    }
    folders = {
        feed: write_landing_files(tmp_path / feed, {"stage.csv": text})
        for feed, text in csv_by_feed.items()
    }
    union_df = migration.union_stages(spark, folders)
    assert union_df.columns == [
        "feed",
        "iso",
        "timestamp",
        "wind_gen",
        "node",
        "node_type",
        "lmp_type",
        "lmp",
    ]
    assert collect_sorted_rows(union_df) == [
        ("lmp", "A", datetime(2016, 1, 1), None, "H", None, "LMP", -1),
        ("wind", " Nø ", datetime(2016, 3, 13, 2), 2.5, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("iso,timestamp,wind_gen,ISO", "collide: iso"),
        ("iso,timestamp", "lacks .* wind_gen"),
    ],
)
def test_read_stage_rejects_duplicate_or_missing_columns(
    spark, tmp_path, header, complaint
):
    with pytest.raises(ValueError, match=complaint):
        stages.read_stage(
            spark,
            write_landing_files(tmp_path, {"stage.csv": header}),
            FEEDS["wind"].schema,
        )


@pytest.mark.parametrize(
    ("row", "complaint"),
    [("A,June,2.5", "unreadable date: June"), ("A,6/9/2016,two", "MALFORMED")],
)
def test_read_stage_rejects_malformed_values(spark, tmp_path, row, complaint):
    folder = write_landing_files(tmp_path, {"gas.csv": f"iso,Date,hh_price\n{row}"})
    with pytest.raises(Exception, match=complaint):
        stages.read_stage(spark, folder, FEEDS["gas"].schema).collect()


def test_single_market_import_builds_panel_and_averages_duplicate_offers(
    spark, tmp_path
):
    """The 07:30 load row matches no hourly join key, and gas dates may use M/D/YYYY format."""
    hour = "2016-06-09 07:00:00"
    feeds = {
        "load.csv": (
            f",region,forecast_load,actual_load,timestamp,iso\n0,M,110,100,{hour},M\n"
            "1,M,999,999,2016-06-09 07:30:00,M"
        ),
        "wind.csv": f",wind_gen,timestamp,iso\n0,25,{hour},M",
        "lmp.csv": f"timestamp,Node,Type,lmp_type,LMP,iso\n{hour},H,Hub,LMP,30,M",
        "mix.csv": (
            f",timestamp,coal,gas,hydro,nuclear,wind,other,total,iso\n0,{hour},1,2,3,4,5,6,21,M"
        ),
        "offers.csv": (
            ",Technology,timestamp,wavg_price,Economic Max,Economic Min,Emergency Max\n"
            "0,61,06/09/2016 07:00:00,10,5,0,5\n0,61,6/9/2016 7:00,20,5,0,5"
        ),
        "gas.csv": ",Date,hh_price\n0,6/9/2016,2.5\n1,2016-06-10,2.6",
    }
    folder = write_landing_files(tmp_path / "feeds", feeds)
    panel = migration.import_feeds(
        spark, folder, str(tmp_path / "from feeds"), market="M"
    )
    assert collect_sorted_rows(panel, "iso", "wind_wavg_price", "hh_price", "peak") == [
        ("M", 15, 2.5, 1)
    ]

    exported = (
        panel.drop("iso").toPandas().dropna(axis="columns").set_index("timestamp")
    )
    exported.columns = [name.replace("_", " ").title() for name in exported.columns]
    exported.to_csv(tmp_path / "panel.csv")
    imported = migration.import_panel(
        spark, str(tmp_path / "panel.csv"), str(tmp_path), market="M"
    )
    assert imported.collect() == panel.collect()
