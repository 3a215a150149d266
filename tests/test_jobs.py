"""End-to-end tests for job outputs, resume behavior and the CLI."""

from pathlib import Path

import pytest

from gridpanel import cli
from gridpanel.plain_sql import find_definitions, standalone_sql
from gridpanel.plans import queries, study
from gridpanel.quality.queries import row_quarantine
from gridpanel.sources.raw import read_raw
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_source


def test_time_series_report_summarises_stored_model(spark, tiny_source, tmp_path):
    summary = queries.time_series_report(spark, tiny_source, str(tmp_path)).first()
    estimates = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/armax_fit"), "term", "estimate"
        )
    )
    assert summary.theta == estimates["ma1"]
    for name in ("seasonal_decompose", "time_split_series"):
        expected = run_sql(tiny_source, standalone_sql(name, find_definitions()))
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)


def test_study_completes_on_empty_tables(spark, tmp_path):
    stages_df = study.run_study(
        spark, write_source(tmp_path, {}), str(tmp_path / "study")
    )
    assert [stage.row_count for stage in stages_df.collect()] == [0, 0, 6, 12, 0]


def test_quarantined_rows_are_unchanged(spark, odd_source, tmp_path):
    row_quarantine(spark, odd_source, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/load_history")
    assert set(collect_sorted_rows(quarantined_df, "reason")) == {
        ("bad_date",),
        ("bad_hour",),
        ("missing_value",),
    }
    assert (
        quarantined_df.drop("reason")
        .exceptAll(read_raw(spark, odd_source, "load_history"))
        .isEmpty()
    )


def test_cli_writes_and_prints_report(spark, tiny_source, tmp_path, capsys):
    cli.main(["report", "gas_price_feed", tiny_source, str(tmp_path)])
    assert "hh_price" in capsys.readouterr().out
    assert (tmp_path / "gas" / "_SUCCESS").exists()
    assert (tmp_path / "reports" / "gas_price_feed" / "_SUCCESS").exists()
