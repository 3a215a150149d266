"""Tests that each report with a plain SQL definition returns the same rows as that SQL."""

from functools import cache

import pytest

from gridpanel.cli import REPORTS
from gridpanel.panel.build import panel_from_raw
from gridpanel.plain_sql import find_definitions, standalone_sql
from gridpanel.storage.workspace import materialize
from tests.support import assert_same_rows, run_sql, write_source

DEFINITIONS = find_definitions()


@cache
def stored_panel(spark, source):
    return materialize(panel_from_raw(spark, source))


@pytest.fixture(autouse=True)
def analyses_share_one_panel(monkeypatch):
    """Reuse a materialized panel in downstream reports. Panel reports still rebuild it."""
    for package in ("analysis", "models", "plans"):
        monkeypatch.setattr(f"gridpanel.{package}.queries.panel_from_raw", stored_panel)


@pytest.mark.parametrize("tables", ["sample_source", "odd_source"])
@pytest.mark.parametrize("name", [name for name in REPORTS if name in DEFINITIONS])
def test_report_matches_its_sql(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    expected = run_sql(source, standalone_sql(name, DEFINITIONS))
    assert expected.num_rows
    assert_same_rows(REPORTS[name](spark, source), expected)


@pytest.mark.parametrize(
    "name", ["offer_pivot", "panel_gaps", "shuffle_split", "panel_describe"]
)
def test_report_matches_its_sql_on_empty_tables(spark, tmp_path, name):
    source = write_source(tmp_path, {})
    expected = run_sql(source, standalone_sql(name, DEFINITIONS))
    assert_same_rows(REPORTS[name](spark, source), expected)
