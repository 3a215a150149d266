"""Tests for table storage: lossless CSV, the shared workspace and exactly-once batch merges."""

import gzip
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from gridpanel.functions.clock import Period
from gridpanel.plans.study import run_study
from gridpanel.session import run_concurrently, create_local_dataframe
from gridpanel.storage import files, workspace
from gridpanel.storage.monthly import MonthlyTable
from gridpanel.storage.tables import save_csv
from gridpanel.storage.versioned import VersionedTable, stacked, superseded_folders
from tests.support import collect_sorted_rows

SCHEMA = "key int, total bigint"


@stacked
def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), SCHEMA, floor(col("key") / 10))
    assert table.read().isEmpty()
    table.merge(
        "first", create_local_dataframe(spark, [(1, 5), (11, 7)], SCHEMA), add_up
    )
    return table


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        "#hash",
        "Côte Δ",
        '""',
    ]
    rows = [
        (text, datetime(2016, 3, 13, 2, 0, 1), 0.1 + index / 3)
        for index, text in enumerate(texts)
    ]
    input_df = create_local_dataframe(
        spark, [*rows, ("x", None, None)], "text string, at timestamp_ntz, value double"
    )
    assert collect_sorted_rows(
        save_csv(input_df, str(tmp_path), "table")
    ) == collect_sorted_rows(input_df)


def test_save_csv_overwrites_table_but_not_unrelated_files(spark, tmp_path):
    save_csv(spark.range(5), str(tmp_path), "table")
    assert save_csv(spark.range(2), str(tmp_path), "table").count() == 2
    (tmp_path / "table" / "notes.txt").write_text("keep me")
    for name in ("table", "table/notes.txt"):
        with pytest.raises(FileExistsError):
            save_csv(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "table" / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    def make_fake_session(master, folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={workspace.SHARED_FOLDER_SETTING: folder}, sparkContext=context
        )

    assert (
        workspace.shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session("yarn", None))
    [file_path, *_] = workspace.materialize(spark.range(3)).inputFiles()
    assert workspace.shared_folder(spark).removeprefix("file:") in file_path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            workspace.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            run_concurrently(spark, {"thread": write_scratch_file})["thread"],
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("as_csv", [False, True])
def test_period_overwrite_preserves_other_days_and_months(spark, tmp_path, as_csv):
    def make_rows(value: str, *days: tuple[int, int]) -> list[tuple]:
        return [(date(2016, *day), value) for day in days]

    schema = "day date, value string"
    table = MonthlyTable(spark, str(tmp_path), "t", schema, "day", ["day"], as_csv)
    old_rows = [
        (None, "old"),
        *make_rows("old", (1, 5), (2, 9), (2, 10), (3, 1), (4, 3)),
    ]
    table.save(create_local_dataframe(spark, old_rows, schema))
    january_files = list(tmp_path.glob("t/year_month=201601/*"))

    new_df = create_local_dataframe(
        spark, make_rows("new", (2, 9), (2, 11), (4, 2)), schema
    )
    for _ in range(2):
        saved_df = table.save(new_df, Period(date(2016, 2, 10), date(2016, 4, 2)))
        assert collect_sorted_rows(saved_df) == [
            *old_rows[:3],
            *make_rows("new", (2, 11), (4, 2)),
            old_rows[-1],
        ]
    assert january_files == list(tmp_path.glob("t/year_month=201601/*")) != []
    assert (
        collect_sorted_rows(table.read(Period(last=date(2016, 2, 9)))) == old_rows[1:3]
    )


def test_first_period_overwrite_converts_unpartitioned_table_to_monthly(
    spark, tmp_path
):
    schema = "day date, value int"
    january = date(2016, 1, 5)
    march = date(2016, 3, 1)
    save_csv(
        create_local_dataframe(spark, [(january, 1), (march, 1)], schema),
        str(tmp_path),
        "t",
    )
    table = MonthlyTable(spark, str(tmp_path), "t", schema, "day", as_csv=True)
    saved_df = table.save(
        create_local_dataframe(spark, [(march, 2)], schema), Period(march)
    )
    assert collect_sorted_rows(saved_df) == [(january, 1), (march, 2)]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/note", "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "première"


def test_count_sequential_files(spark, tmp_path):
    for count in range(10):
        assert (
            files.count_sequential_files(spark, lambda index: f"{tmp_path}/{index}")
            == count
        )
        (tmp_path / str(count)).touch()


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    changes = create_local_dataframe(spark, [(1, 1), (21, 2)], SCHEMA)
    assert table.merge("second", changes, add_up)
    assert not table.merge("second", changes, add_up)
    assert table.merge("empty", changes.limit(0), add_up)
    assert not table.merge("first", changes, add_up)

    assert table.applied_batches() == ["first", "second", "empty"]
    assert collect_sorted_rows(table.read()) == [(1, 6), (11, 7), (21, 2)]
    assert collect_sorted_rows(snapshot_df) == [(1, 5), (11, 7)]
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1
    old_partition, staged_partition = map(Path, superseded_folders(spark, table.folder))
    assert old_partition.name == staged_partition.name == "part=0"


def test_failure_before_commit_leaves_table_unchanged_and_allows_retry(spark, table):
    changes = create_local_dataframe(spark, [(1, 1)], SCHEMA)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        table.merge("second", changes, add_up)
    assert collect_sorted_rows(table.read()) == [(1, 5), (11, 7)]
    assert table.merge("second", changes, add_up)
    assert collect_sorted_rows(table.read()) == [(1, 6), (11, 7)]


def test_concurrent_write_conflict_aborts_commit(spark, table):
    changes = create_local_dataframe(spark, [(1, 1)], SCHEMA)

    def combine_with_concurrent_commit(existing_df, staged_df):
        table.merge("other: 1/2", changes, add_up)
        return add_up(existing_df, staged_df)

    with pytest.raises(FileExistsError):
        table.merge("slow", changes, combine_with_concurrent_commit)
    assert table.merge("slow", changes, add_up)
    assert table.holds("other: 1/2")
    assert collect_sorted_rows(table.read()) == [(1, 7), (11, 7)]


def test_merge_can_empty_partition_but_not_move_rows_across_partitions(spark, table):
    changes = create_local_dataframe(spark, [(1, 0)], SCHEMA)
    with pytest.raises(ValueError, match="moved rows"):
        table.merge(
            "stray",
            changes,
            lambda existing_df, _: existing_df.withColumn("key", lit(11)),
        )
    table.merge("clear", changes.limit(0), lambda _, changes: changes, also=["0"])
    assert collect_sorted_rows(table.read()) == [(11, 7)]


def test_large_month_partition_is_split_into_files_of_bounded_size(spark, tmp_path):
    row_count = 200 * spark.sparkContext.defaultParallelism
    rows = spark.range(row_count).selectExpr(
        "string(id) AS iso", "DATE '2016-06-09' AS day"
    )
    table_options = {"order": ["day"], "as_csv": True, "rows_per_task": 100}
    table = MonthlyTable(
        spark, str(tmp_path), "days", "iso string, day date", "day", **table_options
    )
    saved_df = table.save(rows)
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(rows)
    rows_per_file = (
        saved_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(collect_sorted_rows(rows_per_file, "count")) < (150,)
