"""Helpers for building small test tables and comparing results."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridpanel.session import create_local_dataframe
from gridpanel.sources.raw import RAW_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Defaults for non-nullable raw columns that a test does not set.
_REQUIRED_COLUMN_DEFAULTS = {
    "iso": "A",
    "report_date": date(2016, 6, 9),
    "received_at": datetime(2016, 6, 10),
    "unit_id": 1,
    "archive_year": 2015,
    "sheet": "2015",
}


def make_raw_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build a raw Arrow table from dicts, filling omitted columns with defaults or nulls."""
    columns = [
        column.replace("`", "").split() for column in RAW_SCHEMAS[name].split(", ")
    ]
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    filled_rows = [
        {**_REQUIRED_COLUMN_DEFAULTS, "file_id": index, **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def make_raw_df(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a raw table with `make_raw_arrow_table` and return it as a Spark DataFrame."""
    values = [
        tuple(row.values()) for row in make_raw_arrow_table(name, rows).to_pylist()
    ]
    return create_local_dataframe(spark, values, RAW_SCHEMAS[name])


def write_source(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all seven raw tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_raw_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a source folder."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
        )
    return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns rounded to seven decimal places."""
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_columns + float_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
