"""Read externally staged CSV feeds and panels, handling index columns and differing formats."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from gridpanel.functions.parsing import parse_us_date, parse_us_time
from gridpanel.sources.csv_tables import read_csv_by_name

# Maps snake-cased headers in staged files to the feeds' canonical column names.
STAGE_RENAMES = {"type": "node_type", "technology": "unit_type"}


def _parse_timestamp(name: str) -> Column:
    """Parse an ISO or US date or timestamp. Raise on other text to avoid silently losing rows."""
    text = col(name)
    parse_error = when(
        text != "", raise_error(concat(lit(f"unreadable {name}: "), text))
    )
    midnight = parse_us_date(text).cast("timestamp_ntz")
    return coalesce(
        text.try_cast("timestamp_ntz"), parse_us_time(name), midnight, parse_error
    )


def read_stage(
    spark: SparkSession,
    path: str,
    schema: str,
    market: str | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Read a staged file or folder with the given schema.

    A row-number index is dropped, while a timestamp index is kept. Missing ``optional`` columns
    are filled with null. If ``market`` is given, the ``iso`` column is optional and defaults to it.
    Dates and timestamps may be in ISO (year-first) or US (month-first) format.
    """
    read_schema = re.sub(
        r"\b(timestamp|date) (timestamp_ntz|date)\b", r"\1 string", schema
    )
    optional_columns = [*optional, "iso"] if market else optional
    df = read_csv_by_name(
        spark, path, read_schema, STAGE_RENAMES, optional=optional_columns
    )
    dtypes = {"timestamp": "timestamp_ntz", "date": "date"}
    time_exprs = {
        name: _parse_timestamp(name).cast(dtypes[name])
        for name in dtypes.keys() & df.columns
    }
    return df.withColumns({**time_exprs, "iso": coalesce("iso", lit(market))})
