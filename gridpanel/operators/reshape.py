"""Operators that unpivot DataFrames from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from gridpanel.functions.clock import add_hours
from gridpanel.market import HOUR_COLUMNS
from gridpanel.operators.columns import union_by_name

# Whole-stage codegen supports scans of up to 100 columns. Spark reads wider scans row by row.
_COLUMNS_PER_SCAN = 64


def unpivot_hours(
    daily_df: DataFrame, id_columns: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot ``he_1`` to ``he_24`` into 24 rows, deriving ``timestamp`` from ``report_date``.

    Null values are preserved.
    """
    exploded = posexplode(expr(f"array({', '.join(HOUR_COLUMNS)})")).alias(
        "hour", value_col
    )
    timestamp = add_hours(col("report_date"), col("hour")).alias("timestamp")
    return daily_df.select(*id_columns, "report_date", exploded).select(
        *id_columns, timestamp, value_col
    )


def _explode_non_null_cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Exploding an array of doubles is much cheaper than `unpivot`, which projects once per column.
    values = expr(f"array({', '.join(f'double(`{column}`)' for column in columns)})")
    return df.select(*id_columns, posexplode(values).alias("_index", "_cell")).dropna(
        subset="_cell"
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the numeric ``columns`` into rows of column name and value, dropping nulls."""
    column_names = expr(f"array({', '.join(map(repr, columns))})")
    return _explode_non_null_cells(df, id_columns, columns).select(
        *id_columns,
        column_names[col("_index")].alias(name),
        col("_cell").alias(value_col),
    )


def unpivot_by_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot a wide, materialized DataFrame into a ``column`` index and a non-null ``value``."""
    scans = [
        _explode_non_null_cells(
            df, [], columns[start : start + _COLUMNS_PER_SCAN]
        ).selectExpr(f"_index + {start} AS column", "double(_cell) AS value")
        for start in range(0, max(len(columns), 1), _COLUMNS_PER_SCAN)
    ]
    return union_by_name(scans)
