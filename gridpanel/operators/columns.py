"""Helpers to normalize, validate, select and add columns, and to union DataFrames by name."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def snake_case(name: str) -> str:
    """Lowercase a name and replace each run of non-alphanumeric characters with an underscore."""
    return re.sub(r"[\W_]+", "_", name.lower())


def require_distinct(names: Iterable[str]) -> None:
    """Raise ValueError if any column name is duplicated."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ValueError if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def normalized_names(
    names: Iterable[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Convert names to snake case, then apply ``renames``. Raise ValueError on collisions."""
    normalized = [(renames or {}).get(name, name) for name in map(snake_case, names)]
    require_distinct(normalized)
    return normalized


def match_columns(
    names: Iterable[str], pattern: str, without: Iterable[str] = ()
) -> list[str]:
    """Return the names containing a match for the regex, excluding those in ``without``."""
    excluded = set(without)
    return [name for name in names if re.search(pattern, name) and name not in excluded]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter and join condition that uses it.
    Wrapping the columns in a single-row generator acts as an optimizer barrier.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_by_name`, prepending a column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
