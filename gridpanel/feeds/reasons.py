"""Validation failure reasons for raw rows and reports that are excluded from a feed.

Every feed has a ``check_*`` or ``validate_*`` step that keeps all raw rows and adds a ``reason``.
The feed, its skipped-input report, the audit and the quarantine all use this column. A feed's
``account_for_*`` step produces the first two in a single scan, returning the feed's rows together
with the skipped rows and their source ``report``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

OK = "ok"


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first failure condition that a row matches, or ``ok``."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()), lit(OK))


def is_valid() -> Column:
    """Return whether a row passed validation."""
    return col("reason") == OK


def report_if_skipped(report: Column) -> Column:
    """Return ``report`` for invalid rows and null otherwise, so valid rows group across reports."""
    return when(~is_valid(), report).alias("report")


def raw_row_count(validated_df: DataFrame) -> Column:
    """Return the number of raw rows each row represents: ``copies`` if pre-aggregated, else 1."""
    return col("copies") if "copies" in validated_df.columns else lit(1)


def count_valid(validated_df: DataFrame) -> Column:
    """Return an aggregate expression that counts valid raw rows as ``usable_rows``."""
    return F.sum(when(is_valid(), raw_row_count(validated_df)).otherwise(0)).alias(
        "usable_rows"
    )


def count_skipped(validated_df: DataFrame, report_col: str = "report") -> DataFrame:
    """Count skipped rows per market, report and failure reason.

    A report that cannot be parsed at all counts as one row.
    """
    return (
        validated_df.where(~is_valid())
        .groupBy("iso", col(report_col).alias("report"), "reason")
        .agg(F.sum(raw_row_count(validated_df)).alias("skipped"))
    )
