"""Market measures, as expressions over the standard column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from gridpanel.market import FUELS, OFFER_SEGMENTS


def _sum_over_segments(expr_template: str) -> Column:
    return expr(" + ".join(expr_template.format(n=n) for n in OFFER_SEGMENTS))


def offered_mw() -> Column:
    """Sum the MW of an offer's segments as reported, treating nulls as 0."""
    return _sum_over_segments("coalesce(mw{n}, 0)")


def segment_count() -> Column:
    """Count an offer's segments with non-null MW."""
    return _sum_over_segments("int(mw{n} IS NOT NULL)")


def offer_price() -> Column:
    """Return an offer's capacity-weighted price, or null if total MW is 0. Null inputs count as 0."""
    return try_divide(_sum_over_segments("coalesce(price{n} * mw{n}, 0)"), offered_mw())


def generation_total() -> Column:
    """Return total generation across all six fuels, or null if any of them is null."""
    return expr(" + ".join(FUELS))


def forecast_error() -> Column:
    """Return forecast minus actual load. Positive values indicate an over-forecast."""
    return col("forecast_load") - col("actual_load")


def wind_share() -> Column:
    """Return wind generation as a fraction of actual load, or null if the load is zero or null."""
    return try_divide("wind_gen", "actual_load")
