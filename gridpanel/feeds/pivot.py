"""Dynamic pivot of the offer feed, with columns for the technologies found in the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridpanel.feeds.offers import offer_column_exprs, offer_column, pack_offers
from gridpanel.market import HOUR_KEY, OFFER_MEASURES
from gridpanel.operators.reshape import unpivot_by_index
from gridpanel.storage.workspace import materialize


def pivot_offers(offers: DataFrame) -> DataFrame:
    """Pivot offers to one row per market and hour, with a column per technology and measure.

    All-null columns are omitted, and unknown unit types are included. Like Spark's built-in pivot,
    this raises an error if the number of unit types exceeds ``spark.sql.pivotMaxValues``.
    """
    offers = materialize(offers)
    max_values = int(offers.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    non_null_counts_df = offers.groupBy("unit_type").agg(
        *(count(name).alias(name) for name in OFFER_MEASURES)
    )
    unit_type_counts = non_null_counts_df.orderBy("unit_type").take(max_values + 1)
    if len(unit_type_counts) > max_values:
        raise ValueError(
            f"more than {max_values} unit types; raise spark.sql.pivotMaxValues to go on"
        )

    unit_types = [counts.unit_type for counts in unit_type_counts]
    column_exprs = offer_column_exprs(unit_types)
    select_exprs = [
        column_exprs[offer_column(counts.unit_type, measure)]
        for counts in unit_type_counts
        for measure in OFFER_MEASURES
        if counts[measure]
    ]
    return pack_offers(offers, unit_types).selectExpr(*HOUR_KEY, *select_exprs)


def column_totals(wide_df: DataFrame) -> DataFrame:
    """Compute the non-null count, null count and sum of each measure in a stored wide table."""
    measures = [name for name in wide_df.columns if name not in HOUR_KEY]
    grouped = unpivot_by_index(wide_df, measures).groupBy("column")
    return grouped.agg(
        lit(measures).cast("array<string>")[col("column")].alias("column_name"),
        count("*").alias("filled_rows"),
        (wide_df.count() - count("*")).alias("null_rows"),
        F.sum("value").alias("value_sum"),
    ).drop("column")
