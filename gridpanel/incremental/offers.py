"""The offer feed table, updated incrementally with new and late-arriving offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, zeroifnull

from gridpanel.feeds.offers import OFFER_KEY, OFFERS_SCHEMA, get_valid_offers
from gridpanel.market import OFFER_LIMITS
from gridpanel.storage.versioned import VersionedTable, market_month_table, stacked

# Store the sum and count alongside each mean price, because means are not additive.
_SCHEMA = (
    f"{OFFERS_SCHEMA}, offer_count bigint, last_received_at timestamp_ntz, "
    "price_sum double, price_count bigint"
)


def get_offer_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned offer feed table under ``output``."""
    return market_month_table(spark, f"{output}/offer_feed", _SCHEMA)


def _aggregate_offer_totals(rows: DataFrame) -> DataFrame:
    """Aggregate individual offers or partial totals to one row per market, unit type and hour."""
    mean_price = try_divide(F.sum("price_sum"), F.sum("price_count"))
    additive_cols = (*OFFER_LIMITS, "offer_count", "price_sum", "price_count")
    return rows.groupBy(*OFFER_KEY).agg(
        zeroifnull(mean_price).alias("wavg_price"),
        F.max("last_received_at").alias("last_received_at"),
        *(F.sum(name).alias(name) for name in additive_cols),
    )


def upsert_offers(output: str, batch: str, da_offers: DataFrame) -> bool:
    """Merge raw offers into the hourly totals, unless the batch name has already been applied."""
    offers_df = get_valid_offers(da_offers).withColumns(
        {
            "offer_count": lit(1),
            "price_sum": col("wavg_price"),
            "price_count": isnotnull("wavg_price").cast("int"),
            "last_received_at": col("received_at"),
        }
    )
    table = get_offer_table(da_offers.sparkSession, output)
    return table.merge(
        batch, _aggregate_offer_totals(offers_df), stacked(_aggregate_offer_totals)
    )


def stored_offers(spark: SparkSession, output: str) -> DataFrame:
    """Read the current offer feed, with each row's offer count and latest received timestamp."""
    return get_offer_table(spark, output).read().drop("price_sum", "price_count")
