"""Day-ahead offers, aggregated from individual units to price and capacity per unit type and hour."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    try_element_at,
    when,
    zeroifnull,
)

from gridpanel.feeds.reasons import first_failure_reason, report_if_skipped, is_valid
from gridpanel.functions.measures import offer_price, offered_mw
from gridpanel.functions.parsing import parse_us_time
from gridpanel.market import JOIN_KEY, OFFER_LIMITS, OFFER_MEASURES, TECHNOLOGIES
from gridpanel.operators.columns import snake_case, with_columns_once
from gridpanel.sources.names import report_name
from gridpanel.sources.raw import double_fields

OFFER_KEY = ("iso", "unit_type", "timestamp")
OFFERS_SCHEMA = f"iso string, unit_type int, timestamp timestamp_ntz, {double_fields(OFFER_MEASURES)}"


def with_offer_time(da_offers: DataFrame) -> DataFrame:
    """Parse ``begin_time`` into a ``timestamp`` column, null if it is malformed."""
    return with_columns_once(da_offers, timestamp=parse_us_time("begin_time"))


def check_offers(da_offers: DataFrame) -> DataFrame:
    """Validate raw offers, adding ``timestamp`` and ``reason`` to each."""
    reason = first_failure_reason(
        bad_date=isnull("timestamp"), missing_value=isnull("unit_type")
    )
    return with_offer_time(da_offers).withColumn("reason", reason)


def with_offer_price(da_offers: DataFrame) -> DataFrame:
    """Add the ``total_mw`` and capacity-weighted ``wavg_price`` of each offer curve."""
    return da_offers.withColumns(
        {"total_mw": offered_mw(), "wavg_price": offer_price()}
    )


def get_valid_offers(da_offers: DataFrame) -> DataFrame:
    """Return offers that have a parseable timestamp and a unit type, with price columns added."""
    return check_offers(with_offer_price(da_offers)).where(is_valid())


def _measure_aggregations() -> list[Column]:
    mean_price = zeroifnull(avg("wavg_price")).alias("wavg_price")
    return [mean_price, *(F.sum(limit).alias(limit) for limit in OFFER_LIMITS)]


def hourly_offers(da_offers: DataFrame) -> DataFrame:
    """Compute the unweighted mean price and summed limits per market, unit type and hour.

    Duplicate and resubmitted offers are included. The price is 0 if no offer in the hour has one.
    """
    return get_valid_offers(da_offers).groupBy(*OFFER_KEY).agg(*_measure_aggregations())


def average_duplicates(offers: DataFrame) -> DataFrame:
    """Deduplicate an external offer feed by averaging rows per market, unit type and hour."""
    means = [avg(measure).alias(measure) for measure in OFFER_MEASURES]
    # Nearly all rows are distinct, and `pack_offers` can reuse a shuffle on the hourly join key.
    repartitioned_df = offers.dropna(subset=OFFER_KEY).repartition(*JOIN_KEY)
    return repartitioned_df.groupBy(*OFFER_KEY).agg(*means)


def aggregate_and_validate_offers(
    da_offers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Group each report's offers by their validation inputs, count ``copies``, then validate."""
    unit_type_placeholder = when(isnotnull("unit_type"), 0).alias("unit_type")
    grouped = da_offers.groupBy(
        "iso", "report_date", "begin_time", unit_type_placeholder
    )
    return check_offers(grouped.agg(count("*").alias("copies"), *extra_aggs))


def account_for_offers(da_offers: DataFrame) -> DataFrame:
    """Return the `hourly_offers` rows plus invalid offer counts per report, in one aggregation."""
    report = report_if_skipped(report_name("offers", col("report_date")))
    grouped = check_offers(with_offer_price(da_offers)).groupBy(
        *OFFER_KEY, "reason", report
    )
    return grouped.agg(*_measure_aggregations(), count("*").alias("copies"))


def technology_name(unit_type: Column) -> Column:
    """Map a unit-type code to its technology name, falling back to the code as a string."""
    map_entries = ", ".join(f"{code}, '{name}'" for code, name in TECHNOLOGIES.items())
    mapped_name = try_element_at(expr(f"map({map_entries})"), unit_type)
    return coalesce(mapped_name, unit_type.cast("string"))


def with_technology_name(offers: DataFrame) -> DataFrame:
    """Replace the offer feed's ``unit_type`` with a ``technology`` name."""
    technology = technology_name(col("unit_type")).alias("technology")
    return offers.select("iso", technology, "timestamp", *OFFER_MEASURES)


def offer_column(unit_type: int, measure: str) -> str:
    """Return the wide-table column name for a technology and measure, e.g. ``wind_wavg_price``."""
    return snake_case(f"{TECHNOLOGIES.get(unit_type, unit_type)}_{measure}")


def pack_offers(
    offers: DataFrame, unit_types: Iterable[int] = TECHNOLOGIES
) -> DataFrame:
    """Aggregate to one row per market and hour, with an ``offers`` map from unit type to measures.

    This is the first step of a pivot that `offer_column_exprs` completes. Intermediate rows hold
    only the unit types present, keeping them narrow enough for Spark to use codegen for the joins.
    The map is limited to ``unit_types``; an hour with none of them is kept with an empty map.
    """
    predicate = f"unit_type IN ({', '.join(map(str, unit_types)) or 'NULL'})"
    entry = f"struct(unit_type, struct({', '.join(OFFER_MEASURES)}))"
    offers_map = expr(
        f"map_from_entries(collect_list({entry}) FILTER (WHERE {predicate})) AS offers"
    )
    return offers.groupBy(*JOIN_KEY).agg(offers_map)


def offer_column_exprs(unit_types: Iterable[int] = TECHNOLOGIES) -> dict[str, str]:
    """Map each wide-table column name to the SQL expression that extracts it from packed offers."""
    column_exprs = {}
    for unit_type, measure in product(unit_types, OFFER_MEASURES):
        name = offer_column(unit_type, measure)
        column_exprs[name] = (
            f"try_element_at(offers, {unit_type}).{measure} AS `{name}`"
        )
    return column_exprs
