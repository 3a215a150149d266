"""Single-pass profiling of the largest raw tables, using mergeable quantile sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from gridpanel.feeds.offers import with_offer_price
from gridpanel.feeds.prices import filter_total_lmp
from gridpanel.market import HOUR_COLUMNS, OFFER_MEASURES
from gridpanel.operators.quantiles import QUARTILES
from gridpanel.operators.reshape import melt

# Relative rank error is at most 1 / SKETCH_ACCURACY, well within the 0.1% guarantee.
SKETCH_ACCURACY = 2500


def describe_offers(da_offers: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Compute exact count, mean, min and max and approximate quartiles by unit type and measure."""

    def build_stats(measure: str) -> Column:
        quartiles = percentile_approx(
            measure, expr(f"array{tuple(QUARTILES.values())}"), accuracy
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            avg(measure).alias("mean"),
            F.min(measure).alias("min"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(measure).alias("max"),
        )

    grouped = (
        with_offer_price(da_offers).where(isnotnull("unit_type")).groupBy("unit_type")
    )
    profiles = grouped.agg(array(*map(build_stats, OFFER_MEASURES)).alias("profiles"))
    return profiles.select("unit_type", inline("profiles")).where(col("n") > 0)


def price_duration_sketch(
    node_prices: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate each market's nodal price at every exceedance percentile. Min and max are exact."""
    hourly = melt(filter_total_lmp(node_prices), ["iso"], HOUR_COLUMNS, "hour", "price")
    probabilities = expr(
        f"array{tuple((100 - percent) / 100 for percent in range(1, 100))}"
    )
    quantiles = percentile_approx("price", probabilities, accuracy)
    curves = hourly.groupBy("iso").agg(
        count("*").alias("n"),
        concat(array(F.max("price")), quantiles, array(F.min("price"))).alias("curve"),
    )
    points = curves.select("iso", "n", posexplode("curve").alias("percent", "price"))
    return points.select("iso", "percent", "n", "price")
