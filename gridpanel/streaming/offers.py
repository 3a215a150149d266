"""Update the offer feed from a stream of raw offers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridpanel.incremental.offers import upsert_offers
from gridpanel.streaming.runner import start_stream


def follow_offers(
    da_offers: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate offers by hour, with no limit on lateness. Read the result with `stored_offers`."""
    # Spark cannot push column pruning through foreachBatch, so drop unused columns here.
    pruned_df = da_offers.drop("unit_id", "owner_id", "report_date", "region", "remark")
    return start_stream(pruned_df, "offers", output, upsert_offers, interval)
