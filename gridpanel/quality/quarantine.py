"""Quarantine invalid raw rows so that they are not silently dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridpanel.feeds.gas import check_quotes
from gridpanel.feeds.load import check_load
from gridpanel.feeds.mix import check_archive
from gridpanel.feeds.offers import check_offers
from gridpanel.feeds.reasons import OK, is_valid
from gridpanel.operators.columns import union_by_name, union_with_label
from gridpanel.session import run_concurrently
from gridpanel.sources.raw import RawTables
from gridpanel.storage.tables import save_table

ROW_CHECKS = {
    "da_offers": check_offers,
    "load_history": check_load,
    "fuel_archive": check_archive,
    "gas_quotes": check_quotes,
}


def quarantine_rows(raw: RawTables, output: str) -> DataFrame:
    """Write each table's original invalid rows and rejection reasons to ``quarantine/<table>``.

    Returns row counts by table, market and reason. The ``ok`` count is the total minus the
    quarantined rows, which avoids validating every row a second time.
    """

    def quarantine_table(name: str) -> DataFrame:
        invalid_df = ROW_CHECKS[name](raw[name]).where(~is_valid())
        return save_table(
            invalid_df.select(*raw[name].columns, "reason"),
            output,
            f"quarantine/{name}",
        )

    spark = raw["da_offers"].sparkSession
    quarantined = run_concurrently(
        spark, {name: partial(quarantine_table, name) for name in ROW_CHECKS}
    )
    all_rows_df = union_with_label(
        {name: raw[name].select("iso") for name in quarantined}, "source"
    )
    all_invalid_df = union_with_label(
        {name: quarantined[name].select("iso", "reason") for name in quarantined},
        "source",
    )
    count_deltas = [
        all_rows_df.withColumns({"reason": lit(OK), "rows": lit(1)}),
        all_invalid_df.withColumns({"reason": lit(OK), "rows": lit(-1)}),
        all_invalid_df.withColumn("rows", lit(1)),
    ]
    counts_df = (
        union_by_name(count_deltas)
        .groupBy("source", "iso", "reason")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts_df.where(col("row_count") > 0)
