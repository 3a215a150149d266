"""Month-partitioned tables that support reading or overwriting a single period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date, zeroifnull

from gridpanel.functions.clock import ALL_TIME, Period, month_partition_key
from gridpanel.session import estimate_partition_count
from gridpanel.storage import files
from gridpanel.storage.tables import (
    FAST_GZIP,
    load_csv,
    load_table,
    save_csv,
    save_table,
)
from gridpanel.storage.workspace import materialize, scratch_scope

MONTH = files.MONTH_FOLDER


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet or CSV table at ``<folder>/<name>``, partitioned by the month of ``moment``.

    If ``order`` is set, each month is rebalanced into as few files as its size allows, and each
    file is sorted. Otherwise, rows are written without a shuffle. If ``rows_per_task`` is also set,
    rows are range-partitioned into tasks of about that many rows, regardless of compressed size.
    This scans the input more than once, so materialize it first. ``compress`` enables gzip.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    moment: Column | str
    order: Sequence[str] = ()
    as_csv: bool = False
    rows_per_task: int | None = None
    compress: bool = False

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the rows in ``period``, pruning the partitions of other months."""
        return period.select(self._months(period).drop(MONTH), self.moment)

    def save(self, rows: DataFrame, period: Period = ALL_TIME) -> DataFrame:
        """Overwrite ``period`` with the matching records in ``rows`` and return the whole table.

        Only partitions that overlap the period are rewritten. Spark replaces them one at a time,
        so if the job fails during that step, save those months again in full.
        """
        rows = period.select(rows, self.moment)
        path = f"{self.folder}/{self.name}"
        if period == ALL_TIME or not files.exists(self.spark, path):
            return self._write(rows, "static")

        existing_df = self._months(period)
        retained_df = existing_df.where(
            ~period.covers(self.moment).eqNullSafe(True)
        ).drop(MONTH)
        with scratch_scope(self.spark):
            merged_df = materialize(retained_df.unionByName(rows))
            self._write(
                merged_df, "dynamic" if MONTH in existing_df.columns else "static"
            )
            written_months = merged_df.select(month_partition_key(self.moment))
            stale_months = (
                self._months(period)
                .select(month_partition_key(self.moment))
                .subtract(written_months)
            )
            for (month,) in stale_months.collect():
                self._save(merged_df.limit(0), path, f"{MONTH}={month}")
        return self.read()

    def _months(self, period: Period) -> DataFrame:
        load = load_csv if self.as_csv else load_table
        rows = load(self.spark, self.folder, self.name, self.schema)
        return rows.where(period.touches(MONTH)) if MONTH in rows.columns else rows

    def _save(
        self, rows: DataFrame, folder: str, name: str, **options: str
    ) -> DataFrame:
        options |= FAST_GZIP if self.compress else {}
        return (save_csv if self.as_csv else save_table)(rows, folder, name, **options)

    def _write(self, rows: DataFrame, overwrite_mode: str) -> DataFrame:
        output_df = rows.withColumn(MONTH, zeroifnull(month_partition_key(self.moment)))
        if self.order and self.rows_per_task:
            # Keep each market day in one file so that its values are summed in time order.
            range_keys = [to_date(self.moment), "iso"]
            repartitioned_df = output_df.repartitionByRange(
                estimate_partition_count(rows, self.rows_per_task), *range_keys
            )
            output_df = repartitioned_df.sortWithinPartitions(MONTH, *self.order)
        elif self.order:
            output_df = output_df.hint("rebalance", MONTH).sortWithinPartitions(
                MONTH, *self.order
            )
        options = {"partitionBy": MONTH, "partitionOverwriteMode": overwrite_mode}
        return self._save(output_df, self.folder, self.name, **options).drop(MONTH)
