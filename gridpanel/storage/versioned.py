"""A partitioned Parquet table that applies each named batch of changes exactly once.

Updates are copy-on-write: a batch writes the affected partitions to new folders, then publishes a
small commit file with the current location of every partition. Nothing is overwritten, so the last
committed version stays readable after any failure. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from gridpanel.functions.clock import month_partition_key
from gridpanel.session import create_local_dataframe
from gridpanel.storage import files

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Number of market hash buckets for a new table. Existing tables keep their original bucket count.
BUCKETS_SETTING = "spark.gridpanel.marketBuckets"
DEFAULT_BUCKETS = 256
_MAX_BUCKETS = 100_000


def stacked(reduce: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Return a merge function that applies ``reduce`` to the union of stored rows and changes."""
    return lambda stored, changes: reduce(stored.unionByName(changes))


def _commit_path(folder: str, version: int) -> str:
    return f"{folder}/commits/{version:010d}.json"


def _count_commits(spark: SparkSession, folder: str) -> int:
    return files.count_sequential_files(
        spark, lambda version: _commit_path(folder, version)
    )


def _partition_locations(
    spark: SparkSession, folder: str, write_id: str
) -> dict[str, str]:
    return {
        name.removeprefix("part="): f"data/{write_id}/{name}"
        for name in files.list_names(spark, f"{folder}/data/{write_id}")
        if name.startswith("part=")
    }


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the data folders that a retention job may delete once readers of older versions finish.

    Excludes folders written by a batch that may still be in progress.
    """
    version = _count_commits(spark, folder)
    if not version:
        return []
    commit = json.loads(files.read_text(spark, _commit_path(folder, version - 1)))
    next_write_prefix = f"{version:010d}"
    write_ids = [
        name
        for name in files.list_names(spark, f"{folder}/data")
        if name < next_write_prefix
    ]
    candidate_paths = {
        path
        for write_id in write_ids
        for path in _partition_locations(spark, folder, write_id).values()
    }
    return [
        f"{folder}/{path}"
        for path in sorted(candidate_paths.difference(commit["partitions"].values()))
    ]


class VersionedTable:
    """A versioned table in ``folder``, partitioned by the integer expression ``partition``.

    If ``spread`` names a column, each partition is also hash-bucketed by it, so a batch for one
    market leaves the files of nearly all other markets untouched. Commit files list every
    partition, so the expression must have bounded cardinality, as a month key does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        spread: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition = partition
        self.buckets = self._last_commit()["buckets"]
        if spread:
            bucket = pmod(F.hash(spread), min(self.buckets, _MAX_BUCKETS))
            self.partition = partition.cast("long") * _MAX_BUCKETS + bucket

    def applied_batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [self._commit(version)["batch"] for version in range(self.version())]

    def version(self) -> int:
        """Return the number of committed batches."""
        return _count_commits(self.spark, self.folder)

    def holds(self, batch: str) -> bool:
        """Return whether a batch is committed. Its marker file is written before the next commit."""
        is_latest = self._last_commit()["batch"] == batch
        return is_latest or files.exists(self.spark, self._marker_path(batch))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition keys of the rows in ``df``."""
        return [str(key) for (key,) in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later batches."""
        locations = self._last_commit()["partitions"]
        return self._scan(locations, locations if partitions is None else partitions)

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        merge_fn: MergeFunction,
        also: Iterable[str] = (),
    ) -> bool:
        """Apply a batch unless its name is already committed, and return whether it was applied.

        Changes to a new partition are written as is. Existing partitions that have changes are
        replaced by ``merge_fn(stored, changes)``, as are those listed in ``also``, which lets a
        batch delete rows. ``merge_fn`` must not move rows between partitions.
        """
        if self.holds(batch):
            return False
        version = self.version()
        commit = self._commit(version - 1)
        stored_paths = commit["partitions"]
        staged_paths = self._write(changes, version)
        partitions_to_merge = stored_paths.keys() & {*staged_paths, *also}
        locations = {
            key: path
            for key, path in (stored_paths | staged_paths).items()
            if key not in partitions_to_merge
        }
        if partitions_to_merge:
            merged_df = merge_fn(
                self._scan(stored_paths, partitions_to_merge),
                self._scan(staged_paths, partitions_to_merge),
            )
            merged_paths = self._write(merged_df, version)
            if unexpected_partitions := merged_paths.keys() - partitions_to_merge:
                raise ValueError(
                    f"batch {batch} moved rows to the partitions {sorted(unexpected_partitions)}"
                )
            locations |= merged_paths

        if version and not files.exists(
            self.spark, marker_path := self._marker_path(commit["batch"])
        ):
            files.publish_text(self.spark, marker_path, "")
        commit = {"batch": batch, "buckets": self.buckets, "partitions": locations}
        commit_json = json.dumps(commit, indent=1, sort_keys=True)
        files.publish_text(self.spark, _commit_path(self.folder, version), commit_json)
        return True

    def _marker_path(self, batch: str) -> str:
        return f"{self.folder}/applied/{quote(batch, safe='')}.batch"

    def _commit(self, version: int) -> dict:
        if version < 0:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            return {"batch": None, "buckets": num_buckets, "partitions": {}}
        return json.loads(
            files.read_text(self.spark, _commit_path(self.folder, version))
        )

    def _last_commit(self) -> dict:
        return self._commit(self.version() - 1)

    def _scan(
        self, locations: Mapping[str, str], partitions: Iterable[str]
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{locations[key]}"
            for key in sorted(partitions)
            if key in locations
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        write_id = f"{version:010d}-{uuid4().hex[:8]}"
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        partitioned_df = df.withColumn("part", self.partition).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(
            f"{self.folder}/data/{write_id}"
        )
        return _partition_locations(self.spark, self.folder, write_id)


def market_month_table(
    spark: SparkSession, folder: str, schema: str, time_column: str = "timestamp"
) -> VersionedTable:
    """Return a versioned table partitioned by month and market hash bucket."""
    return VersionedTable(
        spark, folder, schema, month_partition_key(time_column), spread="iso"
    )
