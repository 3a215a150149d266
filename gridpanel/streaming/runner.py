"""Write a stream to stored tables with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridpanel.storage import files

ApplyBatch = Callable[[str, str, DataFrame], object]


def _query_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    metadata_path = f"{checkpoint_path}/metadata"
    return (
        json.loads(files.read_text(spark, metadata_path))["id"]
        if files.exists(spark, metadata_path)
        else None
    )


def start_stream(
    stream_df: DataFrame,
    name: str,
    output: str,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(output, batch_name, batch_df)`` for each micro-batch.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it processes
    the available data and stops. The checkpoint is stored alongside the tables. On restart, Spark
    replays the unfinished batch under the same name, and tables that already committed it skip it.

    Batch names are only unique within a checkpoint, so the query ID is recorded with the tables and
    any other ID is rejected. A new checkpoint would skip new input or double-count old input.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{output}/checkpoints/{name}"
    query_id_path = f"{output}/streams/{name}.id"
    stored_query_id = files.exists(spark, query_id_path) and files.read_text(
        spark, query_id_path
    )
    if stored_query_id and stored_query_id != _query_id(spark, checkpoint_path):
        raise ValueError(
            f"{output} was filled from another checkpoint than {checkpoint_path}; "
            "restore that one, or choose a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, query_id_path):
            files.publish_text(spark, query_id_path, _query_id(spark, checkpoint_path))
        apply_batch(output, f"{name}-{batch_id}", batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
