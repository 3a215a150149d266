"""Resumable pipeline that runs the full study, from raw tables to saved results."""

import json
import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridpanel.plans.collection import run_cleansing, run_collection
from gridpanel.plans.exploration import run_exploration
from gridpanel.plans.modelling import run_model_comparison, run_time_series
from gridpanel.session import create_local_dataframe
from gridpanel.storage import files
from gridpanel.storage.workspace import scratch_scope

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A job and the upstream stage whose output it reads, or None if it reads the raw tables."""

    run: Callable[[SparkSession, str, str], DataFrame]
    reads: str | None


STAGES = {
    "collect_feeds": Stage(partial(run_collection, compress=True), reads=None),
    "hourly_panel": Stage(run_cleansing, reads="collect_feeds"),
    "exploration_report": Stage(run_exploration, reads="hourly_panel"),
    "model_comparison": Stage(run_model_comparison, reads="hourly_panel"),
    "time_series_report": Stage(run_time_series, reads="hourly_panel"),
}


def run_study(
    spark: SparkSession, source: str, output: str, until: str | None = None
) -> DataFrame:
    """Run the stages in order, writing to ``<output>/<stage>``, and stop after ``until`` if given.

    Each stage writes a completion marker after all of its tables. A rerun with the same output
    folder skips completed stages and reruns the rest, overwriting any partial output. A marker's
    name includes the previous stage's run ID, so deleting a marker reruns that stage and all later
    ones. Returns one row per stage with its result's row count and whether it was reused.
    """
    if until is not None and until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; the stages are {', '.join(STAGES)}")
    source = files.qualify_path(spark, source)
    rows, previous_run_id = [], "start"
    for position, (name, stage) in enumerate(STAGES.items(), start=1):
        marker_path = f"{output}/finished/{name}-after-{previous_run_id}.json"
        reused = files.exists(spark, marker_path)
        log.info(
            "stage %d, %s: %s",
            position,
            name,
            "already finished" if reused else "running",
        )
        if not reused:
            stage_input = f"{output}/{stage.reads}" if stage.reads else source
            with scratch_scope(spark):
                row_count = stage.run(spark, stage_input, f"{output}/{name}").count()
            marker = {"run": uuid4().hex[:12], "source": source, "row_count": row_count}
            files.publish_text(spark, marker_path, json.dumps(marker))

        marker = json.loads(files.read_text(spark, marker_path))
        if marker["source"] != source:
            raise ValueError(
                f"{output} holds a study of {marker['source']}; choose another folder"
            )
        rows.append((name, position, marker["row_count"], reused))
        previous_run_id = marker["run"]
        if name == until:
            break
    return create_local_dataframe(
        spark, rows, "stage string, position int, row_count bigint, reused boolean"
    )
