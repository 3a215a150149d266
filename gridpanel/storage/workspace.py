"""Shared storage for intermediate tables and for results without an explicit output path."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridpanel.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="gridpanel-")).as_uri()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


def output_folder(spark: SparkSession, job_name: str, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path for the job in the shared folder."""
    return output or f"{shared_folder(spark)}/gridpanel/{job_name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files `materialize` wrote in this block. Save results before exiting."""
    with files.temporary_folder(
        spark, f"{shared_folder(spark)}/gridpanel/scratch"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    The files last until the enclosing `scratch_scope` exits or, without one, until the application
    ends. Unlike a cache, they survive executor loss and give every reader bit-identical values,
    even for floating-point sums. Ranking by value relies on this.
    """
    spark = df.sparkSession
    folder = _scope_folder.get() or files.make_temporary_folder(
        spark, f"{shared_folder(spark)}/gridpanel/scratch"
    )
    path = f"{folder}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
