"""Utilities for small metadata files on the same Hadoop file systems as the tables."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Partition column for monthly tables, whose partition folders are named "year_month=<month>".
MONTH_FOLDER = "year_month"

_TABLE_FILES_GLOB = (
    f"{{part-*,{MONTH_FOLDER}=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}}"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, such as ``file:/data`` for ``/data``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_sequential_files(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count files numbered consecutively from 0, using binary search to avoid a folder listing."""

    def is_missing(index: int) -> bool:
        return not exists(spark, path_of(index))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(range(upper_bound), True, key=is_missing)


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether a path does not exist or contains only table files written by Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    table_files_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_TABLE_FILES_GLOB)
    return len(fs.listStatus(hadoop_path)) == len(
        fs.listStatus(hadoop_path, table_files_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a new file using `create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has already been published by another run")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a folder from `make_temporary_folder` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
