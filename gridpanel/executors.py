"""Helpers for running this library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridpanel.storage import files
from gridpanel.storage.workspace import shared_folder

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        staging_dir = files.make_temporary_folder(
            spark, f"{shared_folder(spark)}/gridpanel/code"
        )
        files.create_file_atomically(
            spark, f"{staging_dir}/gridpanel.zip", _zip_package(package_dir)
        )
        sc.addPyFile(files.qualify_path(spark, f"{staging_dir}/gridpanel.zip"))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    if not urlsplit(path).scheme:
        return FileSystem.from_uri(Path(path).absolute())
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
