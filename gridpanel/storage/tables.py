"""Read and write named Parquet and CSV tables in an output folder.

Saving overwrites an existing table of the same name, but fails if the path holds anything else.
It returns a scan of the written files, so downstream metrics reflect the persisted data rather
than a recomputation of the original plan.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gridpanel.storage import files

# RFC 4180 quoting, preserving leading and trailing whitespace in every field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV writer options: gzip for broad tool compatibility, at the fastest compression level.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_CSV_ROWS_PER_FILE = 2_000_000

# With a null marker that never occurs in the data, an empty field is read as null and a quoted
# empty field as "".
_UNUSED_NULL_MARKER = "\uffff"


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    if not files.is_replaceable(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds other files than an earlier table; choose another folder"
        )
    return rows.write.mode("overwrite")


def save_table(rows: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write ``rows`` to the Parquet table ``name``, passing ``options`` to the Spark writer."""
    path = f"{folder}/{name}"
    _overwrite_writer(rows, path).save(path, "parquet", **options)
    return load_table(rows.sparkSession, folder, name, rows.schema)


def load_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table ``name`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def save_csv(rows: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write ``rows`` to the CSV table ``name``, with a header in every file."""
    path = f"{folder}/{name}"
    writer = _overwrite_writer(rows, path).options(
        header=True,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        **CSV_DIALECT,
    )
    writer.save(path, "csv", **options)
    return load_csv(rows.sparkSession, folder, name, rows.schema)


def load_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by `save_csv`, failing on a header mismatch or a malformed field."""
    reader = spark.read.schema(schema).options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue=_UNUSED_NULL_MARKER,
        **CSV_DIALECT,
    )
    return reader.csv(f"{folder}/{name}")
