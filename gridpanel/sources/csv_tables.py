"""Read CSV tables by column name, ignoring column order and extra columns."""

import csv
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from gridpanel.operators.columns import normalized_names, require_columns
from gridpanel.session import create_local_dataframe
from gridpanel.storage.tables import CSV_DIALECT


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. Spark sorts NaN and +inf above all finite values."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    expr_template = "IF(abs(`{0}`) < double('inf'), `{0}`, NULL)"
    return df.withColumns(
        {name: expr(expr_template.format(name)) for name in double_columns}
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: str,
    renames: Mapping[str, str] | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Read the ``schema`` columns from a CSV file, or a folder of files with the same header.

    Headers are matched after snake-casing and applying ``renames``; name collisions raise an error.
    Extra columns, such as an unnamed index, are dropped, and only ``optional`` ones may be missing.
    Quoted fields may contain commas, quotes and line breaks. Malformed values raise an error.
    """
    target_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    header_row = lines_df.where(col("_metadata.file_block_start") == 0).first()
    if header_row is None:
        return create_local_dataframe(spark, [], schema)

    headers = next(csv.reader([header_row.value]))
    names = normalized_names(headers, renames)
    require_columns([*names, *optional], target_types)
    # DataFrame libraries write integers as floats (1.0) when the column contains nulls.
    read_types = [target_types.get(name, StringType()) for name in names]
    read_types = [
        DoubleType() if dtype == IntegerType() else dtype for dtype in read_types
    ]
    reader = spark.read.schema(
        StructType(list(map(StructField, headers, read_types)))
    ).options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        recursiveFileLookup=True,
        positiveInf="inf",
        negativeInf="-inf",
        **CSV_DIALECT,
    )
    cast_exprs = [
        f"try_cast({f'`{name}`' if name in names else 'NULL'} AS {dtype.simpleString()}) AS `{name}`"
        for name, dtype in target_types.items()
    ]
    return nullify_non_finite(reader.csv(path).toDF(*names).selectExpr(*cast_exprs))
