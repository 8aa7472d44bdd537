"""Shared read and write options that let CSV round-trip values losslessly, as Parquet does."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: str | None = None
) -> None:
    """Write `df` to `path`, which must not already exist."""
    df.write.save(
        path,
        file_format,
        partitionBy=partition_by,
        **(CSV_OPTIONS if file_format == "csv" else {}),
    )


def build_reader(
    spark: SparkSession, file_format: str, schema: StructType
) -> DataFrameReader:
    """Build a reader for files written by `write_files`."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format != "csv":
        return reader
    # Use a null marker that matches no real value so quoted empty strings are not read as null.
    return reader.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
