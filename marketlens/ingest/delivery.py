"""Convert between a folder of CSV files and the `raw_csv_records` table read by validation and repair jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.operators.running import OrderedGroups, running_sum
from marketlens.sources.csv_files import read_csv_files, write_csv_files
from marketlens.sources.folders import scratch_folder
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import CSV_RECORDS
from marketlens.sources.stored_table import store


def receive_delivery(
    spark: SparkSession, csv_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Ingest a folder of CSV files, without validation, into the raw records table in `output_dir`.

    Record ids are assigned in order of table, file name and position, so a file that sorts later is treated as newer.
    """
    records = read_csv_files(spark, csv_dir, crlf=crlf).drop("record_id")
    ordered = OrderedGroups.of(records, [], ["table_name", "file_name", "record_no"])
    numbered = ordered.before(earlier=running_sum(lit(1))).rows.withColumn(
        "record_id", col("earlier") + 1
    )
    return store(
        numbered.select(CSV_RECORDS.columns), f"{output_dir}/{CSV_RECORDS.name}"
    )


def unpack_delivery(spark: SparkSession, data_dir: str) -> str:
    """Export the stored raw records as CSV files to a scratch folder and return its path."""
    csv_dir = scratch_folder(spark, "csv")
    write_csv_files(Marketplace.at(spark, data_dir).csv_records, csv_dir)
    return csv_dir
