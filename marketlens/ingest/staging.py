"""Strict CSV loading: staging is all-or-nothing per file, as in a database import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from marketlens.functions.csv_fields import typed_columns
from marketlens.functions.numbers import or_zero
from marketlens.ingest.records import validate_records, filter_by_tables, with_fields
from marketlens.operators.frames import materialize, union_by_name
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import MODEL_TABLES, Table
from marketlens.sources.stored_table import materialize_tables

FILE_KEY = ["table_name", "file_name"]


def stage_files(records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite each source table's staging table with the rows of the files that pass validation.

    Returns one row per file with its record count, bad record count, first bad record, acceptance flag
    and the row count read back from staging. Key constraints across records are not checked.
    """
    records = filter_by_tables(records, *MODEL_TABLES)
    headers = records.where(col("record_no") <= 0).select(*FILE_KEY)
    file_stats = materialize(
        validate_records(records)
        .unionByName(headers, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            count("record_no").alias("records"),
            count("reason").alias("bad_records"),
            F.min(when(col("reason").isNotNull(), col("record_no"))).alias(
                "first_bad_record"
            ),
            (count("reason") == 0).alias("accepted"),
        )
    )
    accepted_records = records.join(
        file_stats.where(~col("accepted")), FILE_KEY, "left_anti"
    )

    def build_staging_table(table: Table) -> DataFrame:
        return with_fields(filter_by_tables(accepted_records, table)).select(
            *typed_columns(table), "file_name"
        )

    staged_tables = materialize_tables(
        {table.name: build_staging_table(table) for table in MODEL_TABLES}, output_dir
    )
    staged_df = union_by_name(
        df.select(lit(name).alias("table_name"), "file_name")
        for name, df in staged_tables.items()
    )
    staged_counts = staged_df.groupBy(*FILE_KEY).count()
    return file_stats.join(staged_counts, FILE_KEY, "left").select(
        *file_stats.columns, or_zero("count").alias("staged_rows")
    )


def strict_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage only fully valid CSV files, and report the first bad record of each rejected file."""
    return stage_files(
        Marketplace.at(spark, data_dir).csv_records,
        output_dir or new_shared_path(spark, "staging"),
    )
