"""Pre-load checks that report the CSV data a database would reject.

Each check takes raw records, from `raw_csv_records` or `read_csv_files`, and covers all
nine tables in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    substring,
    when,
)

from marketlens.functions.csv_fields import (
    column_names,
    field_errors,
    has_multibyte,
    passes_fast_validation,
    is_utf8,
    missing_positions,
    value_at,
)
from marketlens.ingest.records import (
    CHILD_TABLES,
    KEYED_TABLES,
    PRIMARY_KEY,
    foreign_keys,
    has_expected_field_count,
    primary_key_length,
    filter_by_tables,
    get_parent_tables,
    primary_key_columns,
    filter_well_formed,
    with_fields,
)
from marketlens.sources.csv_files import BYTE_ORDER_MARK
from marketlens.sources.marketplace import Marketplace


def build_encoding_report(records: DataFrame) -> DataFrame:
    """Report each file's total, non-ASCII and invalid UTF-8 record counts, and whether it has a byte-order mark."""
    is_invalid = ~is_utf8()
    has_bom = (col("record_no") == 0) & (
        substring("raw_bytes", 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)
    )
    return records.groupBy("table_name", "file_name").agg(
        count("*").alias("records"),
        count_if(is_invalid | has_multibyte()).alias("non_ascii_records"),
        count_if(is_invalid).alias("invalid_records"),
        F.min(when(is_invalid, col("record_no"))).alias("first_invalid_record"),
        bool_or(has_bom).alias("has_bom"),
    )


def find_type_violations(records: DataFrame) -> DataFrame:
    """Return one row per field that is invalid for its column type, or per record with the wrong field count."""
    errors = when(has_expected_field_count(), field_errors()).when(
        ~has_expected_field_count(), array(lit("field_count"))
    )
    is_field_error = col("problem") != "field_count"
    return (
        with_fields(records.where(~passes_fast_validation()))
        .select("*", posexplode(errors).alias("position", "problem"))
        .dropna(subset="problem")
        .select(
            "record_id",
            "table_name",
            when(is_field_error, get(column_names(), "position"))
            .otherwise("*")
            .alias("column_name"),
            "problem",
            when(is_field_error, value_at("position")).alias("raw_value"),
        )
    )


def find_missing_values(records: DataFrame) -> DataFrame:
    """Return one row for each required field that is null in a well-formed record."""
    return (
        filter_well_formed(filter_by_tables(records, *KEYED_TABLES))
        .withColumn("position", explode(missing_positions()))
        .withColumn("column_name", get(column_names(), "position"))
        .select("record_id", "table_name", "file_name", "record_no", "column_name")
    )


def find_primary_key_violations(records: DataFrame) -> DataFrame:
    """Return one row per primary key that contains a null or is duplicated among the well-formed records."""
    has_null = col("key_text").isNull() | (
        (primary_key_length() == 2) & col("key_number").isNull()
    )
    problem = when(has_null, "null").when(col("records") > 1, "repeated")
    return (
        filter_well_formed(filter_by_tables(records, *KEYED_TABLES))
        .withColumns(primary_key_columns())
        .groupBy(*PRIMARY_KEY)
        .agg(*_occurrence_aggregates())
        .select(*PRIMARY_KEY, problem.alias("problem"), "records", "first_record_id")
        .dropna(subset="problem")
    )


def find_foreign_key_violations(records: DataFrame) -> DataFrame:
    """Return one row per foreign key value with no matching well-formed record in the parent table.

    Values are aggregated before the join, so a frequently referenced parent key is looked up only once.
    """
    parent_keys = filter_well_formed(
        filter_by_tables(records, *get_parent_tables(CHILD_TABLES))
    ).select("table_name", value_at(0))
    return (
        filter_well_formed(filter_by_tables(records, *CHILD_TABLES))
        .select("record_id", "table_name", inline(foreign_keys()))
        .dropna(subset="value")
        .groupBy("table_name", "column_name", "parent", "value")
        .agg(*_occurrence_aggregates())
        .join(parent_keys.toDF("parent", "value"), ["parent", "value"], "left_anti")
        .select(
            "table_name",
            "column_name",
            col("value").alias("missing_value"),
            "records",
            "first_record_id",
        )
    )


def _occurrence_aggregates() -> list[Column]:
    return [count("*").alias("records"), F.min("record_id").alias("first_record_id")]


def check_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files that are not valid UTF-8 before they break an import."""
    return build_encoding_report(Marketplace.at(spark, data_dir).csv_records)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV field that is invalid for its declared column type."""
    return find_type_violations(Marketplace.at(spark, data_dir).csv_records)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV records that are missing the buyer ID or any part of a primary key."""
    return find_missing_values(Marketplace.at(spark, data_dir).csv_records)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys, both single-column and composite, in the CSV input."""
    return find_primary_key_violations(Marketplace.at(spark, data_dir).csv_records)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the CSV input that have no parent record."""
    return find_foreign_key_violations(Marketplace.at(spark, data_dir).csv_records)
