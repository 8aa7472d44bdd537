"""Load CSV records into typed tables, enforcing all declared types and key constraints.

Each record is parsed once and rejected for the first check it fails. Cross-record checks shuffle only
keys and record ids; field values are written directly from the validated staging table to their target tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, when

from marketlens.functions.csv_fields import canonical_values
from marketlens.ingest.delivery import unpack_delivery
from marketlens.ingest.records import (
    CHILD_TABLES,
    PRIMARY_KEY,
    RECORD_ERRORS,
    foreign_keys,
    validate_records,
    filter_by_tables,
    get_parent_tables,
    primary_key_columns,
    get_rejected_records,
    to_typed_rows,
    with_surrogate_key,
)
from marketlens.operators.frames import prepare_lookup, join_null_safe, temporary_tables
from marketlens.session import run_concurrently
from marketlens.sources.csv_files import read_csv_files
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import (
    ITEMS,
    MODEL_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from marketlens.sources.stored_table import HIVE_DEFAULT_PARTITION, materialize_tables

QUARANTINE = "quarantine"
REJECTION_REASONS = (*RECORD_ERRORS, "duplicate_key", "orphaned")
MAX_REPORTED_FILES = 10

# Tables in foreign key dependency order, parents first.
DEPENDENCY_LEVELS = (
    tuple(table for table in MODEL_TABLES if not table.foreign_keys),
    (ORDERS,),
    (ITEMS, PAYMENTS, REVIEWS),
)

logger = logging.getLogger(__name__)


def load_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Load a folder of CSV files into the nine typed tables and return record counts by table and outcome.

    Set `crlf` if any of the files have Windows line endings.
    """
    return load_records(read_csv_files(spark, csv_dir, crlf=crlf), output_dir)


def load_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the nine tables and the quarantine table in `output_dir`, and return the load report.

    `output_dir` can then be used as the `data_dir` of any other job. Files that match no known table are
    logged and quarantined. If all files are unrecognised, the load fails before modifying anything.
    """
    with temporary_tables(records.sparkSession) as stage_table:
        validated = stage_table(with_keys(validate_records(records)), "table_name")
        _check_file_names(validated)
        valid_records = validated.where(col("reason").isNull())
        duplicates = stage_table(repeated_keys(valid_records), "table_name")

        def build_tables(
            tables: Iterable[Table], violations: DataFrame
        ) -> dict[str, DataFrame]:
            return {
                table.name: _build_table_rows(valid_records, violations, table)
                for table in tables
            }

        def write_independent_tables() -> dict[str, DataFrame]:
            return materialize_tables(
                build_tables(DEPENDENCY_LEVELS[0], duplicates), output_dir
            )

        def write_dependent_tables() -> dict[str, DataFrame]:
            violations = duplicates
            for tables in DEPENDENCY_LEVELS[1:]:
                violations = violations.union(
                    stage_table(
                        _find_orphans(valid_records, violations, tables), "table_name"
                    )
                )
            violating_records = valid_records.drop("reason").join(
                violations, ["table_name", "record_id"]
            )
            rejected = get_rejected_records(validated).union(
                get_rejected_records(violating_records)
            )
            return materialize_tables(
                {QUARANTINE: rejected, **build_tables(CHILD_TABLES, violations)},
                output_dir,
            )

        steps = [write_independent_tables, write_dependent_tables]
        independent, dependent = run_concurrently(
            records.sparkSession, lambda step: step(), steps
        )
    return _build_load_report(dependent.pop(QUARANTINE), independent | dependent)


def with_keys(validated: DataFrame) -> DataFrame:
    """Add the primary and foreign key columns used by cross-record checks."""
    return validated.withColumns(
        {**primary_key_columns(), "foreign_keys": foreign_keys()}
    )


def repeated_keys(valid_records: DataFrame) -> DataFrame:
    """Return the records to reject when deduplicating by primary key.

    If all records with a key have the same typed values, the lowest record id is kept. Otherwise all are rejected.
    """
    keyed = valid_records.dropna(subset="key_text")
    duplicate_keys = prepare_lookup(
        keyed.groupBy(*PRIMARY_KEY).count().where(col("count") > 1)
    )
    duplicates = join_null_safe(keyed, duplicate_keys, PRIMARY_KEY, "left_semi")
    survivor_id = when(F.min("content") == F.max("content"), F.min("record_id")).alias(
        "survivor"
    )
    survivors = (
        duplicates.withColumn("content", canonical_values())
        .groupBy(*PRIMARY_KEY)
        .agg(survivor_id)
    )
    return (
        join_null_safe(keyed, prepare_lookup(survivors), PRIMARY_KEY)
        .where(~col("record_id").eqNullSafe(col("survivor")))
        .select("record_id", lit("duplicate_key").alias("reason"), "table_name")
    )


def _check_file_names(validated: DataFrame) -> None:
    """Warn if some files match no known table, or raise if all files are unrecognised.

    `validated` is partitioned by `table_name`, so its file paths show whether any record has a null table name.
    """
    is_unknown = [
        f"/table_name={HIVE_DEFAULT_PARTITION}/" in path
        for path in validated.inputFiles()
    ]
    if any(is_unknown):
        file_names = (
            validated.where("table_name IS NULL")
            .select("file_name")
            .distinct()
            .orderBy("file_name")
        )
        message = f"Files of no known table, such as {', '.join(name for (name,) in file_names.take(MAX_REPORTED_FILES))}"
        if all(is_unknown):
            raise ValueError(f"{message}, are all that there is to load")
        logger.warning("%s, go to the quarantine", message)


def _get_accepted_records(
    valid_records: DataFrame, violations: DataFrame, *tables: Table
) -> DataFrame:
    """Return the valid records of `tables`, excluding those in `violations`.

    Both inputs are partitioned by table, so other tables' partitions are pruned.
    """
    if not any(table.primary_key or table.foreign_keys for table in tables):
        return filter_by_tables(valid_records, *tables)
    return filter_by_tables(valid_records, *tables).join(
        filter_by_tables(violations, *tables), "record_id", "left_anti"
    )


def _build_table_rows(
    valid_records: DataFrame, violations: DataFrame, table: Table
) -> DataFrame:
    return with_surrogate_key(
        to_typed_rows(_get_accepted_records(valid_records, violations, table), table),
        table,
    )


def _find_orphans(
    valid_records: DataFrame, violations: DataFrame, tables: tuple[Table, ...]
) -> DataFrame:
    """Return the records of `tables` with a foreign key that matches no accepted parent record."""
    parent_keys = _get_accepted_records(
        valid_records, violations, *get_parent_tables(tables)
    ).select("table_name", "key_text")
    return (
        _get_accepted_records(valid_records, violations, *tables)
        .select("record_id", "table_name", inline("foreign_keys"))
        .dropna(subset="value")
        .join(parent_keys.toDF("parent", "value"), ["parent", "value"], "left_anti")
        .select("record_id", lit("orphaned").alias("reason"), "table_name")
        .distinct()
    )


def _build_load_report(
    quarantine: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count records by table and outcome in one aggregation. Placeholder rows keep empty tables in the report."""
    placeholders = quarantine.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(tables))), lit(None)
    )
    loaded = (df.selectExpr(f"'{name}'", "'loaded'") for name, df in tables.items())
    rejected = filter_by_tables(quarantine, *MODEL_TABLES).select(
        "table_name", "reason"
    )
    counts = (
        expr(f"count_if(reason = '{outcome}') AS {outcome}")
        for outcome in (*REJECTION_REASONS, "loaded")
    )
    outcomes = reduce(DataFrame.union, [rejected, placeholders, *loaded])
    return outcomes.groupBy("table_name").agg(count("reason").alias("records"), *counts)


def load_one_table(records: DataFrame, table: Table, output_dir: str) -> DataFrame:
    """Overwrite one typed table and its quarantine using record-level validation only, and return the table."""
    validated = validate_records(filter_by_tables(records, table))
    typed_rows = with_surrogate_key(to_typed_rows(validated, table), table)
    return materialize_tables(
        {
            table.name: typed_rows,
            f"{table.name}_{QUARANTINE}": get_rejected_records(validated),
        },
        output_dir,
    )[table.name]


def load_csv_file(
    spark: SparkSession,
    csv_file: str,
    table: Table,
    output_dir: str,
    crlf: bool = False,
) -> DataFrame:
    """Overwrite one table in `output_dir` with the valid records of a CSV file, leaving other tables unchanged."""
    return load_one_table(
        read_csv_files(spark, csv_file, crlf=crlf, table=table), table, output_dir
    )


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the CSV delivery and load it into nine typed tables, quarantining invalid records."""
    return load_csv_folder(
        spark,
        unpack_delivery(spark, data_dir),
        output_dir or new_shared_path(spark, "tables"),
    )


def load_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: Table = ORDERS,
) -> DataFrame:
    """Load one table's records with their declared types, skipping cross-record checks."""
    output_dir = output_dir or new_shared_path(spark, "tables")
    return load_one_table(
        Marketplace.at(spark, data_dir).csv_records, table, output_dir
    )


def load_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the reviews, preserving free text and adding a surrogate key because review ids are not unique."""
    return load_csv(spark, data_dir, output_dir, REVIEWS)
