"""Append a CSV file to an existing table, enforcing constraints like a database import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from marketlens.functions.numbers import or_zero
from marketlens.ingest.load import (
    DEPENDENCY_LEVELS,
    QUARANTINE,
    repeated_keys,
    with_keys,
)
from marketlens.ingest.records import (
    RECORD_ERRORS,
    validate_records,
    get_rejected_records,
    to_typed_rows,
    with_surrogate_key,
)
from marketlens.operators.frames import union_by_name, temporary_tables
from marketlens.session import run_concurrently
from marketlens.sources.csv_files import read_csv_files, write_one_file_per_table
from marketlens.sources.folders import new_shared_path, temporary_folder
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import MODEL_TABLES, TABLES_BY_NAME, Table
from marketlens.sources.stored_table import StoredTable, materialize_tables

KEY_VIOLATIONS = ("existing_key", "duplicate_key", "orphaned")

# New surrogate keys continue from the highest existing key up to this limit, leaving headroom below any keys above it.
MAX_SURROGATE_KEY = 2**62


def import_csv_file(
    spark: SparkSession,
    csv_file: str,
    table: Table,
    tables_dir: str,
    crlf: bool = False,
) -> DataFrame:
    """Append a CSV file's valid records to a stored table and return record counts by outcome.

    A record is rejected if it is invalid, its key already exists, its key is duplicated in the file with
    conflicting values, or its parent row is missing. Rejected records go to `<table>_quarantine`. Existing
    rows are never modified, and the append to the table is atomic.
    """
    target = StoredTable(spark, f"{tables_dir}/{table.name}")
    market = Marketplace.at(spark, tables_dir)
    existing = target.read()
    quarantine = StoredTable(spark, f"{tables_dir}/{table.name}_{QUARANTINE}")
    with temporary_tables(spark) as stage_table:
        validated = stage_table(
            with_keys(
                validate_records(
                    read_csv_files(spark, csv_file, crlf=crlf, table=table)
                )
            )
        )
        accepted, rejected = validated.where(
            col("reason").isNull()
        ), get_rejected_records(validated)
        if table.primary_key or table.foreign_keys:
            violations = stage_table(_find_key_violations(accepted, table, market))
            rejected = rejected.union(
                get_rejected_records(
                    accepted.drop("reason").join(violations, "record_id")
                )
            )
            accepted = accepted.join(violations, "record_id", "left_anti")
        quarantine.append(rejected)
        target.append(
            with_surrogate_key(
                to_typed_rows(accepted, table),
                table,
                _get_max_surrogate_key(existing, table),
            )
        )
    return _build_import_report(table, existing, quarantine.read_last_write(), target)


def _find_key_violations(
    valid_records: DataFrame, table: Table, market: Marketplace
) -> DataFrame:
    """Return the highest-priority `reason` for each record that violates a key constraint.

    The checks can run independently: records that share a primary key all get the same result from
    the existing-key check, and also from the orphan check if their values match.
    """
    typed_rows, checks = to_typed_rows(valid_records, table, "record_id"), []
    if table.primary_key:
        existing_keys = market.table(table).select(*table.primary_key)
        checks += [
            (0, typed_rows.join(existing_keys, list(table.primary_key))),
            (1, repeated_keys(valid_records)),
        ]
    for column, parent in table.foreign_keys.items():
        # Semi-join to the keys referenced in the file, so a large parent table is scanned but not shuffled.
        referenced_parents = market.table(TABLES_BY_NAME[parent]).join(
            typed_rows, column, "left_semi"
        )
        checks.append(
            (
                2,
                typed_rows.dropna(subset=column).join(
                    referenced_parents, column, "left_anti"
                ),
            )
        )
    violations = union_by_name(
        df.select("record_id", lit(priority).alias("test")) for priority, df in checks
    )
    return violations.groupBy("record_id").agg(
        lit(list(KEY_VIOLATIONS))[F.min("test")].alias("reason")
    )


def _get_max_surrogate_key(df: DataFrame, table: Table) -> int:
    if not table.surrogate_key:
        return 0
    key = col(table.surrogate_key)
    return (
        df.where(key.between(0, MAX_SURROGATE_KEY)).agg(or_zero(F.max(key))).first()[0]
    )


def _build_import_report(
    table: Table, existing: DataFrame, rejected: DataFrame, target: StoredTable
) -> DataFrame:
    dfs_by_label = {
        "rows_before": existing,
        "appended": target.read_last_write(),
        "rows_after": target.read(),
    }
    labelled = [
        df.select(lit(label).alias("reason")) for label, df in dfs_by_label.items()
    ]
    outcomes = union_by_name([rejected.select("reason"), *labelled])
    reasons_by_metric = {
        "rows_before": ["rows_before"],
        "records": [*RECORD_ERRORS, *KEY_VIOLATIONS, "appended"],
        "invalid": RECORD_ERRORS,
        **{
            outcome: [outcome]
            for outcome in (*KEY_VIOLATIONS, "appended", "rows_after")
        },
    }
    counts = (
        count_if(col("reason").isin(*reasons)).alias(name)
        for name, reasons in reasons_by_metric.items()
    )
    return outcomes.agg(lit(table.name).alias("table_name"), *counts)


def append_csv_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the nine tables, then import the CSV delivery as one file per table, parent tables first."""
    market, output_dir = Marketplace.at(spark, data_dir), output_dir or new_shared_path(
        spark, "tables"
    )
    materialize_tables(
        {table.name: market.table(table) for table in MODEL_TABLES}, output_dir
    )
    with temporary_folder(spark, "csv") as csv_dir:
        files = write_one_file_per_table(market.csv_records, csv_dir)

        def import_table(table: Table) -> DataFrame:
            return import_csv_file(spark, files[table.name], table, output_dir)

        return union_by_name(
            report
            for tables in DEPENDENCY_LEVELS
            for report in run_concurrently(spark, import_table, tables)
        )
