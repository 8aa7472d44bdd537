"""Record-level CSV parsing, key extraction and validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from marketlens.functions.csv_fields import (
    lookup_table_metadata,
    column_names,
    field_errors,
    passes_fast_validation,
    is_utf8,
    missing_positions,
    parse_int,
    split_fields,
    typed_columns,
    value_at,
)
from marketlens.operators.frames import with_column_computed_once
from marketlens.sources.schemas import MODEL_TABLES, Table

# Listed in the order the checks run. Only the first failure is reported.
RECORD_ERRORS = ("bad_encoding", "bad_shape", "bad_type", "missing_required")
UNKNOWN_TABLE = "unknown_table"

KEYED_TABLES = tuple(table for table in MODEL_TABLES if table.primary_key)
CHILD_TABLES = tuple(table for table in MODEL_TABLES if table.foreign_keys)

PRIMARY_KEY = ("table_name", "key_text", "key_number")
QUARANTINE_COLUMNS = ("table_name", "file_name", "record_no", "raw_bytes", "reason")


def filter_by_tables(records: DataFrame, *tables: Table) -> DataFrame:
    """Return the records that belong to the given tables."""
    return records.where(col("table_name").isin([table.name for table in tables]))


def get_parent_tables(children: Iterable[Table]) -> list[Table]:
    """Return the tables referenced by the foreign keys of `children`."""
    parent_names = {
        parent for child in children for parent in child.foreign_keys.values()
    }
    return [table for table in MODEL_TABLES if table.name in parent_names]


def with_fields(records: DataFrame) -> DataFrame:
    """Drop header records and add a `fields` column, which is null if the record is not valid UTF-8."""
    return with_column_computed_once(
        records.where(col("record_no") > 0), "fields", when(is_utf8(), split_fields())
    )


def has_expected_field_count() -> Column:
    """Check that a record has one field per declared column. Null if it is undecodable or its table is unknown."""
    return array_size("fields") == array_size(column_names())


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the data records that are valid UTF-8 and have the expected number of `fields`."""
    return with_fields(records).where(has_expected_field_count())


def validate_records(records: DataFrame) -> DataFrame:
    """Return the data records with their `fields` and a rejection `reason`, which is null for valid records."""
    error_conditions = (
        col("fields").isNull(),
        ~has_expected_field_count(),
        exists(field_errors(), lambda field_error: field_error.isNotNull()),
        array_size(missing_positions()) > 0,
    )
    reason = when(passes_fast_validation(), None).when(
        column_names().isNull(), UNKNOWN_TABLE
    )
    for error, condition in zip(RECORD_ERRORS, error_conditions):
        reason = reason.when(condition, error)
    return with_column_computed_once(with_fields(records), "reason", reason)


def primary_key_length() -> Column:
    """Return the number of leading fields that form the record's primary key: 0, 1 or 2."""
    return lookup_table_metadata(lambda table: len(table.primary_key), "int")


def primary_key_columns() -> dict[str, Column]:
    """Return table-independent primary key columns: `key_text` and, for composite keys, `key_number`."""
    return {
        "key_text": when(primary_key_length() >= 1, value_at(0)),
        "key_number": when(primary_key_length() == 2, parse_int(value_at(1))),
    }


def foreign_keys() -> Column:
    """Return the record's foreign keys as an array of (column_name, parent, value). Values may be null."""

    def build_table_keys(table: Table) -> Column:
        keys = (
            struct(
                lit(column.name).alias("column_name"),
                lit(table.foreign_keys[column.name]).alias("parent"),
                value_at(position).alias("value"),
            )
            for position, column in enumerate(table.csv_fields)
            if column.name in table.foreign_keys
        )
        return when(col("table_name") == table.name, array(*keys))

    return coalesce(*map(build_table_keys, CHILD_TABLES))


def to_typed_rows(
    validated_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Convert a table's valid records to typed rows, appending the record columns named in `extra_columns`."""
    return (
        filter_by_tables(validated_df, table)
        .where(col("reason").isNull())
        .select(*typed_columns(table), *extra_columns)
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return quarantine rows with the table, file, position, raw bytes and reason of each rejected record."""
    return validated_df.dropna(subset="reason").select(*QUARANTINE_COLUMNS)


def with_surrogate_key(df: DataFrame, table: Table, key_offset: int = 0) -> DataFrame:
    """Prepend the table's surrogate key column, if it has one.

    Keys are unique and greater than `key_offset`. They are not consecutive, and are stable only once written.
    """
    if not table.surrogate_key:
        return df
    return df.select(
        (monotonically_increasing_id() + (key_offset + 1)).alias(table.surrogate_key),
        "*",
    )
