"""CSV parsing and validation expressions over `table_name`, `raw_bytes` and the split `fields`.

Spark's CSV reader silently replaces invalid bytes, rewrites line endings inside quotes and
accepts more number formats than the declared CSV format allows. Validation must detect all of
these cases, so records are read as bytes, then split and validated here.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, TimestampNTZType

from marketlens.sources.schemas import INT, MODEL_TABLES, TEXT, TIME, Field, Table

# A comma, then either a quoted field with its inner quotes doubled or anything up to the next comma.
CSV_FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)'

# SQL template that unquotes a field. An unquoted empty field is null; a quoted one is the empty string.
VALUE = """CASE
    WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
    WHEN {field} != '' THEN {field}
END"""

# The required text format for each data type.
TYPE_PATTERNS = {
    IntegerType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(?:\.[0-9]+)?\z",
    TimestampNTZType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Matches timestamps that are valid in any year, which excludes February 29.
COMMON_TIMESTAMP_PATTERN = (
    r"[12]\d{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

PARSED_TYPES = tuple(
    dict.fromkeys(
        column.data_type
        for table in MODEL_TABLES
        for column in table.csv_fields
        if column.data_type != TEXT
    )
)


def record_text() -> Column:
    """Cast the record's bytes to a string without validating or modifying them."""
    return expr("string(raw_bytes)")


def is_utf8() -> Column:
    """Return true if the record is well-formed UTF-8."""
    return is_valid_utf8(record_text())


def has_multibyte() -> Column:
    """Return true if the record contains a non-ASCII byte. Assumes valid UTF-8."""
    return length(record_text()) < octet_length("raw_bytes")


def passes_fast_validation() -> Column:
    """Return true if a single regex match over the whole record proves it valid.

    This fast path accepts most records at a fraction of the cost of per-field validation. Records that
    fail it may still be valid: they may contain an escaped quote, a leap day or a number near its type's limit.
    """
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN string(raw_bytes) RLIKE r'{_valid_record_pattern(table)}'"
        for table in MODEL_TABLES
    )
    return is_utf8() & expr(f"CASE table_name {when_clauses} ELSE false END")


def _valid_record_pattern(table: Table) -> str:
    return (
        r"\A"
        + ",".join(
            _valid_field_pattern(column, column.name in table.required)
            for column in table.csv_fields
        )
        + r"\z"
    )


def _valid_field_pattern(column: Field, required: bool) -> str:
    if column.data_type == TEXT:
        unquoted, quoted = (
            f"[^{excluded}]{{1,{column.max_length or ''}}}+" for excluded in (',"', '"')
        )
    elif column.data_type == TIME:
        unquoted = quoted = COMMON_TIMESTAMP_PATTERN
    elif column.data_type == INT:
        unquoted = quoted = r"-?\d{1,9}+"
    else:
        unquoted = quoted = (
            rf"-?[0-8]?\d{{1,{column.data_type.precision - column.data_type.scale - 1}}}+(?:\.\d++)?"
        )
    return f'(?:{unquoted}|"{quoted}"{"" if required else "|"})'


def split_fields() -> Column:
    """Split a valid UTF-8 record into raw fields, preserving quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record_text()), lit(CSV_FIELD_PATTERN), 1
    )
    return when(record_text().contains('"'), quote_aware_split).otherwise(
        split(record_text(), ",")
    )


def value_at(position: int | str) -> Column:
    """Return the field value at a zero-based position, given as a literal or a column name."""
    return expr(VALUE.format(field=f"get(fields, {position})"))


def parse_int(value: Column) -> Column:
    """Parse the value as an int, returning null if it is malformed or overflows."""
    return when(value.rlike(TYPE_PATTERNS[IntegerType]), value.try_cast(INT))


def lookup_table_metadata(
    get_metadata: Callable[[Table], object], data_type: str
) -> Column:
    """Look up metadata for the record's table, returning null for an unknown table.

    The metadata is embedded in the plan as a literal, so records of all tables are validated in one pass.
    """
    metadata_json = json.dumps(
        {table.name: get_metadata(table) for table in MODEL_TABLES}
    )
    return from_json(lit(metadata_json), f"map<string, {data_type}>")[col("table_name")]


def column_names() -> Column:
    """Return the CSV column names of the record's table."""
    return lookup_table_metadata(
        lambda table: [column.name for column in table.csv_fields], "array<string>"
    )


def missing_positions() -> Column:
    """Return the zero-based positions of required fields that are null."""
    required_positions = lookup_table_metadata(
        lambda table: [
            i
            for i, column in enumerate(table.csv_fields)
            if column.name in table.required
        ],
        "array<int>",
    )
    return F.filter(required_positions, lambda position: get("fields", position) == "")


def field_errors() -> Column:
    """Return an error code per field: 'too_long', 'unparsable', 'overflow', or null if there is no error."""
    when_clauses = " ".join(
        f"""WHEN declared.type = '{data_type.simpleString()}' THEN CASE
            WHEN content NOT RLIKE r'{TYPE_PATTERNS[type(data_type)]}' THEN 'unparsable'
            WHEN try_cast(content AS {data_type.simpleString()}) IS NULL
            THEN '{"unparsable" if data_type == TIME else "overflow"}'
        END""" for data_type in PARSED_TYPES
    )
    return _transform_fields(
        f"CASE WHEN content IS NULL THEN NULL {when_clauses} WHEN length(content) > declared.max_length THEN 'too_long' END"
    )


def canonical_values() -> Column:
    """Return the record's values as canonical strings, so equal typed values such as 30 and 30.00 match."""
    type_names = (data_type.simpleString() for data_type in PARSED_TYPES)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN string(try_cast(content AS {name}))" for name in type_names
    )
    return _transform_fields(f"CASE declared.type {when_clauses} ELSE content END")


def _transform_fields(sql: str) -> Column:
    """Evaluate SQL over each field's `content` and its `declared` type and max_length."""
    field_schemas = lookup_table_metadata(
        lambda table: [
            {"type": column.data_type.simpleString(), "max_length": column.max_length}
            for column in table.csv_fields
        ],
        "array<struct<type: string, max_length: int>>",
    )
    field_values = expr(f"transform(fields, field -> {VALUE.format(field='field')})")
    return call_function(
        "zip_with", field_values, field_schemas, expr(f"(content, declared) -> {sql}")
    )


def typed_columns(table: Table) -> list[Column]:
    """Cast the fields of a valid record to the table's typed columns."""
    return [
        value_at(i).try_cast(column.data_type).alias(column.name)
        for i, column in enumerate(table.csv_fields)
    ]
