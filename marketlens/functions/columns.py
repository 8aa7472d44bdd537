"""General column helpers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_one_of(column: str, values: Collection) -> Column:
    """Null-safe `isin`: a None in `values` matches null."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def unpivot_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Unpivot `columns` into one row per entry, with its name in `label_col` and its value in `value_col`."""
    entries = (
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in columns.items()
    )
    return inline(array(*entries))
