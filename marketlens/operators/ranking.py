"""Top-N rankings over large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number


def descending_order(measure: str, key: str) -> list[Column]:
    """Return the ranking sort order: `measure` descending, then `key` ascending, both with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(key)]


def top_n(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure`, with a 1-based `position` column.

    Each task selects its local top `n`, so only the final result is ranked in a single partition.
    """
    order_by = descending_order(measure, key)
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )
