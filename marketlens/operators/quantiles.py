"""Exact quantiles per group, without sorting or collecting large groups.

The search for each target rank starts with the group's full value range. While a range has too many
rows, a histogram narrows it to the bucket containing that rank. Each iteration requires a scan but
shuffles only counts. The rows in the remaining small ranges are then sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    floor,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from marketlens.functions.numbers import or_zero
from marketlens.operators.frames import join_null_safe, materialize
from marketlens.operators.running import ROWS_PER_TASK

Rank = Callable[[Column], Column]

HISTOGRAM_BUCKETS = 4096


def percentile_rank(percent: int) -> Rank:
    """Return a function that computes the percentile's nearest rank, `ceil(count * percent / 100)`."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def upper_middle_rank(count: Column) -> Column:
    """Return the rank of the upper median. Use `percentile_rank(50)` for the lower median."""
    return shiftright(count, 1) + 1


def values_at_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, Rank],
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per group with `value_count`, `value_mean` and one column per entry in `ranks`.

    Each rank function maps the value count to a 1-based position in ascending order.
    Values are compared as doubles and must be finite; nulls are ignored. `df` is scanned
    multiple times.
    """
    values = df.select(
        *group_keys, col(value_column).cast("double").alias("_value")
    ).dropna(subset="_value")
    count = col("value_count")
    target_ranks = [
        struct(lit(name).alias("_name"), rank_fn(count).alias("_rank"))
        for name, rank_fn in ranks.items()
    ]
    searches = materialize(
        values.groupBy(*group_keys)
        .agg(
            F.count("*").alias("value_count"),
            avg("_value").alias("value_mean"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .select("*", count.alias("_size"), inline(array(*target_ranks)))
    )

    is_unresolved = col("_low") < col("_high")
    is_oversized = is_unresolved & (col("_size") > max_rows)
    while not searches.where(is_oversized).isEmpty():
        narrowed = _narrow_search_ranges(
            values, searches.where(is_oversized), group_keys
        )
        searches = materialize(searches.where(~is_oversized).unionByName(narrowed))

    quantiles = _select_ranked_values(
        values, searches.where(is_unresolved), group_keys
    ).unionByName(searches.where(~is_unresolved).withColumn("_value", col("_low")))
    return quantiles.groupBy(*group_keys, "value_count", "value_mean").agg(
        *(
            F.max(when(col("_name") == name, col("_value"))).alias(name)
            for name in ranks
        )
    )


def _filter_to_search_ranges(
    values: DataFrame, searches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Filter values to the search ranges. A group's ranges are equal or disjoint, so no rows are duplicated."""
    ranges = searches.select(*group_keys, "_low", "_high").distinct()
    return join_null_safe(values, ranges, group_keys).where(
        col("_value").between(col("_low"), col("_high"))
    )


def _narrow_search_ranges(
    values: DataFrame, searches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    bucket = floor(
        (col("_value") - col("_low")) / (col("_high") - col("_low")) * HISTOGRAM_BUCKETS
    )
    lower_buckets = (
        Window.partitionBy(*group_keys, "_low")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        _filter_to_search_ranges(values, searches, group_keys)
        .groupBy(*group_keys, "_low", bucket.alias("_bucket"))
        .agg(
            F.count("*").alias("_count"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
        .withColumn("_below", or_zero(F.sum("_count").over(lower_buckets)))
    )
    rank_in_bucket = col("_rank") - col("_below")
    return (
        join_null_safe(searches, histogram, [*group_keys, "_low"])
        .where(rank_in_bucket.between(1, col("_count")))
        .withColumns(
            {
                "_rank": rank_in_bucket,
                "_low": col("_min"),
                "_high": col("_max"),
                "_size": col("_count"),
            }
        )
        .select(searches.columns)
    )


def _select_ranked_values(
    values: DataFrame, searches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy(*group_keys, "_low").orderBy("_value"))
        .cast("long")
    )
    ranked = _filter_to_search_ranges(values, searches, group_keys).select(
        *group_keys, "_low", "_value", rank.alias("_rank")
    )
    return join_null_safe(ranked, searches, [*group_keys, "_low", "_rank"])
