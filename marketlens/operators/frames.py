"""Utilities for combining, materializing, caching and repartitioning DataFrames."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, explode, lit

from marketlens.session import SHUFFLE_PARTITIONS
from marketlens.sources.folders import scratch_folder, temporary_folder

MAX_BROADCAST_ROWS = 2_000_000

Materialize = Callable[..., DataFrame]


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads the result.

    This truncates the lineage and survives executor loss. It also has the benefits of `prepare_lookup`,
    and Spark knows the table's size before shuffling the other side of a join.
    """
    return _write_and_read_back(
        rows, scratch_folder(rows.sparkSession, "step"), partition_by
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` function for a long job's intermediate tables, which are deleted on exit."""
    with temporary_folder(spark, "steps") as folder:
        yield lambda rows, *partition_by: _write_and_read_back(
            rows, f"{folder}/{uuid.uuid4().hex}", partition_by
        )


@contextmanager
def latest_table(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` function for iterative state. Each write deletes the previous table."""
    with ExitStack() as stack:

        def write(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_tables(spark))(rows)

        yield write


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    narrow: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the row count is at most `max_rows`. Assumes a few fixed-width columns."""
    return broadcast(narrow) if narrow.count() <= max_rows else narrow


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits, for streaming jobs that must not leave files behind.

    Lineage is preserved, so lost partitions can be recomputed. The count populates the cache and its size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate or join result before joining it on potentially skewed keys.

    Without its own shuffle, its size is unknown and adaptive query execution (AQE) cannot optimize the skewed
    join. With one, Spark broadcasts it if it is small and splits skewed partitions otherwise.
    """
    return lookup.hint("rebalance")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def row_counts(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return one row per DataFrame with its name in `label_column` and its `row_count`."""
    return union_by_name(
        df.agg(lit(name).alias(label_column), count("*").alias("row_count"))
        for name, df in frames.items()
    )


def with_column_computed_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column through a generator so predicate pushdown doesn't duplicate an expensive expression."""
    return rows.withColumn(name, expression).withColumn(name, explode(array(name)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left outer, left semi and left anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count before a step that fans out rows.

    AQE sizes tasks by their input and would otherwise coalesce such a step into too few partitions.
    """
    return rows.repartition(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)
