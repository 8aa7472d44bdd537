"""Running sums, minima and maxima over ordered groups of any size.

A standard window processes each group in a single task. Here, oversized groups are range-partitioned
by their sort order. The window is evaluated within each range, and the result is merged with the
aggregates of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from marketlens.functions.numbers import or_zero
from marketlens.operators.frames import join_null_safe, materialize

ROWS_PER_TASK = 200_000
RANGE_COLUMN = "_range"
UNSPLIT_RANGE_ID = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function and a function to merge partial aggregates across ranges."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: or_zero(partial) + or_zero(carry)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null if the window frame has no values."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null if the window frame has no values."""
    return RunningAggregate(value, F.min, least)


def find_oversized_groups(
    df: DataFrame, group_keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys and `group_rows` count of groups exceeding `max_rows`, or None if there are none."""
    oversized = (
        df.groupBy(*group_keys)
        .agg(count("*").alias("group_rows"))
        .where(col("group_rows") > max_rows)
    )
    return None if oversized.isEmpty() else materialize(oversized)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a sort order that must be unique within each group."""

    ranged: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    any_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_keys: Sequence[str],
        order_by: Sequence[Column | str],
        max_rows: int = ROWS_PER_TASK,
    ) -> OrderedGroups:
        """Range-partition groups exceeding `max_rows`, or the whole table if `group_keys` is empty."""

        def split_into_ranges(large_df: DataFrame) -> DataFrame:
            # Range boundaries are sampled, so materialize the result to keep range IDs stable downstream.
            return materialize(
                large_df.repartitionByRange(*group_keys, *order_by).withColumn(
                    RANGE_COLUMN, spark_partition_id()
                )
            )

        if not group_keys:
            return cls(split_into_ranges(df), group_keys, order_by, any_cut=True)
        oversized = find_oversized_groups(df, group_keys, max_rows)
        if oversized is None:
            return cls(
                df.withColumn(RANGE_COLUMN, lit(UNSPLIT_RANGE_ID)),
                group_keys,
                order_by,
                any_cut=False,
            )
        small_df = join_null_safe(df, oversized, group_keys, "left_anti").withColumn(
            RANGE_COLUMN, lit(UNSPLIT_RANGE_ID)
        )
        large_df = join_null_safe(df, oversized, group_keys, "left_semi")
        return cls(
            small_df.unionByName(split_into_ranges(large_df)),
            group_keys,
            order_by,
            any_cut=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all aggregates added so far, excluding the internal range ID."""
        return self.ranged.drop(RANGE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their range assignments."""
        return replace(self, ranged=self.ranged.where(condition))

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates over the preceding rows in each group, excluding the current row."""
        return self._accumulate(aggregates, self.order, col(RANGE_COLUMN))

    def after(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates over the following rows in each group. All sort columns must be ascending."""
        return self._accumulate(
            aggregates, [desc(column) for column in self.order], desc(RANGE_COLUMN)
        )

    def _accumulate(
        self,
        aggregates: dict[str, RunningAggregate],
        order_by: Sequence,
        range_order: Column,
    ) -> OrderedGroups:
        window = (
            Window.partitionBy(RANGE_COLUMN, *self.group)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_columns = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        ranged = self.ranged.withColumns(partial_columns)
        carry_columns = dict.fromkeys(aggregates, lit(None))
        if self.any_cut:
            # Only a range's first group can start in an earlier range, so this broadcasts at most one row per range.
            carry_df = broadcast(self._carried(aggregates, range_order))
            ranged = join_null_safe(
                ranged, carry_df, [RANGE_COLUMN, *self.group], "left"
            )
            carry_columns = {name: col("_carried")[name] for name in aggregates}
        merged_columns = {
            name: agg.merge(col(name), carry_columns[name])
            for name, agg in aggregates.items()
        }
        return replace(self, ranged=ranged.withColumns(merged_columns).drop("_carried"))

    def _carried(
        self, aggregates: dict[str, RunningAggregate], range_order: Column
    ) -> DataFrame:
        """Return the aggregates over preceding ranges for each group that continues into a later range."""
        range_totals = (
            self.ranged.where(col(RANGE_COLUMN) != UNSPLIT_RANGE_ID)
            .groupBy(RANGE_COLUMN, *self.group)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_ranges = (
            Window.partitionBy(*self.group)
            .orderBy(range_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = struct(
            *(
                agg.aggregate(name).over(preceding_ranges).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry = when(count("*").over(preceding_ranges) > 0, prefix_totals)
        return range_totals.select(
            RANGE_COLUMN, *self.group, carry.alias("_carried")
        ).dropna(subset="_carried")
