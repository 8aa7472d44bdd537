"""Build an SCD Type 2 order status history from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from marketlens.operators.running import (
    ROWS_PER_TASK,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import store


def build_status_periods(
    orders: DataFrame, updates: DataFrame, max_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per order and run of consecutive identical statuses, numbered by `version`.

    The stored order provides the initial state, with a null `valid_from`. Updates are deduplicated.
    """
    state_columns = ("changed_at", "update_id", "order_status")
    states = updates.select("order_id", *state_columns).distinct()
    states = states.unionByName(
        orders.select("order_id", "order_status"), allowMissingColumns=True
    )
    is_period_start = col("previous").isNull() | ~col(
        "previous.order_status"
    ).eqNullSafe(col("order_status"))
    periods = (
        OrderedGroups.of(states, ["order_id"], ["changed_at", "update_id"], max_rows)
        .before(previous=running_max(struct(*state_columns)))
        .where(is_period_start)
        .before(earlier_periods=running_sum(lit(1)))
        .after(valid_to=running_min("changed_at"))
    )
    return periods.rows.select(
        "order_id",
        (col("earlier_periods") + 1).cast("int").alias("version"),
        "order_status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the order status history, with validity intervals, from the change feed."""
    output_dir = output_dir or new_shared_path(spark, "history")
    market = Marketplace.at(spark, data_dir)
    return store(
        build_status_periods(market.orders, market.updates),
        f"{output_dir}/order_status_history",
    )
