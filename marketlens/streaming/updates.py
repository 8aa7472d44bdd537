"""Streaming jobs on the order change feed: hourly monitoring and overdue order alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from marketlens.changes.orders import get_latest_updates
from marketlens.functions.delivery import DELIVERED, ESTIMATED, is_open_order, is_late
from marketlens.functions.numbers import total
from marketlens.functions.times import month_key, whole_days
from marketlens.operators.frames import cached
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import TIME
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    replay_as_stream,
    start_stream,
    unchanged,
)
from marketlens.streaming.sinks import (
    BatchId,
    LiveTable,
    append_idempotent,
    hash_bucket,
)

MAX_LAG = timedelta(days=7)
HOUR_STATUS_KEY = ("window_start", "order_status")

# Batch id for the initial load of existing orders, which precedes the stream's first batch.
INITIAL_BATCH = BatchId(-1)


def hourly_updates(spark: SparkSession, output_dir: str) -> LiveTable:
    """Return the table of update counts, late deliveries and maximum lag per hour and status."""
    return LiveTable(
        spark,
        f"{output_dir}/hourly_updates",
        HOUR_STATUS_KEY,
        month_key("window_start"),
    )


def too_late_updates(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the deduplicated table of updates excluded from the counts for exceeding `MAX_LAG`."""
    return StoredTable(spark, f"{output_dir}/too_late_updates")


def overdue_orders(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of open alerts, one per overdue order."""
    return StoredTable(spark, f"{output_dir}/overdue_orders")


def start_hourly_updates_stream(
    updates: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that maintains `hourly_updates` and routes updates lagging over a week to `too_late_updates`.

    Lateness depends on the message's own timestamps, not on processing time. There is no watermark,
    because duplicates must be detected however long after the original they arrive.
    """
    hourly_table = hourly_updates(updates.sparkSession, output_dir)
    late_table = too_late_updates(updates.sparkSession, output_dir)
    lag = col("sent_at") - col("changed_at")
    messages = updates.select(
        "update_id",
        window("changed_at", "1 hour")["start"].alias("window_start"),
        "order_status",
        is_late().alias("late_deliveries"),
        lag.cast("long").alias("max_lag_seconds"),
        when(lag > MAX_LAG, struct(*updates.columns)).alias("too_late"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as cached_df:
            append_idempotent(
                late_table,
                cached_df.dropna(subset="too_late").select("too_late.*"),
                batch_id,
            )
            totals = _merge_hourly_counts(
                cached_df.where("too_late IS NULL").withColumn("updates_count", lit(1))
            )
            if hourly_table.exists():
                totals = _merge_hourly_counts(
                    hourly_table.read_matching(totals, HOUR_STATUS_KEY).unionByName(
                        totals
                    )
                )
            hourly_table.upsert(totals, batch_id)

    return start_stream(
        deduplicate_stream(messages),
        "update",
        process_batch,
        f"{output_dir}/checkpoints/update_feed",
        config,
    )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOUR_STATUS_KEY).agg(
        F.sum("updates_count").alias("updates_count"),
        total("late_deliveries").alias("late_deliveries"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def start_overdue_orders_stream(
    orders: DataFrame, updates: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that maintains `overdue_orders`: open orders at least a day past their estimated delivery.

    The current time (`clock`) is the maximum event time seen across all orders. Only open orders are
    stored, and every batch checks them against that time, so an order can become overdue without
    receiving an update.
    """
    open_orders = LiveTable(
        updates.sparkSession,
        f"{output_dir}/awaited_orders",
        ["order_id"],
        hash_bucket("order_id"),
    )
    alerts = overdue_orders(updates.sparkSession, output_dir)
    state_columns = ("order_id", "order_status", ESTIMATED, DELIVERED, "changed_at")
    if not open_orders.exists():
        initial_df = orders.where(is_open_order()).withColumn(
            "changed_at", lit(None).cast(TIME)
        )
        open_orders.upsert(initial_df.select(*state_columns), INITIAL_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        changed_df = open_orders.upsert(batch_df, batch_id, keep=is_open_order())
        previous_event_time = lit(alerts.progress().get("clock")).cast(TIME)
        max_event_time = changed_df.agg(
            greatest(F.max("changed_at"), previous_event_time).cast("string")
        ).first()[0]
        overdue_df = (
            open_orders.read_where(
                col(ESTIMATED) <= lit(max_event_time).cast(TIME) - timedelta(days=1)
            )
            .withColumn("clock", lit(max_event_time).cast(TIME))
            .select(
                "order_id",
                "order_status",
                ESTIMATED,
                whole_days(ESTIMATED, "clock").alias("overdue_days"),
            )
        )
        alerts.replace(overdue_df, {"clock": max_event_time})

    checkpoint_path = f"{output_dir}/checkpoints/overdue_orders"
    return start_stream(
        get_latest_updates(updates).select(*state_columns),
        "update",
        process_batch,
        checkpoint_path,
        config,
    )


def stream_update_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream and count updates per hour and status, excluding duplicate and very late ones."""
    output_dir = output_dir or new_shared_path(spark, "live")
    updates = Marketplace.at(spark, data_dir).updates
    stream = replay_as_stream(updates, f"{output_dir}/landing/updates")
    start_hourly_updates_stream(stream, output_dir).awaitTermination()
    return hourly_updates(spark, output_dir).read()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream and return the open orders that are past their estimated delivery."""
    output_dir = output_dir or new_shared_path(spark, "live")
    market = Marketplace.at(spark, data_dir)
    orders = unchanged(market.orders, f"{output_dir}/landing/starting_orders")
    stream = replay_as_stream(market.updates, f"{output_dir}/landing/updates")
    start_overdue_orders_stream(orders, stream, output_dir).awaitTermination()
    return overdue_orders(spark, output_dir).read()
