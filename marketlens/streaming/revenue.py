"""Incrementally aggregate daily revenue from the order and item streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.delivery import PURCHASED
from marketlens.functions.numbers import item_amount, money_total
from marketlens.functions.times import day_of, month_key
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    replay_as_stream,
    start_stream,
)
from marketlens.streaming.sinks import BatchId, LiveTable


def daily_revenue(spark: SparkSession, output_dir: str) -> LiveTable:
    """Return the table of order count, item count and revenue per purchase date."""
    return LiveTable(
        spark,
        f"{output_dir}/daily_revenue",
        ["purchase_date"],
        year("purchase_date").cast("string"),
    )


def start_daily_revenue_stream(
    orders: DataFrame, items: DataFrame, output_dir: str, config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts into `daily_revenue`. Items may arrive before or after their order.

    A stream-stream join would keep every item in state indefinitely, with all of an order's items in one
    task. A union aggregated by order also matches the streams, but keeps only one small state row per order.
    """
    events = orders.select(
        "order_id", day_of(PURCHASED).alias("purchase_date")
    ).unionByName(
        items.select("order_id", item_amount().alias("amount")),
        allowMissingColumns=True,
    )
    order_totals = events.groupBy("order_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        count("amount").alias("items_count"),
        F.sum("amount").alias("revenue"),
    )
    upsert_key = ["purchase_date", "order_id"]
    matched_table = LiveTable(
        orders.sparkSession,
        f"{output_dir}/matched_orders",
        upsert_key,
        month_key("purchase_date"),
    )
    revenue_table = daily_revenue(orders.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        changed_df = matched_table.upsert(
            batch_df.where("purchase_date IS NOT NULL AND items_count > 0"), batch_id
        )
        daily_totals = (
            matched_table.read_matching(
                changed_df.select("purchase_date").distinct(), ["purchase_date"]
            )
            .groupBy("purchase_date")
            .agg(
                count("*").alias("orders_count"),
                F.sum("items_count").alias("items_count"),
                money_total("revenue").alias("revenue"),
            )
        )
        revenue_table.upsert(daily_totals, batch_id)

    return start_stream(
        order_totals,
        "update",
        process_batch,
        f"{output_dir}/checkpoints/daily_revenue",
        config,
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders and items as two streams and return the revenue per purchase date."""
    output_dir = output_dir or new_shared_path(spark, "live")
    market = Marketplace.at(spark, data_dir)
    orders = replay_as_stream(market.orders, f"{output_dir}/landing/orders")
    items = replay_as_stream(market.items, f"{output_dir}/landing/items")
    start_daily_revenue_stream(orders, items, output_dir).awaitTermination()
    return daily_revenue(spark, output_dir).read()
