"""Seller scorecards and the shipments they are aggregated from.

Scorecards are weighted by item: a two-item order counts twice in the means, and
`late_orders_count` counts late items, so it may exceed `orders_count` and is not a rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DecimalType

from marketlens.functions.delivery import is_after_estimate, delay_days
from marketlens.functions.numbers import MONEY, rounded_mean, total
from marketlens.operators.frames import prepare_lookup
from marketlens.sources.marketplace import Marketplace
from marketlens.views.locations import with_coordinates, build_zip_coordinates
from marketlens.views.reviews import get_order_scores

MEAN_SCORE_TYPE = DecimalType(13, 2)
MEAN_DAYS_TYPE = DecimalType(12, 1)


def build_shipments(market: Marketplace) -> DataFrame:
    """Aggregate items by seller and order and join the order columns, dropping null sellers and unmatched orders.

    `revenue` excludes items with a null price or freight value. `deadline` is the earliest
    shipping limit date.
    """
    item_totals = (
        market.items.dropna(subset="seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum(col("price") + col("freight_value")).alias("revenue"),
            F.sum("freight_value").alias("freight"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    return item_totals.join(market.orders, "order_id")


def item_weighted_mean(value: Column, result_type: DecimalType) -> Column:
    """Return the exactly rounded mean of `value` over shipments, weighted by item count and ignoring nulls."""
    item_count = col("items")
    return rounded_mean(
        F.sum(value * item_count),
        F.sum(when(value.isNotNull(), item_count)),
        result_type,
    )


def aggregate_seller_totals(market: Marketplace, reviews: bool = False) -> DataFrame:
    """Return seller columns with sales, delay and optional review metrics for each known seller with shipments."""
    shipments = build_shipments(market)
    measures = [
        count("*").alias("orders_count"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        item_weighted_mean(
            when(is_after_estimate(), delay_days()), MEAN_DAYS_TYPE
        ).alias("avg_delay_days"),
        item_weighted_mean(delay_days(), MEAN_DAYS_TYPE).alias("signed_delay_days"),
        total(when(is_after_estimate(), col("items"))).alias("late_orders_count"),
    ]
    if reviews:
        shipments = shipments.join(get_order_scores(market.reviews), "order_id", "left")
        measures.append(
            item_weighted_mean(col("review_score"), MEAN_SCORE_TYPE).alias(
                "avg_review_score"
            )
        )
    return (
        shipments.groupBy("seller_id").agg(*measures).join(market.sellers, "seller_id")
    )


def build_seller_performance(market: Marketplace, reviews: bool = True) -> DataFrame:
    """Build one row per seller with sales. The mean delay covers late items only, so early deliveries don't offset it."""
    coordinates = prepare_lookup(build_zip_coordinates(market.geolocation))
    return with_coordinates(
        aggregate_seller_totals(market, reviews), "seller", coordinates
    ).select(
        "seller_id",
        "seller_city",
        "seller_state",
        col("seller_lat").alias("lat"),
        col("seller_lng").alias("lng"),
        "orders_count",
        "revenue",
        *(["avg_review_score"] if reviews else []),
        "avg_delay_days",
        "late_orders_count",
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seller scorecards: location, order count, revenue, mean review score, and count and mean delay of late items."""
    return build_seller_performance(Marketplace.at(spark, data_dir))
