"""Seller reports beyond the scorecard: revenue concentration, trends, delivery history and delay attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from marketlens.dashboard.totals import summarise
from marketlens.functions.delivery import DELIVERED, HANDED_OVER, PURCHASED, is_late
from marketlens.functions.numbers import money, ratio
from marketlens.functions.times import month_key, month_number, month_start
from marketlens.operators.frames import materialize
from marketlens.operators.running import (
    ROWS_PER_TASK,
    OrderedGroups,
    running_max,
    running_sum,
)
from marketlens.sources.marketplace import Marketplace
from marketlens.views.reviews import get_order_scores
from marketlens.views.sellers import build_shipments, aggregate_seller_totals

LOOKBACK_PERIOD = timedelta(days=90)

# Shipment event types. Timestamp ties are broken in this order, so a delivery counts only
# for lookups strictly after it.
RECENT_START, PURCHASE, DELIVERY = range(3)


def compare_delay_metrics(seller_totals: DataFrame) -> DataFrame:
    """Compare each seller's mean delay over all deliveries with the mean over late deliveries.

    Estimates are conservative, so the overall mean is negative for nearly all sellers and masks late deliveries.
    """
    is_lateness_hidden = (col("signed_delay_days") < 0) & col(
        "avg_delay_days"
    ).isNotNull()
    return seller_totals.select(
        "seller_id",
        "orders_count",
        "signed_delay_days",
        col("avg_delay_days").alias("late_delay_days"),
        is_lateness_hidden.alias("lateness_hidden"),
    )


def rank_all_by_revenue(seller_totals: DataFrame) -> DataFrame:
    """Rank all sellers by revenue, with the cumulative share of revenue and of sellers."""
    sellers = materialize(
        seller_totals.select("seller_id", money("revenue").alias("revenue"))
    )
    grand_totals = sellers.agg(
        struct(F.sum("revenue").alias("revenue"), count("*").alias("sellers"))
    ).scalar()
    ranked = OrderedGroups.of(sellers, [], [desc("revenue"), "seller_id"]).before(
        sellers_ahead=running_sum(lit(1)), revenue_ahead=running_sum("revenue")
    )
    return ranked.rows.select(
        "seller_id",
        (col("sellers_ahead") + 1).alias("position"),
        "revenue",
        money(col("revenue_ahead") + col("revenue")).alias("running_revenue"),
    ).withColumns(
        {
            "running_share": ratio("running_revenue", grand_totals["revenue"]),
            "seller_share": ratio("position", grand_totals["sellers"]),
        }
    )


def compute_monthly_seller_metrics(
    shipments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute order counts, monthly and rolling three-month late rates and mean score per seller and purchase month.

    Unlike the scorecard, this counts each order once and measures lateness in whole days.
    """
    orders = (
        shipments.dropna(subset=PURCHASED)
        .join(get_order_scores(reviews), "order_id", "left")
        .withColumns({"month": month_start(PURCHASED), "is_late": is_late()})
    )
    measures = ("orders_count", "delivered_orders", "late_orders", "late_rate")
    window_3m = (
        Window.partitionBy("seller_id")
        .orderBy(month_number("month"))
        .rangeBetween(-2, 0)
    )
    return summarise(
        orders, ["seller_id", "month"], (*measures, "avg_review_score")
    ).select(
        "seller_id",
        month_key("month").alias("order_month"),
        *measures,
        ratio(
            F.sum("late_orders").over(window_3m),
            F.sum("delivered_orders").over(window_3m),
        ).alias("late_rate_3m"),
        "avg_review_score",
    )


def with_seller_history(
    shipments: DataFrame, max_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Count the seller's other deliveries before each dated shipment's purchase, overall and in the prior 90 days.

    Joining orders to their history would be quadratic per seller. Instead, purchases and deliveries
    are merged into one timeline per seller, and point-in-time lookups read its running totals.
    """
    shipment_times = materialize(
        shipments.select(
            "seller_id", "order_id", PURCHASED, DELIVERED, is_late().alias("late")
        )
    )
    event_times = array(col(PURCHASED) - LOOKBACK_PERIOD, PURCHASED, DELIVERED)
    events = (
        shipment_times.select("*", posexplode(event_times).alias("event", "at"))
        .dropna(subset="at")
        .drop(PURCHASED)
    )

    is_delivery = col("event") == DELIVERY
    is_late_delivery = is_delivery & (col("late") == 1)
    timeline = OrderedGroups.of(
        events, ["seller_id"], ["at", "event", "order_id"], max_rows
    ).before(
        deliveries=running_sum(is_delivery.cast("int")),
        late_deliveries=running_sum(is_late_delivery.cast("int")),
        last_late=running_max(when(is_late_delivery, struct("at", "order_id"))),
    )

    # An order whose delivery is recorded before its own purchase must not count itself.
    self_count = when(col(DELIVERED) < col("at"), 1).otherwise(0)
    prior_count = col("deliveries") - self_count
    prior_late_count = col("late_deliveries") - when(
        col("late") == 1, self_count
    ).otherwise(0)
    last_late_is_self = col("last_late.order_id") == col("order_id")

    def value_at(event_type: int, value: Column) -> Column:
        return F.max(when(col("event") == event_type, value))

    last_late_at = when(
        value_at(PURCHASE, last_late_is_self), value_at(DELIVERY, col("last_late.at"))
    ).otherwise(value_at(PURCHASE, col("last_late.at")))
    return (
        timeline.rows.groupBy("order_id", "seller_id")
        .agg(
            value_at(PURCHASE, prior_count).alias("prior_deliveries"),
            value_at(PURCHASE, prior_late_count).alias("prior_late"),
            (
                value_at(PURCHASE, prior_count) - value_at(RECENT_START, prior_count)
            ).alias("recent_deliveries"),
            (
                value_at(PURCHASE, prior_late_count)
                - value_at(RECENT_START, prior_late_count)
            ).alias("recent_late"),
            last_late_at.alias("last_late_at"),
        )
        .dropna(subset="prior_deliveries")
    )


def split_by_handover(shipments: DataFrame) -> DataFrame:
    """Count each seller's delivered orders, missed handover deadlines, and late orders by handover outcome."""
    missed_deadline = col(HANDED_OVER) > col("deadline")
    is_late_order = is_late() == 1
    return (
        shipments.dropna(subset=DELIVERED)
        .groupBy("seller_id")
        .agg(
            count("*").alias("delivered_orders"),
            count_if(missed_deadline).alias("missed_handovers"),
            count_if(is_late_order).alias("late_orders"),
            count_if(is_late_order & missed_deadline).alias("late_after_missed"),
            count_if(is_late_order & ~missed_deadline).alias("late_after_kept"),
            count_if(is_late_order & missed_deadline.isNull()).alias("late_unknown"),
        )
    )


def seller_signed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's mean delay over all deliveries with the mean over late deliveries only."""
    return compare_delay_metrics(
        aggregate_seller_totals(Marketplace.at(spark, data_dir))
    )


def seller_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with cumulative shares to show sales concentration."""
    return rank_all_by_revenue(aggregate_seller_totals(Marketplace.at(spark, data_dir)))


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each seller's monthly and rolling three-month late rates."""
    market = Marketplace.at(spark, data_dir)
    return compute_monthly_seller_metrics(build_shipments(market), market.reviews)


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's delivery history as of each order's purchase time."""
    return with_seller_history(build_shipments(Marketplace.at(spark, data_dir)))


def late_handover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each seller's late orders into those handed over after the deadline and those delayed in transit."""
    return split_by_handover(build_shipments(Marketplace.at(spark, data_dir)))
