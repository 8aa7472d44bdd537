"""Reconcile metrics that should match and break down their discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, lit, when

from marketlens.functions.delivery import (
    DELIVERED,
    PURCHASED,
    is_after_estimate,
    is_late,
)
from marketlens.functions.numbers import item_amount, money, money_total, ratio, total
from marketlens.functions.times import month_key
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import with_category


def compare_late_rules(orders: DataFrame) -> DataFrame:
    """Return a single row of late order counts and on-time rates under the whole-day and timestamp rules."""
    delivered = count(DELIVERED)
    late_by_days = count_if(is_late() == 1)
    late_by_timestamp = count_if(is_after_estimate())
    return orders.agg(
        delivered.alias("delivered_orders"),
        late_by_days.alias("late_by_days"),
        late_by_timestamp.alias("late_by_timestamp"),
        (late_by_timestamp - late_by_days).alias("differing_orders"),
        ratio(delivered - late_by_days, delivered).alias("on_time_rate_days"),
        ratio(delivered - late_by_timestamp, delivered).alias("on_time_rate_timestamp"),
    )


def bridge_revenue(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Split monthly revenue in the order facts into the amounts the seller view excludes and includes.

    The seller view excludes items without a known seller and items with a null price or freight value.
    """
    has_seller = col("known").isNotNull()
    is_complete = col("price").isNotNull() & col("freight_value").isNotNull()
    amount_conditions = {
        "order_revenue": lit(True),
        "no_seller_amount": ~has_seller,
        "incomplete_amount": has_seller & ~is_complete,
        "seller_revenue": has_seller & is_complete,
    }
    order_totals = (
        items.join(
            sellers.select("seller_id", lit(True).alias("known")), "seller_id", "left"
        )
        .groupBy("order_id")
        .agg(
            *(
                F.sum(when(condition, item_amount())).alias(name)
                for name, condition in amount_conditions.items()
            ),
            count_if(~(has_seller & is_complete)).alias("unmatched_items"),
        )
    )
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy(month_key(PURCHASED).alias("order_month"))
        .agg(
            *(money_total(name).alias(name) for name in amount_conditions),
            total("unmatched_items").alias("unmatched_items"),
        )
    )


def compare_category_rules(market: Marketplace) -> DataFrame:
    """Compare category revenue attributed by each order's main category with that attributed by item category.

    Items are aggregated by order and category first, so each window partition has at most one row per category.
    """
    main_category = first("category").over(
        Window.partitionBy("order_id").orderBy(desc("items"), "category")
    )
    is_main_rule = col("rule") == "main"
    return (
        with_category(market.items, market)
        .groupBy("order_id", "category")
        .agg(count("*").alias("items"), F.sum(item_amount()).alias("amount"))
        .join(market.orders, "order_id", "left_semi")
        .select("amount", main_category.alias("main"), col("category").alias("own"))
        .unpivot("amount", ["main", "own"], "rule", "category")
        .groupBy("category")
        .agg(
            money_total(when(is_main_rule, col("amount"))).alias(
                "main_category_revenue"
            ),
            money_total(when(~is_main_rule, col("amount"))).alias("own_item_revenue"),
        )
        .withColumn(
            "overstated_by",
            money(col("main_category_revenue") - col("own_item_revenue")),
        )
    )


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payment total differs from their item total by a cent or more."""
    item_totals = items.groupBy("order_id").agg(total(item_amount()).alias("billed"))
    payment_totals = payments.groupBy("order_id").agg(
        total("payment_value").alias("received")
    )
    difference = money("received") - money("billed")
    finding = (
        when(col("received").isNull(), "no_payment")
        .when(col("billed").isNull(), "no_items")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .where(difference != 0)
        .select(
            "order_id",
            "order_status",
            money("billed").alias("order_value"),
            money("received").alias("paid"),
            money(difference).alias("difference"),
            finding.alias("finding"),
        )
    )


def reconcile_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the on-time rate under the whole-day rule and the raw timestamp rule."""
    return compare_late_rules(Marketplace.at(spark, data_dir).orders)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the order facts and the seller view."""
    market = Marketplace.at(spark, data_dir)
    return bridge_revenue(market.orders, market.items, market.sellers)


def reconcile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much attributing whole orders to their main category distorts each category's revenue."""
    return compare_category_rules(Marketplace.at(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose payments don't match the value of their items."""
    market = Marketplace.at(spark, data_dir)
    return find_payment_mismatches(market.orders, market.items, market.payments)
