"""Delivery page: on-time versus late orders, delay by state, delay trend and impact on review scores.

Trends group by the fact table's month column. Joining the daily calendar on month would fan out
each order to one row per day and push rates above 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from marketlens.dashboard.totals import rollup_measures, compute_subtotals, summarise
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import outcome
from marketlens.functions.numbers import ratio
from marketlens.functions.times import explode_periods
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish
from marketlens.views.orders import FactJoin, build_order_facts

DELAY_MEASURES = (
    "late_rate",
    "avg_delivery_days",
    "avg_delay_days",
    "avg_late_delay_days",
)
PAGE_MEASURES = (
    "on_time_orders",
    "late_orders",
    "undelivered_orders",
    "on_time_rate",
    *DELAY_MEASURES,
)

ON_TIME_TARGET = 0.9

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def build_delivery_table(facts: DataFrame) -> DataFrame:
    """Compute overall and per-state delivery measures for each slicer period."""
    visual_dimensions = {"total": lit(None), "state": col("customer_state")}
    return (
        compute_subtotals(facts, ["order_month", "customer_state"], PAGE_MEASURES)
        .select(
            "*",
            explode_periods(),
            unpivot_columns(visual_dimensions, "visual", "member"),
        )
        .groupBy("period", "visual", col("member").alias("customer_state"))
        .agg(*rollup_measures(PAGE_MEASURES))
    )


def summarise_delivery_outcomes(facts: DataFrame) -> DataFrame:
    """Count on-time, late and undelivered orders, with the on-time and late shares of delivered orders."""
    is_delivered = col("is_late").isNotNull()
    share = ratio(
        "orders_count", F.sum("orders_count").over(Window.partitionBy(is_delivered))
    )
    return summarise(facts, ["is_late"], ["orders_count"]).select(
        outcome().alias("outcome"),
        "orders_count",
        when(is_delivered, share).alias("delivered_share"),
    )


def summarise_delays_by(facts: DataFrame, group_key: str) -> DataFrame:
    """Compute the delivered order count, late rate, and average delivery time and delays by `group_key`."""
    return summarise(facts, [group_key], ("delivered_orders", *DELAY_MEASURES))


def compute_on_time_status(
    facts: DataFrame, target: float = ON_TIME_TARGET
) -> DataFrame:
    """Compute the on-time rate, its Wilson interval and a traffic-light `status` per month and state with deliveries.

    The status is 'red' only if the entire interval is below the target. Other rates below the target
    are 'amber', so a single late delivery in a low-volume month does not trigger an alert.
    """
    sample_size = col("delivered_orders")
    rate = col("on_time_rate")
    z2_over_n = CONFIDENCE_Z_SCORE**2 / sample_size
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    margin = sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4) / (
        1 + z2_over_n
    )
    status = (
        when(centre + margin < target, "red")
        .when(rate < target, "amber")
        .otherwise("green")
    )
    delivered = facts.dropna(subset="is_late")
    return summarise(
        delivered,
        ["order_month", "customer_state"],
        ("delivered_orders", "on_time_rate"),
    ).withColumns(
        {
            "lowest_likely_rate": centre - margin,
            "highest_likely_rate": centre + margin,
            "status": status,
        }
    )


def summarise_scores_by_lateness(facts: DataFrame) -> DataFrame:
    """Compute the order count, reviewed order count and average review score by `is_late`."""
    return summarise(
        facts, ["is_late"], ("orders_count", "reviewed_orders", "avg_review_score")
    )


def delivery_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the delivery page's stored table for every year and month slicer value."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    facts = build_order_facts(Marketplace.at(spark, data_dir), FactJoin.CUSTOMER)
    return publish(build_delivery_table(facts), f"{output_dir}/delivery")


def delivery_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by delivery outcome: on time, late or undelivered."""
    return summarise_delivery_outcomes(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.NONE)
    )


def delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate, delivery time and delay by customer state."""
    return summarise_delays_by(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.CUSTOMER),
        "customer_state",
    )


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate, delivery time and delay by purchase month."""
    return summarise_delays_by(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.NONE), "order_month"
    )


def delivery_kpi_status(
    spark: SparkSession, data_dir: str, target: float = ON_TIME_TARGET
) -> DataFrame:
    """Classify each state's monthly on-time rate against a target, accounting for sample size."""
    return compute_on_time_status(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.CUSTOMER), target
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores across late, on-time and undelivered orders."""
    return summarise_scores_by_lateness(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.REVIEW)
    )
