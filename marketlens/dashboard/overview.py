"""Overview page: headline KPIs, revenue trend, top categories and revenue by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from marketlens.dashboard.totals import rollup_measures, compute_subtotals, summarise
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.numbers import ratio
from marketlens.functions.times import explode_periods
from marketlens.operators.ranking import descending_order, top_n
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish
from marketlens.views.orders import FactJoin, build_order_facts

TOP_CATEGORIES = 10
REVENUE_MEASURES = ("orders_count", "revenue", "avg_order_value")


def compute_headline_kpis(facts: DataFrame) -> DataFrame:
    """Return a single row with order count, revenue, on-time rate, average review score, and first and last month."""
    measures = ("orders_count", "revenue", "on_time_rate", "avg_review_score")
    return compute_subtotals(facts, ["order_month"], measures).agg(
        *rollup_measures(measures),
        F.min("order_month").alias("first_month"),
        F.max("order_month").alias("last_month"),
    )


def revenue_by(facts: DataFrame, group_key: str) -> DataFrame:
    """Compute order count, revenue and average order value by `group_key`."""
    return summarise(facts, [group_key], REVENUE_MEASURES)


def build_overview_table(
    facts: DataFrame, max_categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the overall total, all states and the top categories for each slicer period, ranked by revenue."""
    measures = ("orders_count", "revenue")
    visual_dimensions = {
        "total": lit(None),
        "state": col("customer_state"),
        "category": col("main_category"),
    }
    visual_window = Window.partitionBy("period", "visual")
    return (
        compute_subtotals(
            facts, ["order_month", "customer_state", "main_category"], measures
        )
        .select(
            "*",
            explode_periods(),
            unpivot_columns(visual_dimensions, "visual", "member"),
        )
        .groupBy("period", "visual", "member")
        .agg(*rollup_measures(measures))
        .select(
            "period",
            "visual",
            "member",
            row_number()
            .over(visual_window.orderBy(*descending_order("revenue", "member")))
            .alias("position"),
            *measures,
            ratio("revenue", F.sum("revenue").over(visual_window)).alias(
                "revenue_share"
            ),
        )
        .where((col("visual") != "category") | (col("position") <= max_categories))
    )


def overview_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the overview page's stored table for every year and month slicer value."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    facts = build_order_facts(
        Marketplace.at(spark, data_dir),
        FactJoin.CUSTOMER | FactJoin.VALUE | FactJoin.CATEGORY,
    )
    return publish(build_overview_table(facts), f"{output_dir}/overview")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, revenue, on-time rate, average review score and the months covered."""
    return compute_headline_kpis(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.VALUE | FactJoin.REVIEW
        )
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value by purchase month."""
    return revenue_by(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.VALUE),
        "order_month",
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value by customer state."""
    return revenue_by(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.CUSTOMER | FactJoin.VALUE
        ),
        "customer_state",
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value, attributing each order in full to its main category."""
    return revenue_by(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.VALUE | FactJoin.CATEGORY
        ),
        "main_category",
    )


def top_categories(
    spark: SparkSession, data_dir: str, length: int = TOP_CATEGORIES
) -> DataFrame:
    """Rank the top categories by revenue."""
    return top_n(
        category_performance(spark, data_dir), "revenue", "main_category", length
    )
