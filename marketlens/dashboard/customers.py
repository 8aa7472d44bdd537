"""Customer page: review score distribution, review score by category and repeat customer rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marketlens.dashboard.totals import summarise
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.numbers import ratio
from marketlens.functions.times import explode_periods
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish
from marketlens.views.orders import FactJoin, build_order_facts

BUYER = "customer_unique_id"


def buyer_measures() -> dict[str, Column]:
    """Return aggregate expressions over one row per buyer with `orders_count`, excluding null buyer IDs."""
    buyers = count(BUYER)
    repeat_buyers = count_if(col(BUYER).isNotNull() & (col("orders_count") > 1))
    return {
        "buyers": buyers,
        "repeat_buyers": repeat_buyers,
        "repeat_customer_rate": ratio(repeat_buyers, buyers),
    }


def compute_repeat_rate(facts: DataFrame) -> DataFrame:
    """Return a single row with the buyer count and the count and share of buyers with multiple orders."""
    orders_per_buyer = summarise(facts, [BUYER], ["orders_count"])
    return orders_per_buyer.agg(
        *(measure.alias(name) for name, measure in buyer_measures().items())
    )


def compute_score_distribution(facts: DataFrame) -> DataFrame:
    """Count orders per review score and compute their share of all reviewed orders."""
    is_reviewed = col("review_score").isNotNull()
    share = ratio(
        "orders_count", F.sum("orders_count").over(Window.partitionBy(is_reviewed))
    )
    return summarise(
        facts.where(is_reviewed), ["review_score"], ["orders_count"]
    ).withColumn("share", share)


def summarise_scores_by_category(facts: DataFrame) -> DataFrame:
    """Return the reviewed order count and average score for each main category with reviews."""
    return summarise(
        facts.dropna(subset="review_score"),
        ["main_category"],
        ("reviewed_orders", "avg_review_score"),
    )


def build_customer_review_table(
    review_facts: DataFrame, buyer_facts: DataFrame
) -> DataFrame:
    """Compute the numerator, denominator and ratio for the page's three visuals, per slicer period.

    `review_facts` needs each order's category and review score, and `buyer_facts` needs its buyer ID.
    The full fact table can be passed for both.
    """
    visuals = _build_review_visuals(review_facts).unionByName(
        _build_repeat_rate_visual(buyer_facts), allowMissingColumns=True
    )
    return visuals.withColumn("measure", ratio("numerator", "denominator"))


def _build_review_visuals(facts: DataFrame) -> DataFrame:
    visual_dimensions = {
        "score": col("review_score").cast("string"),
        "category": col("main_category"),
    }
    is_score_visual = col("visual") == "score"
    total_reviewed = F.sum("orders").over(Window.partitionBy("period", "visual"))
    return (
        facts.dropna(subset="review_score")
        .groupBy("order_month", "main_category", "review_score")
        .agg(count("*").alias("orders"))
        .select(
            "*",
            explode_periods(),
            unpivot_columns(visual_dimensions, "visual", "member"),
        )
        .groupBy("period", "visual", "member")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(col("orders") * col("review_score")).alias("points"),
        )
        .select(
            "period",
            "visual",
            "member",
            when(is_score_visual, col("orders"))
            .otherwise(col("points"))
            .alias("numerator"),
            when(is_score_visual, total_reviewed)
            .otherwise(col("orders"))
            .alias("denominator"),
        )
    )


def _build_repeat_rate_visual(facts: DataFrame) -> DataFrame:
    """Count buyers and repeat buyers separately for each period, since they are not additive across months."""
    measures = buyer_measures()
    return (
        facts.select(BUYER, explode_periods())
        .groupBy("period", BUYER)
        .agg(count("*").alias("orders_count"))
        .groupBy("period")
        .agg(
            measures["repeat_buyers"].alias("numerator"),
            measures["buyers"].alias("denominator"),
        )
        .withColumn("visual", lit("repeat"))
    )


def customer_review_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the customer page's stored table for every year and month slicer value."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    market = Marketplace.at(spark, data_dir)
    table = build_customer_review_table(
        build_order_facts(market, FactJoin.CATEGORY | FactJoin.REVIEW),
        build_order_facts(market, FactJoin.CUSTOMER),
    )
    return publish(table, f"{output_dir}/customer_review")


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviewed orders per score."""
    return compute_score_distribution(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.REVIEW)
    )


def review_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review score by main category."""
    return summarise_scores_by_category(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.CATEGORY | FactJoin.REVIEW
        )
    )


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers who ordered more than once."""
    return compute_repeat_rate(
        build_order_facts(Marketplace.at(spark, data_dir), FactJoin.CUSTOMER)
    )
