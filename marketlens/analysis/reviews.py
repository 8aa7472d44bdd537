"""Impact of late delivery on review scores and text, and score revisions dropped by deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    sqrt,
    var_samp,
    when,
)

from marketlens.functions.delivery import DELIVERED, is_late
from marketlens.functions.numbers import ratio
from marketlens.functions.text import lower_composed, words
from marketlens.operators.frames import materialize
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import FactJoin, build_order_facts
from marketlens.views.reviews import review_sort_key

MIN_TERM_LENGTH = 3
MIN_REVIEWS_PER_TERM = 5

# Tokenization never produces this term. It is appended to every review, so its row holds the overall counts.
ALL_REVIEWS_SENTINEL = ""


def compute_score_gap(facts: DataFrame) -> DataFrame:
    """Compute mean on-time and late review scores per category, with their difference and its standard error."""
    on_time_score, late_score = (
        when(col("is_late") == flag, col("review_score")) for flag in (0, 1)
    )
    gap_variance = ratio(var_samp(on_time_score), count(on_time_score)) + ratio(
        var_samp(late_score), count(late_score)
    )
    return (
        facts.dropna(subset=["is_late", "review_score"])
        .groupBy("main_category")
        .agg(
            count(on_time_score).alias("on_time_orders"),
            count(late_score).alias("late_orders"),
            avg(on_time_score).alias("on_time_score"),
            avg(late_score).alias("late_score"),
            (avg(on_time_score) - avg(late_score)).alias("score_gap"),
            sqrt(gap_variance).alias("gap_std_error"),
        )
    )


def compare_terms(
    reviews: DataFrame, orders: DataFrame, min_reviews: int = MIN_REVIEWS_PER_TERM
) -> DataFrame:
    """Compute review counts and late-delivery lift for each term in the review messages of delivered orders."""
    delivered_orders = orders.dropna(subset=DELIVERED).select(
        "order_id", is_late().alias("is_late")
    )
    terms = array_distinct(
        words(lower_composed(col("review_comment_message")), MIN_TERM_LENGTH)
    )
    is_total_row = col("term") == ALL_REVIEWS_SENTINEL
    review_count = col("late_reviews") + col("on_time_reviews")
    term_counts = materialize(
        reviews.dropna(subset="review_comment_message")
        .join(delivered_orders, "order_id")
        .withColumn("terms", array_append(terms, ALL_REVIEWS_SENTINEL))
        .withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            count_if(col("is_late") == 1).alias("late_reviews"),
            count_if(col("is_late") == 0).alias("on_time_reviews"),
            avg("review_score").alias("avg_review_score"),
        )
        .where(review_count >= min_reviews)
    )
    late_share = ratio("late_reviews", review_count)
    lift = ratio(
        late_share, term_counts.where(is_total_row).select(late_share).scalar()
    )
    return term_counts.where(~is_total_row).select(
        "term",
        "late_reviews",
        "on_time_reviews",
        lift.alias("late_lift"),
        "avg_review_score",
    )


def count_score_revisions(reviews: DataFrame) -> DataFrame:
    """Count orders with multiple reviews by their first score and the score retained after deduplication."""
    has_single_review_id = (count("review_id") == count("*")) & (
        F.min("review_id") == F.max("review_id")
    )
    return (
        reviews.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min(review_sort_key())["review_score"].alias("first_score"),
            F.max(review_sort_key())["review_score"].alias("kept_score"),
            (count("*") - 1).alias("dropped"),
            has_single_review_id.alias("one_id"),
        )
        .where(col("dropped") > 0)
        .groupBy("first_score", "kept_score")
        .agg(
            count("*").alias("orders_count"),
            F.sum("dropped").alias("dropped_reviews"),
            count_if("one_id").alias("same_id_orders"),
        )
    )


def late_review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the review score gap between on-time and late deliveries per category, with its standard error."""
    return compute_score_gap(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.CATEGORY | FactJoin.REVIEW
        )
    )


def review_terms_by_lateness(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS_PER_TERM
) -> DataFrame:
    """Compare the terms used in reviews of late and on-time deliveries."""
    market = Marketplace.at(spark, data_dir)
    return compare_terms(market.reviews, market.orders, min_reviews)


def review_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how scores changed on orders that were reviewed more than once."""
    return count_score_revisions(Marketplace.at(spark, data_dir).reviews)
