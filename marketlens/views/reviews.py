"""Deduplicate reviews to the latest one per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marketlens.sources.marketplace import Marketplace

MAX_LOW_SCORE = 2


def is_low_score() -> Column:
    """Return whether the review score is at most `MAX_LOW_SCORE`, or null if the score is null."""
    return col("review_score") <= MAX_LOW_SCORE


def review_sort_key() -> Column:
    """Return a struct that sorts an order's reviews from oldest to newest.

    A null creation date sorts as the newest. Ties are broken by answer timestamp and then by score,
    both ascending with nulls first.
    """
    is_undated_sql = "review_creation_date IS NULL AS undated"
    return expr(
        f"struct({is_undated_sql}, review_creation_date, review_answer_timestamp, review_score)"
    )


def latest_review_aggs() -> list[Column]:
    """Return aggregate expressions for the score and creation date of each group's latest review."""
    latest = F.max(review_sort_key())
    return [
        latest[name].alias(name) for name in ("review_score", "review_creation_date")
    ]


def build_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per order id, including the null id. Partial aggregation runs before the shuffle."""
    return reviews.groupBy("order_id").agg(*latest_review_aggs())


def get_order_scores(reviews: DataFrame) -> DataFrame:
    """Return the latest `review_score` for each `order_id`."""
    return build_latest_reviews(reviews).select("order_id", "review_score")


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently created review of each order."""
    return build_latest_reviews(Marketplace.at(spark, data_dir).reviews)
