"""Profile candidate keys and measure the join fan-out caused by duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from marketlens.functions.columns import as_column
from marketlens.functions.delivery import PURCHASED
from marketlens.functions.times import month_key
from marketlens.operators.frames import row_counts, union_by_name
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
)
from marketlens.views.calendar import build_date_dimension
from marketlens.views.catalog import LOCATIONS_VIEW, REVIEWS_VIEW
from marketlens.views.locations import build_zip_centroids
from marketlens.views.reviews import build_latest_reviews

CANDIDATE_KEYS = (
    (REVIEWS, ("review_id",)),
    (REVIEWS, ("order_id",)),
    (REVIEWS, ("review_id", "order_id")),
    (CUSTOMERS, ("customer_unique_id",)),
    (ORDERS, ("customer_id",)),
    (ITEMS, ("order_id",)),
    (ITEMS, ("order_id", "order_item_id")),
    (PAYMENTS, ("order_id",)),
    (GEOLOCATION, ("geolocation_zip_code_prefix",)),
)


def profile_candidate_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row of null and uniqueness statistics for a candidate key."""
    all_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key_columns)
    key_counts = df.groupBy(*key_columns).agg(
        expr("count(*) AS sharing"), expr(f"{all_not_null} AS complete")
    )
    return key_counts.selectExpr(
        "coalesce(sum(sharing), 0) AS row_count",
        "coalesce(sum(sharing) FILTER (WHERE NOT complete), 0) AS null_rows",
        "count_if(complete) AS distinct_keys",
        "count_if(complete AND sharing > 1) AS repeated_keys",
        "coalesce(max(sharing) FILTER (WHERE complete), 0) AS max_rows_per_key",
        "count_if(NOT complete OR sharing > 1) = 0 AS is_key",
    )


def measure_fanout(
    left: DataFrame, left_key: Column | str, right: DataFrame, right_key: Column | str
) -> DataFrame:
    """Return the join keys that would duplicate left rows, with their fan-out. Only per-key counts are joined."""

    def count_by_key(df: DataFrame, key: Column | str, alias: str) -> DataFrame:
        return df.groupBy(as_column(key).alias("join_key")).agg(count("*").alias(alias))

    joined_rows = col("left_rows") * col("right_rows")
    return (
        count_by_key(left, left_key, "left_rows")
        .join(
            count_by_key(right, right_key, "right_rows").where(col("right_rows") > 1),
            "join_key",
        )
        .withColumns(
            {"joined_rows": joined_rows, "extra_rows": joined_rows - col("left_rows")}
        )
    )


def profile_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nine candidate keys by comparing row counts with distinct counts."""
    market = Marketplace.at(spark, data_dir)
    return union_by_name(
        profile_candidate_key(market.table(table), key).select(
            lit(f"{table.name}.{'+'.join(key)}").alias("candidate"), "*"
        )
        for table, key in CANDIDATE_KEYS
    )


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that cause fan-out in four common but error-prone joins."""
    market = Marketplace.at(spark, data_dir)
    joins = {
        "orders_calendar": (
            market.orders,
            month_key(PURCHASED),
            build_date_dimension(market.orders),
            "year_month",
        ),
        "items_payments": (market.items, "order_id", market.payments, "order_id"),
        "orders_reviews": (market.orders, "order_id", market.reviews, "order_id"),
        "customers_geolocation": (
            market.customers,
            "customer_zip_code_prefix",
            market.geolocation,
            "geolocation_zip_code_prefix",
        ),
    }
    return union_by_name(
        measure_fanout(*args).select(lit(name).alias("join_name"), "*")
        for name, args in joins.items()
    )


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts before and after deduplication for reviews and geolocation samples."""
    market = Marketplace.at(spark, data_dir)
    relations = {
        REVIEWS.name: market.reviews,
        GEOLOCATION.name: market.geolocation,
        REVIEWS_VIEW: build_latest_reviews(market.reviews),
        LOCATIONS_VIEW: build_zip_centroids(market.geolocation),
    }
    return row_counts(relations, "relation_name")
