"""Seller page: top sellers, longest delays, late delivery concentration and the seller map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketlens.functions.numbers import MONEY, ratio
from marketlens.operators.frames import materialize, union_by_name
from marketlens.operators.ranking import top_n
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish_all
from marketlens.views.sellers import build_seller_performance, aggregate_seller_totals

TOP_SELLERS = 10

# Exclude sellers with fewer orders from the lateness rankings, so a single late shipment doesn't flag a seller.
MIN_ORDERS = 10

RANKING_COLUMNS = (
    "seller_id",
    "seller_city",
    "seller_state",
    "orders_count",
    "revenue",
    "avg_review_score",
    "avg_delay_days",
    "late_orders_count",
)


def rank_by_revenue(sellers: DataFrame, length: int = TOP_SELLERS) -> DataFrame:
    """Return the top seller scorecards by revenue."""
    return top_n(sellers.select(*RANKING_COLUMNS), "revenue", "seller_id", length)


def rank_by_delay(
    sellers: DataFrame, length: int = TOP_SELLERS, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the top scorecards by average delay on late items, among sellers with at least `min_orders` orders."""
    eligible_sellers = sellers.where(col("orders_count") >= min_orders)
    return top_n(
        eligible_sellers.select(*RANKING_COLUMNS), "avg_delay_days", "seller_id", length
    )


def rank_by_late_share(
    sellers: DataFrame, length: int = TOP_SELLERS, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the eligible sellers with the most late items and their share of late items across all sellers."""
    counts = materialize(
        sellers.select("seller_id", "orders_count", "late_orders_count")
    )
    total_late = counts.agg(F.sum("late_orders_count")).scalar()
    cumulative_late = F.sum("late_orders_count").over(Window.orderBy("position"))
    return (
        top_n(
            counts.where(col("orders_count") >= min_orders),
            "late_orders_count",
            "seller_id",
            length,
        )
        .withColumn("so_far", cumulative_late)
        .withColumns(
            {
                "late_share": ratio("late_orders_count", total_late),
                "running_share": ratio("so_far", total_late),
            }
        )
        .drop("so_far")
    )


def build_map_points(sellers: DataFrame) -> DataFrame:
    """Aggregate seller count and revenue by location, excluding null coordinates."""
    return (
        sellers.dropna(subset=["lat", "lng"])
        .groupBy("lat", "lng")
        .agg(
            count("*").alias("sellers_count"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )


def build_seller_tables(
    sellers: DataFrame, length: int = TOP_SELLERS, min_orders: int = MIN_ORDERS
) -> dict[str, DataFrame]:
    """Build the combined rankings table and the map table, keyed by table name."""
    rankings = {
        "top_revenue": rank_by_revenue(sellers, length),
        "worst_delay": rank_by_delay(sellers, length, min_orders),
    }
    return {
        "seller_lists": union_by_name(
            df.select(lit(visual).alias("visual"), "*")
            for visual, df in rankings.items()
        ),
        "seller_map": build_map_points(sellers),
    }


def seller_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = TOP_SELLERS,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Refresh the seller page's stored rankings and map tables, and return the rankings."""
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    sellers = materialize(build_seller_performance(Marketplace.at(spark, data_dir)))
    return publish_all(build_seller_tables(sellers, length, min_orders), output_dir)[
        "seller_lists"
    ]


def top_sellers(
    spark: SparkSession, data_dir: str, length: int = TOP_SELLERS
) -> DataFrame:
    """Rank the top sellers by revenue."""
    return rank_by_revenue(
        aggregate_seller_totals(Marketplace.at(spark, data_dir), reviews=True), length
    )


def worst_delay_sellers(
    spark: SparkSession,
    data_dir: str,
    length: int = TOP_SELLERS,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Rank sellers by average delay on late deliveries, excluding low-volume sellers."""
    return rank_by_delay(
        aggregate_seller_totals(Marketplace.at(spark, data_dir), reviews=True),
        length,
        min_orders,
    )


def late_concentration(
    spark: SparkSession,
    data_dir: str,
    length: int = TOP_SELLERS,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Report the sellers with the most late deliveries and their cumulative share of the total."""
    return rank_by_late_share(
        aggregate_seller_totals(Marketplace.at(spark, data_dir)), length, min_orders
    )


def seller_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller count and revenue per cleaned coordinate for the seller map."""
    return build_map_points(
        build_seller_performance(Marketplace.at(spark, data_dir), reviews=False)
    )
