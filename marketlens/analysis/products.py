"""Best-selling products and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    row_number,
    struct,
    when,
)

from marketlens.functions.numbers import item_amount, money_total, or_zero, ratio
from marketlens.operators.frames import prepare_lookup, materialize
from marketlens.operators.pairs import (
    MEMBERS_PER_BLOCK,
    generate_member_pairs,
    generate_small_group_pairs,
)
from marketlens.operators.ranking import descending_order
from marketlens.operators.running import find_oversized_groups
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import with_category

PRODUCTS_PER_CATEGORY = 5


def rank_products(market: Marketplace, top_n: int = PRODUCTS_PER_CATEGORY) -> DataFrame:
    """Return each category's `top_n` products by revenue, with their share of category revenue.

    Category totals are aggregated separately so that the window computes only a rank. This lets
    each task shuffle only its top products per category.
    """
    sales = (
        market.items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("units"),
            count_distinct("order_id").alias("orders_count"),
            money_total(item_amount()).alias("revenue"),
        )
    )
    products = materialize(with_category(sales, market))
    category_totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    revenue_rank = row_number().over(
        Window.partitionBy("category").orderBy(
            *descending_order("revenue", "product_id")
        )
    )
    return (
        products.withColumn("position", revenue_rank)
        .where(col("position") <= top_n)
        .join(category_totals, "category")
        .select(
            "category",
            "position",
            *sales.columns,
            ratio("revenue", "category_revenue").alias("category_share"),
        )
    )


def find_product_pairs(
    items: DataFrame, skew_threshold: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift.

    Baskets larger than `skew_threshold` use a different counting strategy. The result is unaffected.
    """
    baskets = materialize(items.select("order_id", "product_id").dropna().distinct())
    basket_count = baskets.agg(count_distinct("order_id")).scalar()
    support_counts = prepare_lookup(
        baskets.groupBy("product_id").count().where(col("count") >= 2)
    )
    lift = ratio("orders_both", "orders_a") * ratio(basket_count, "orders_b")
    return (
        _count_shared_baskets(baskets, skew_threshold)
        .where(col("orders_both") >= 2)
        .join(support_counts.toDF("product_a", "orders_a"), "product_a")
        .join(support_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_both",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def _count_shared_baskets(baskets: DataFrame, skew_threshold: int) -> DataFrame:
    """Count co-occurrences exactly for pairs sharing two or more baskets, without expanding the largest baskets.

    Each product is excluded from its largest oversized basket before pairs are generated. This can
    only remove the largest basket that a pair shares, so pairs with at least two shared baskets are
    still found. One lookup per candidate pair then adds back the missed basket.
    """

    def count_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy("low", "high")
            .count()
            .toDF("product_a", "product_b", "orders_both")
        )

    oversized_baskets = find_oversized_groups(baskets, ["order_id"], skew_threshold)
    if oversized_baskets is None:
        return count_pairs(
            generate_small_group_pairs(baskets, "order_id", "product_id")
        )

    oversized_basket_items = materialize(baskets.join(oversized_baskets, "order_id"))
    largest_baskets = materialize(
        oversized_basket_items.groupBy("product_id").agg(
            F.max(struct("group_rows", "order_id")).alias("basket")
        )
    )
    remaining_items = baskets.join(
        largest_baskets.select("product_id", "basket.order_id"),
        ["order_id", "product_id"],
        "left_anti",
    )
    candidate_pairs = count_pairs(
        generate_member_pairs(remaining_items, "order_id", "product_id", skew_threshold)
    )

    # The smaller of the two excluded baskets was missed if it also contains the other product.
    other_product = when(col("basket_a") <= col("basket_b"), col("product_b")).when(
        col("basket_b") < col("basket_a"), col("product_a")
    )
    return (
        candidate_pairs.join(
            largest_baskets.toDF("product_a", "basket_a"), "product_a", "left"
        )
        .join(largest_baskets.toDF("product_b", "basket_b"), "product_b", "left")
        .withColumns(
            {
                "order_id": least("basket_a", "basket_b")["order_id"],
                "product_id": other_product,
            }
        )
        .join(
            oversized_basket_items.withColumn("lost", lit(1)),
            ["order_id", "product_id"],
            "left",
        )
        .select(
            "product_a",
            "product_b",
            (col("orders_both") + or_zero("lost")).alias("orders_both"),
        )
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, top_n: int = PRODUCTS_PER_CATEGORY
) -> DataFrame:
    """List the best-selling products per category, attributing each item to its own category."""
    return rank_products(Marketplace.at(spark, data_dir), top_n)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with their lift."""
    return find_product_pairs(Marketplace.at(spark, data_dir).items)
