"""The order fact table: one row per order, regardless of status.

Items, payments and reviews are each aggregated to one row per order before joining. This prevents
join fan-out, and partial aggregation reduces skewed orders before the shuffle.
All three joins reuse the `order_id` partitioning produced by those aggregations.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from enum import Flag, auto
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, mode

from marketlens.functions import delivery
from marketlens.functions.delivery import DELIVERED, ESTIMATED, PURCHASED
from marketlens.functions.numbers import MONEY, or_zero
from marketlens.functions.times import month_key
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import CUSTOMERS, PRODUCTS
from marketlens.views.reviews import get_order_scores

UNKNOWN_CATEGORY = "unknown"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "customer_zip_code_prefix",
    "order_status",
    PURCHASED,
    "order_month",
    DELIVERED,
    ESTIMATED,
    "delivery_days",
    "delivery_delay_days",
    "is_late",
    "items_count",
    "main_category",
    "items_price_total",
    "freight_total",
    "total_order_value",
    "payment_type",
    "payment_installments_max",
    "payment_value_total",
    "review_score",
)


class FactJoin(Flag):
    """Optional joins of the fact table. Reports request the ones they need and skip the rest."""

    NONE = 0
    CUSTOMER = auto()
    VALUE = auto()
    CATEGORY = auto()
    PAYMENT = auto()
    REVIEW = auto()
    ALL = CUSTOMER | VALUE | CATEGORY | PAYMENT | REVIEW


COLUMNS_BY_JOIN = {
    FactJoin.CUSTOMER: CUSTOMERS.columns[1:],
    FactJoin.VALUE: (
        "items_count",
        "items_price_total",
        "freight_total",
        "total_order_value",
    ),
    FactJoin.CATEGORY: ("main_category",),
    FactJoin.PAYMENT: (
        "payment_type",
        "payment_installments_max",
        "payment_value_total",
    ),
    FactJoin.REVIEW: ("review_score",),
}


def get_required_joins(columns: Collection[str]) -> FactJoin:
    """Return the joins required to produce the given fact columns."""
    return reduce(
        operator.or_,
        (
            join
            for join, output_columns in COLUMNS_BY_JOIN.items()
            if set(output_columns) & set(columns)
        ),
        FactJoin.NONE,
    )


def categorize_products(market: Marketplace) -> DataFrame:
    """Return products with a `category`: the English name, falling back to the original name, then 'unknown'."""
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(UNKNOWN_CATEGORY)
    )
    translated_df = market.products.join(
        market.translations, "product_category_name", "left"
    )
    return translated_df.select(*PRODUCTS.columns, category.alias("category"))


def with_category(df: DataFrame, market: Marketplace) -> DataFrame:
    """Add each row's product `category`, defaulting to 'unknown' for unmatched products."""
    joined_df = df.join(
        categorize_products(market).select("product_id", "category"),
        "product_id",
        "left",
    )
    return joined_df.fillna(UNKNOWN_CATEGORY, "category")


def aggregate_items_by_order(market: Marketplace, category: bool = True) -> DataFrame:
    """Aggregate items by order: count, total price, total freight and, optionally, the most frequent category."""
    totals = [
        count("*").alias("items_count"),
        F.sum("price").alias("items_price_total"),
        F.sum("freight_value").alias("freight_total"),
    ]
    if not category:
        return market.items.groupBy("order_id").agg(*totals)
    main_category = mode("category", deterministic=True).alias("main_category")
    return (
        with_category(market.items, market)
        .groupBy("order_id")
        .agg(*totals, main_category)
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments by order: most frequent type, maximum installments and total paid."""
    return payments.groupBy("order_id").agg(
        mode("payment_type", deterministic=True).alias("payment_type"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.sum("payment_value").alias("payment_value_total"),
    )


def apply_fact_joins(
    orders: DataFrame, market: Marketplace, parts: FactJoin
) -> DataFrame:
    """Apply the joins selected by `parts` to a DataFrame with one row per order."""
    if parts & FactJoin.CUSTOMER:
        orders = orders.join(market.customers, "customer_id", "left")
    if parts & (FactJoin.VALUE | FactJoin.CATEGORY):
        order_value = (or_zero("items_price_total") + or_zero("freight_total")).cast(
            MONEY
        )
        item_totals = aggregate_items_by_order(
            market, category=FactJoin.CATEGORY in parts
        )
        orders = orders.join(item_totals, "order_id", "left").withColumn(
            "total_order_value", order_value
        )
    if parts & FactJoin.PAYMENT:
        orders = orders.join(
            aggregate_payments_by_order(market.payments), "order_id", "left"
        )
    if parts & FactJoin.REVIEW:
        orders = orders.join(get_order_scores(market.reviews), "order_id", "left")
    return orders


def build_order_facts(market: Marketplace, parts: FactJoin = FactJoin.ALL) -> DataFrame:
    """Return orders with their purchase month, delivery metrics and the columns from the joins in `parts`."""
    facts = apply_fact_joins(market.orders, market, parts).withColumns(
        {
            "order_month": month_key(PURCHASED),
            "delivery_days": delivery.delivery_days(),
            "delivery_delay_days": delivery.delay_days(),
            "is_late": delivery.is_late(),
        }
    )
    return facts.select([name for name in FACT_COLUMNS if name in facts.columns])


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per order with its customer, delivery, value, category, payment and review."""
    return build_order_facts(Marketplace.at(spark, data_dir))


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items to one row per order: count, price, freight and main category."""
    return aggregate_items_by_order(Marketplace.at(spark, data_dir))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order: most frequent type, maximum installments and total paid."""
    return aggregate_payments_by_order(Marketplace.at(spark, data_dir).payments)
