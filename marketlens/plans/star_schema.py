"""Sales star schema: a fact table at order item grain, with customer, seller, product and date dimensions.

Joining items directly to payments causes fan-out. Each order's payments are allocated to its items
instead, so revenue and the amount paid are additive across all dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, signum, when

from marketlens.functions.delivery import PURCHASED
from marketlens.functions.numbers import MONEY, item_amount
from marketlens.functions.times import day_of
from marketlens.operators.frames import prepare_lookup, materialize, union_by_name
from marketlens.operators.running import ROWS_PER_TASK, OrderedGroups, running_sum
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish_all
from marketlens.views.calendar import build_date_dimension
from marketlens.views.locations import with_coordinates, build_zip_coordinates
from marketlens.views.orders import (
    UNKNOWN_CATEGORY,
    FactJoin,
    build_order_facts,
    categorize_products,
)

FACT_TABLE = "fact_sales"

# The join key for each dimension. The fact table uses the same column names.
DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_date": "date",
}

CENTS_TYPE = "decimal(18,0)"


def build_sales_facts(market: Marketplace, max_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return one row per item of an existing order, with its keys, `item_value` and allocated `paid` amount.

    Payments are allocated pro rata by item value, or equally if the order total is 0. Each item receives the
    difference between consecutive rounded cumulative allocations, so the amounts reconcile to the cent.
    """
    items = market.items.withColumn("cents", (item_amount() * 100).cast("long"))
    running_totals = {
        "cents_before": running_sum("cents"),
        "items_before": running_sum(lit(1)),
    }
    items_with_totals = (
        OrderedGroups.of(items, ["order_id"], ["order_item_id"], max_rows)
        .before(**running_totals)
        .rows
    )
    orders = prepare_lookup(
        build_order_facts(market, FactJoin.VALUE | FactJoin.PAYMENT | FactJoin.REVIEW)
    )

    def cumulative_paid(cumulative_cents: Column, item_count: Column) -> Column:
        is_zero_total = col("total_order_value") == 0
        weight = when(is_zero_total, item_count).otherwise(
            cumulative_cents * signum("total_order_value").cast("long")
        )
        total_weight = (
            when(is_zero_total, col("items_count"))
            .otherwise(F.abs("total_order_value") * 100)
            .cast(CENTS_TYPE)
        )
        numerator = (col("payment_value_total") * 100).cast(CENTS_TYPE) * weight.cast(
            CENTS_TYPE
        )
        return call_function(
            "div", numerator - pmod(numerator, total_weight), total_weight
        )

    cents_before, items_before = map(col, running_totals)
    paid_cents = cumulative_paid(
        cents_before + col("cents"), items_before + 1
    ) - cumulative_paid(cents_before, items_before)
    return items_with_totals.join(orders, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        day_of(PURCHASED).alias("date"),
        "order_status",
        "price",
        "freight_value",
        item_amount().cast(MONEY).alias("item_value"),
        (paid_cents.cast(CENTS_TYPE) / 100).cast(MONEY).alias("paid"),
        "is_late",
        "review_score",
    )


def build_dimensions(market: Marketplace) -> dict[str, DataFrame]:
    """Build the four dimension tables, keyed by name, including members with no sales."""
    coordinates = materialize(build_zip_coordinates(market.geolocation))
    return {
        "dim_customer": with_coordinates(market.customers, "customer", coordinates),
        "dim_seller": with_coordinates(market.sellers, "seller", coordinates),
        "dim_product": categorize_products(market),
        "dim_date": build_date_dimension(market.orders),
    }


def check_no_fan_out(dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ValueError if a dimension has duplicate keys, which would duplicate fact rows in a join."""
    keys = union_by_name(
        dimensions[name].select(
            lit(name).alias("dimension"), col(key).cast("string").alias("key")
        )
        for name, key in DIMENSION_KEYS.items()
    )
    if (
        duplicate := keys.dropna()
        .groupBy("dimension", "key")
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"{duplicate.dimension} has the key {duplicate.key} more than once, which would multiply sales"
        )


def join_sales_to_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich the sales facts with the main dimension attributes. Left joins preserve unmatched fact rows."""
    sales = tables[FACT_TABLE]
    for name, key in DIMENSION_KEYS.items():
        sales = sales.join(tables[name], key, "left")
    return sales.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        col("date").alias("purchase_date"),
        "day_of_week",
        "customer_state",
        coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category"),
        "seller_state",
        col("seller_lat").alias("lat"),
        col("seller_lng").alias("lng"),
        "item_value",
        "paid",
        "is_late",
        "review_score",
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish item-level sales facts and their four dimensions, and return the facts with their attributes."""
    market = Marketplace.at(spark, data_dir)
    dimensions = build_dimensions(market)
    check_no_fan_out(dimensions)
    tables = publish_all(
        {FACT_TABLE: build_sales_facts(market), **dimensions},
        output_dir or new_shared_path(spark, "star"),
    )
    return join_sales_to_dimensions(tables)
