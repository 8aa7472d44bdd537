"""A stratified sample of orders that fits into a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, greatest, lit, row_number, xxhash64

from marketlens.operators.frames import join_null_safe, materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish
from marketlens.views.orders import FactJoin, build_order_facts, apply_fact_joins

STRATUM = ("order_month", "customer_state")
ORDERS_PER_STRATUM = 50


def draw_sample(
    market: Marketplace, per_stratum: int = ORDERS_PER_STRATUM, seed: int = 1
) -> DataFrame:
    """Sample up to `per_stratum` orders per month and state, with a `weight` for scaling to the population.

    Selects the orders with the lowest seeded hash of their id, so the result is independent of row order and
    each task shuffles only its local top-k. Order values and reviews are joined for the sampled orders only.
    """
    orders = build_order_facts(market, FactJoin.CUSTOMER).select(
        "order_id", *STRATUM, "is_late"
    )
    weights = orders.groupBy(*STRATUM).agg(
        greatest(count("*") / per_stratum, lit(1.0)).alias("weight")
    )
    window = Window.partitionBy(*STRATUM).orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    sample = orders.withColumn("ticket", row_number().over(window)).where(
        col("ticket") <= per_stratum
    )
    sample = materialize(join_null_safe(sample, weights, STRATUM))
    return apply_fact_joins(
        sample, market.only_for(sample), FactJoin.VALUE | FactJoin.REVIEW
    ).select(
        "order_id", *STRATUM, "total_order_value", "is_late", "review_score", "weight"
    )


def sample_order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_stratum: int = ORDERS_PER_STRATUM,
    seed: int = 1,
) -> DataFrame:
    """Write a weighted, stratified sample of orders as CSV for exploratory analysis."""
    output_dir = output_dir or new_shared_path(spark, "sample")
    sample = draw_sample(Marketplace.at(spark, data_dir), per_stratum, seed)
    return publish(sample, f"{output_dir}/order_sample", "csv")
