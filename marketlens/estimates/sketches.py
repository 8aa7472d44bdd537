"""Approximate distinct counts, percentiles and heavy hitters using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from marketlens.dashboard.customers import BUYER
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import DELIVERED, PURCHASED, delivery_duration
from marketlens.functions.times import explode_periods
from marketlens.operators.frames import union_by_name
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import CUSTOMERS, GEOLOCATION, ITEMS
from marketlens.sources.stored_table import store
from marketlens.views.orders import FactJoin, build_order_facts
from marketlens.views.sellers import build_shipments

# 2^14 HyperLogLog registers take 16 KB and have a standard error of 0.8 percent.
BUYER_SKETCH_BITS = 14

LANE_PERCENTS = (50, 90, 99)
LANE_RANK_ERROR = 0.0005

HEAVY_HITTER_COLUMNS = (
    (GEOLOCATION, "geolocation_zip_code_prefix"),
    (ITEMS, "seller_id"),
    (ITEMS, "product_id"),
    (CUSTOMERS, BUYER),
)

# This many counters bound the estimation error at about 0.02 percent of the row count. A threshold
# of 0.15 percent therefore reports every key above 0.2 percent and none below 0.1 percent.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0015

# Partial sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def sketch_buyers(facts: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of buyers per month and state, excluding null buyers."""
    return (
        facts.dropna(subset=BUYER)
        .groupBy("order_month", "customer_state")
        .agg(
            count("*").alias("orders_count"),
            hll_sketch_agg(xxhash64(BUYER), BUYER_SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Roll the sketches up into order counts and distinct buyer estimates per slicer period, overall and by state."""
    scopes = {"total": lit(None), "state": col("customer_state")}
    return (
        sketches.select(
            "*", explode_periods(), unpivot_columns(scopes, "scope", "member")
        )
        .groupBy("period", "scope", col("member").alias("customer_state"))
        .agg(
            F.sum("orders_count").alias("orders_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def estimate_lane_times(market: Marketplace) -> DataFrame:
    """Count shipments and estimate delivery time percentiles, in days, per seller state and customer state."""
    quantiles = [percent / 100 for percent in LANE_PERCENTS]
    percentiles = percentile_approx(
        delivery_duration(), quantiles, round(1 / LANE_RANK_ERROR)
    )
    return (
        build_shipments(market)
        .where(col(DELIVERED) >= col(PURCHASED))
        .join(market.customers, "customer_id")
        .join(market.sellers, "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("shipments"),
            *(
                percentiles[i].alias(f"p{percent}_days")
                for i, percent in enumerate(LANE_PERCENTS)
            ),
        )
    )


def find_heavy_hitters(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Find the non-null heavy hitters in each named single-column DataFrame using a frequent-items sketch."""
    values = union_by_name(
        df.toDF("value").withColumn("source_column", lit(name))
        for name, df in columns.items()
    )
    num_counters = lit(HEAVY_HITTER_COUNTERS)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / HEAVY_HITTER_SHARE))
    )
    return (
        values.dropna()
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("source_column", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("source_column")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(
            "source_column",
            inline(most_frequent).alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .where(col("rows_estimate") >= col("total_rows") * HEAVY_HITTER_SHARE)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one buyer sketch per month and state, and estimate distinct buyers for every slicer selection."""
    output_dir = output_dir or new_shared_path(spark, "sketches")
    facts = build_order_facts(Marketplace.at(spark, data_dir), FactJoin.CUSTOMER)
    return estimate_buyers(store(sketch_buyers(facts), f"{output_dir}/buyer_sketches"))


def approx_lane_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times for every lane (seller state to customer state)."""
    return estimate_lane_times(Marketplace.at(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent zip prefixes, sellers, products and buyers without counting every distinct value."""
    market = Marketplace.at(spark, data_dir)
    return find_heavy_hitters(
        {
            f"{table.name}.{column}": market.table(table).select(column)
            for table, column in HEAVY_HITTER_COLUMNS
        }
    )
