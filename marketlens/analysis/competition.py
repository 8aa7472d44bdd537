"""Seller competition: competitors sell the same product, and a market is a connected component of competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    stack,
    xxhash64,
)

from marketlens.functions.numbers import or_zero
from marketlens.operators.components import find_connected_components
from marketlens.operators.frames import prepare_lookup, materialize, spread
from marketlens.operators.pairs import MEMBERS_PER_BLOCK, generate_small_group_pairs
from marketlens.operators.running import (
    OrderedGroups,
    find_oversized_groups,
    running_sum,
)
from marketlens.sources.marketplace import Marketplace


def compute_seller_competition(
    items: DataFrame, skew_threshold: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return each seller's market (identified by its minimum seller ID), market size and direct competitor count.

    Products with more than `skew_threshold` sellers are treated as skewed and counted without
    generating seller pairs. The threshold does not affect the result.
    """
    listings = materialize(
        items.select("seller_id", "product_id").dropna(subset="seller_id").distinct()
    )
    offers = listings.dropna()
    market_members = _find_markets(offers)
    competitor_counts = _count_competitors(offers, skew_threshold)
    market_sizes = prepare_lookup(
        market_members.groupBy("group_id").agg(count("*").alias("others"))
    )
    return (
        listings.select("seller_id")
        .distinct()
        .join(market_members, "seller_id", "left")
        .join(competitor_counts, "seller_id", "left")
        .withColumn("group_id", coalesce("group_id", "seller_id"))
        .join(market_sizes, "group_id", "left")
        .select(
            "seller_id",
            "group_id",
            (or_zero("others") + 1).alias("group_size"),
            or_zero("rivals").alias("direct_rivals"),
        )
    )


def _find_markets(offers: DataFrame) -> DataFrame:
    """Find connected components of sellers. Edges to each product's minimum seller ID are equivalent to all pairs."""
    min_sellers = prepare_lookup(
        offers.groupBy("product_id").agg(F.min("seller_id").alias("lowest"))
    )
    return find_connected_components(
        offers.join(min_sellers, "product_id").drop("product_id")
    ).toDF("seller_id", "group_id")


def _count_competitors(offers: DataFrame, skew_threshold: int) -> DataFrame:
    """Count each seller's distinct competitors as `rivals`.

    Sellers with the same set of skewed products share a profile and have the same competitors for
    those products. These are counted once per profile from the union of the products' seller bitmaps.
    Seller pairs are generated only for the remaining products.
    """
    skewed_products = find_oversized_groups(offers, ["product_id"], skew_threshold)
    if skewed_products is None:
        return (
            _find_competitor_pairs(offers)
            .groupBy("seller_id")
            .agg(count("*").alias("rivals"))
        )

    skewed_offers = offers.join(skewed_products, "product_id", "left_semi")
    # Use a 128-bit fingerprint because a seller's product set may be too large to collect into an array.
    fingerprint = concat_ws(
        "-", *(F.hex(bit_xor(xxhash64(lit(seed), "product_id"))) for seed in range(2))
    )
    by_seller = skewed_offers.groupBy("seller_id").agg(fingerprint.alias("profile"))
    ordered_sellers = OrderedGroups.of(by_seller, [], ["seller_id"])
    indexed_sellers = materialize(
        ordered_sellers.before(earlier=running_sum(lit(1))).rows
    )
    profiles = indexed_sellers.select("seller_id", "profile")
    indexed_offers = skewed_offers.join(indexed_sellers, "seller_id")
    profile_offers = materialize(
        indexed_offers.select("profile", "product_id").distinct()
    )

    seller_counts = _count_sellers_per_profile(
        profile_offers,
        indexed_offers.select("product_id", (col("earlier") + 1).alias("number")),
    )
    skewed_counts = profiles.join(prepare_lookup(seller_counts), "profile").select(
        "seller_id", (col("met") - 1).alias("rivals")
    )
    competitor_pairs = materialize(
        _find_competitor_pairs(offers.join(skewed_products, "product_id", "left_anti"))
        .join(profiles, "seller_id", "left")
        .join(profiles.toDF("other", "other_profile"), "other", "left")
    )
    join_keys = ["profile", "other_profile"]
    already_counted = (
        competitor_pairs.select(join_keys)
        .distinct()
        .join(profile_offers, "profile")
        .join(
            profile_offers.toDF("other_profile", "product_id"),
            ["other_profile", "product_id"],
            "left_semi",
        )
    )
    remaining_counts = competitor_pairs.join(
        already_counted, join_keys, "left_anti"
    ).select("seller_id", lit(1).alias("rivals"))
    return (
        skewed_counts.unionByName(remaining_counts)
        .groupBy("seller_id")
        .agg(F.sum("rivals").alias("rivals"))
    )


def _count_sellers_per_profile(
    profile_offers: DataFrame, indexed_offers: DataFrame
) -> DataFrame:
    """Count the distinct sellers offering any of each profile's products. Each bitmap covers up to 32,768 sellers."""
    bitmaps = indexed_offers.groupBy(
        "product_id", bitmap_bucket_number("number").alias("bucket")
    ).agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("sellers"))
    return (
        spread(profile_offers, "profile")
        .join(materialize(bitmaps), "product_id")
        .groupBy("profile", "bucket")
        .agg(bitmap_count(bitmap_or_agg("sellers")).alias("met"))
        .groupBy("profile")
        .agg(F.sum("met").alias("met"))
    )


def _find_competitor_pairs(non_skewed_offers: DataFrame) -> DataFrame:
    return _symmetrize_pairs(
        generate_small_group_pairs(non_skewed_offers, "product_id", "seller_id"),
        "seller_id",
    )


def _symmetrize_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    """Return each distinct pair in both directions, in the column named by `id_col` and in `other`."""
    return pairs.distinct().select(
        stack(lit(2), "low", "high", "high", "low").alias(id_col, "other")
    )


def seller_competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into markets, linking them directly or transitively through shared products."""
    return compute_seller_competition(Marketplace.at(spark, data_dir).items)
