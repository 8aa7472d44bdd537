"""Shipping distance and geographic seller coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor

from marketlens.functions.delivery import delivery_days, is_late
from marketlens.functions.geo import great_circle_km, is_valid_coordinate
from marketlens.functions.numbers import money_total, or_zero
from marketlens.operators.frames import materialize
from marketlens.operators.nearby import find_sites_within_radius
from marketlens.sources.marketplace import Marketplace
from marketlens.views.locations import with_coordinates, build_zip_coordinates
from marketlens.views.sellers import build_shipments

BAND_KM = 250
RADIUS_KM = 100.0


def with_route(shipments: DataFrame, market: Marketplace) -> DataFrame:
    """Add each shipment's seller and customer columns and the distance between them as `km` (null if unknown)."""
    coordinates = materialize(build_zip_coordinates(market.geolocation))
    coordinate_cols = (
        F.col(name)
        for name in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    return (
        shipments.join(
            with_coordinates(market.customers, "customer", coordinates),
            "customer_id",
            "left",
        )
        .join(
            with_coordinates(market.sellers, "seller", coordinates), "seller_id", "left"
        )
        .withColumn(
            "km", great_circle_km(*(col.cast("double") for col in coordinate_cols))
        )
    )


def aggregate_by_distance_band(
    shipments: DataFrame, band_km: int = BAND_KM
) -> DataFrame:
    """Aggregate shipment count, freight, delivery time and late rate by distance band."""
    return shipments.groupBy(
        (floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        count("*").alias("shipments"),
        avg("km").alias("avg_km"),
        money_total("freight").alias("freight_total"),
        avg(delivery_days()).alias("avg_delivery_days"),
        avg(is_late()).alias("late_rate"),
    )


def compute_seller_coverage(
    market: Marketplace, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count customers and in-radius sellers, and find the nearest, per customer zip prefix with valid coordinates."""
    coordinates = materialize(build_zip_coordinates(market.geolocation)).where(
        is_valid_coordinate(F.col("lat"), F.col("lng"))
    )
    customers = materialize(
        market.customers.groupBy(
            F.col("customer_zip_code_prefix").alias("zip_code_prefix")
        )
        .agg(count("*").alias("customers_count"))
        .join(coordinates, "zip_code_prefix")
    )
    sites = (
        market.sellers.withColumnRenamed("seller_zip_code_prefix", "zip_code_prefix")
        .join(coordinates, "zip_code_prefix")
        .groupBy("lat", "lng")
        .agg(F.min("seller_id").alias("site"), count("*").alias("weight"))
    )
    nearby_sites = find_sites_within_radius(
        customers.select(F.col("zip_code_prefix").alias("point"), "lat", "lng"),
        sites,
        radius_km,
    )
    return customers.join(
        nearby_sites, F.col("zip_code_prefix") == F.col("point"), "left"
    ).select(
        "zip_code_prefix",
        "customers_count",
        or_zero("weight").alias("sellers_count"),
        F.col("nearest_site").alias("nearest_seller_id"),
        "nearest_km",
    )


def delivery_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = BAND_KM
) -> DataFrame:
    """Report freight, delivery time and late rate by seller-to-customer distance."""
    market = Marketplace.at(spark, data_dir)
    return aggregate_by_distance_band(
        with_route(build_shipments(market), market), band_km
    )


def sellers_within_reach(
    spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Identify underserved areas: count the sellers within `radius_km` of each customer zip prefix and find the nearest."""
    return compute_seller_coverage(Marketplace.at(spark, data_dir), radius_km)
