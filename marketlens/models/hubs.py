"""Locate regional delivery hubs with k-means clustering of order destinations.

MLlib's k-means uses random initialisation. This implementation initialises the centroids at the
points with the most orders, so results are deterministic.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    from_json,
    inline,
    lit,
)

from marketlens.functions.numbers import ratio
from marketlens.operators.frames import materialize
from marketlens.sources.marketplace import Marketplace
from marketlens.views.locations import COORDINATE_COLUMNS, build_zip_coordinates

HUBS = 8
ITERATIONS = 20
HUB_ARRAY_TYPE = (
    "array<struct<hub: int, lat: double, lng: double, orders_count: bigint>>"
)


def count_destinations(market: Marketplace) -> DataFrame:
    """Count orders per known coordinate. Clustering these weighted points is equivalent to clustering the orders."""
    return (
        market.orders.join(market.customers, "customer_id")
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .count()
        .join(build_zip_coordinates(market.geolocation).dropna(), "zip_code_prefix")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("count").alias("orders_count"))
    )


def place_hubs(
    destinations: DataFrame, hubs: int = HUBS, iterations: int = ITERATIONS
) -> DataFrame:
    """Run k-means and return each hub's centroid and its order count from the final iteration.

    Each iteration is a single aggregation that returns one row per hub. The loop stops early
    on convergence, since further iterations would not change the result.
    """
    points = materialize(destinations)
    initial_points = (
        points.orderBy(desc("orders_count"), *COORDINATE_COLUMNS).limit(hubs).collect()
    )
    centroids = [
        {
            "hub": hub,
            "lat": float(point["lat"]),
            "lng": float(point["lng"]),
            "orders_count": 0,
        }
        for hub, point in enumerate(initial_points, start=1)
    ]
    total_orders = F.sum("orders_count")
    centroid_columns = [
        ratio(F.sum(col(axis) * col("orders_count")), total_orders).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]
    nearest = _nearest_hub(len(centroids))
    for _ in range(iterations if centroids else 0):
        clusters = points.withColumn("hubs", _hubs_literal(centroids)).groupBy(
            nearest.alias("hub")
        )
        updated = {
            row["hub"]: row.asDict()
            for row in clusters.agg(
                *centroid_columns, total_orders.alias("orders_count")
            ).collect()
        }
        previous, centroids = centroids, [
            updated.get(hub["hub"], {**hub, "orders_count": 0}) for hub in centroids
        ]
        if centroids == previous:
            break
    return points.sparkSession.range(1, numPartitions=1).select(
        inline(_hubs_literal(centroids))
    )


def _hubs_literal(centroids: list[dict]) -> Column:
    """Encode the hubs as one array literal. Unlike scalar literals, this lets iterations reuse the generated code."""
    return from_json(lit(json.dumps(centroids)), HUB_ARRAY_TYPE)


def _nearest_hub(hubs: int) -> Column:
    """Return the 1-based index of the hub nearest to the row's point, breaking ties by lowest index."""
    distances = array(
        *(
            sum(
                F.pow(col(axis) - col("hubs")[i][axis], 2)
                for axis in COORDINATE_COLUMNS
            )
            for i in range(hubs)
        )
    )
    return array_position(distances, array_min(distances))


def delivery_hub_clusters(
    spark: SparkSession, data_dir: str, hubs: int = HUBS, iterations: int = ITERATIONS
) -> DataFrame:
    """Cluster the order destinations on the cleaned coordinates to suggest regional delivery hubs."""
    return place_hubs(
        count_destinations(Marketplace.at(spark, data_dir)), hubs, iterations
    )
