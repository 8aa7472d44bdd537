"""Aggregate raw geolocation samples to one centroid, city and state per zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import DecimalType

from marketlens.functions.columns import unpivot_columns
from marketlens.functions.numbers import rounded_mean
from marketlens.sources.marketplace import Marketplace

COORDINATE = DecimalType(10, 6)
COORDINATE_COLUMNS = ("lat", "lng")
PLACE_COLUMNS = ("city", "state")
PARTIAL_AGG_KEY = ("zip_code_prefix", *PLACE_COLUMNS)
PARTIAL_AGG_COLUMNS = ("samples", "lat_sum", "lat_count", "lng_sum", "lng_count")


def select_location_samples(geolocation: DataFrame) -> DataFrame:
    """Rename the geolocation columns to zip_code_prefix, lat, lng, city and state."""
    return geolocation.withColumnsRenamed(
        {
            f"geolocation_{name}": name
            for name in ("zip_code_prefix", *COORDINATE_COLUMNS, *PLACE_COLUMNS)
        }
    )


def aggregate_samples(
    geolocation: DataFrame, key: tuple[str, ...] = PARTIAL_AGG_KEY
) -> DataFrame:
    """Compute counts and exact coordinate sums per `key`. These partial aggregates can be merged across tasks and batches."""
    sums = [
        F.sum(col(axis).cast("decimal(28,20)")).alias(f"{axis}_sum")
        for axis in COORDINATE_COLUMNS
    ]
    counts = [count(axis).alias(f"{axis}_count") for axis in COORDINATE_COLUMNS]
    return (
        select_location_samples(geolocation)
        .groupBy(*key)
        .agg(count("*").alias("samples"), *sums, *counts)
    )


def build_centroids_from_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Compute the sample count, mean coordinates, and most frequent city and state per zip prefix.

    Ties resolve to the value that sorts first. Spellings are counted with a group-by rather than a map
    per prefix, so there is no limit on their cardinality.
    """
    value_counts = (
        partial_aggs.select(
            "zip_code_prefix",
            *PARTIAL_AGG_COLUMNS,
            unpivot_columns(
                {name: col(name) for name in PLACE_COLUMNS}, "vote", "text"
            ),
        )
        .groupBy("zip_code_prefix", "vote", "text")
        .agg(*(F.sum(column).alias(column) for column in PARTIAL_AGG_COLUMNS))
    )
    sort_key = when(col("text").isNotNull(), struct(-col("samples"), "text"))
    return (
        value_counts.groupBy("zip_code_prefix")
        .agg(
            *(
                F.min(when(col("vote") == name, sort_key))["text"].alias(name)
                for name in PLACE_COLUMNS
            ),
            *(
                F.sum(when(col("vote") == "city", col(column))).alias(column)
                for column in PARTIAL_AGG_COLUMNS
            ),
        )
        .select("zip_code_prefix", "samples", *_mean_coordinates(), *PLACE_COLUMNS)
    )


def build_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix, including the null prefix. Duplicate samples and outliers are not filtered out."""
    return build_centroids_from_aggregates(aggregate_samples(geolocation)).drop(
        "samples"
    )


def build_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute only the centroid coordinates for non-null zip prefixes, in a single shuffle."""
    non_null_df = geolocation.dropna(subset="geolocation_zip_code_prefix")
    return aggregate_samples(non_null_df, ("zip_code_prefix",)).select(
        "zip_code_prefix", *_mean_coordinates()
    )


def with_coordinates(df: DataFrame, entity: str, coordinates: DataFrame) -> DataFrame:
    """Add `<entity>_lat` and `<entity>_lng` by joining on `<entity>_zip_code_prefix`. Unmatched rows get nulls."""
    lookup_df = coordinates.select(
        *(
            col(name).alias(f"{entity}_{name}")
            for name in ("zip_code_prefix", *COORDINATE_COLUMNS)
        )
    )
    return df.join(lookup_df, f"{entity}_zip_code_prefix", "left")


def _mean_coordinates() -> list[Column]:
    return [
        rounded_mean(f"{axis}_sum", f"{axis}_count", COORDINATE).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the geolocation samples to one centroid, city and state per zip prefix."""
    return build_zip_centroids(Marketplace.at(spark, data_dir).geolocation)
