"""Audits for rows that pass all key and type checks but would distort delivery metrics or maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_OVER,
    PURCHASED,
)
from marketlens.functions.geo import (
    degrees_as_double,
    great_circle_km,
    is_valid_coordinate,
)
from marketlens.functions.text import normalise_text
from marketlens.functions.times import day_of
from marketlens.operators.frames import materialize, union_by_name
from marketlens.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import materialize_tables
from marketlens.views.locations import (
    COORDINATE_COLUMNS,
    build_zip_centroids,
    select_location_samples,
)

MILESTONES = (PURCHASED, APPROVED, HANDED_OVER, DELIVERED)
OUTLIER_KM = 50.0


def audit_timelines(orders: DataFrame) -> DataFrame:
    """Return one row for each timestamp or status issue found in an order."""
    has_delivery_time = col(DELIVERED).isNotNull()
    has_delivered_status = coalesce(
        col("order_status").rlike(r"(?i)\A *delivered *\z"), lit(False)
    )
    out_of_order_flags = (
        col(later) < col(earlier)
        for i, later in enumerate(MILESTONES)
        for earlier in MILESTONES[:i]
    )
    checks = {
        "no_purchase_time": col(PURCHASED).isNull(),
        "out_of_order": greatest(*out_of_order_flags),
        "estimate_before_purchase": day_of(ESTIMATED) < day_of(PURCHASED),
        "delivered_without_estimate": has_delivery_time & col(ESTIMATED).isNull(),
        "status_without_delivery": has_delivered_status & ~has_delivery_time,
        "delivery_without_status": has_delivery_time & ~has_delivered_status,
    }
    return (
        orders.select(
            "order_id", unpivot_columns(checks, "finding", "found"), "order_status"
        )
        .where("found")
        .drop("found")
    )


def audit_addresses(market: Marketplace) -> DataFrame:
    """Return customers and sellers whose zip prefix is missing, unknown or inconsistent with their state or city.

    Comparisons ignore case, accents and leading or trailing spaces.
    """
    addresses = union_by_name(
        df.select(
            lit(party).alias("party"),
            col(f"{party}_id").alias("party_id"),
            *(
                col(f"{party}_{name}").alias(name)
                for name in ("zip_code_prefix", "city", "state")
            ),
        )
        for party, df in (("customer", market.customers), ("seller", market.sellers))
    )
    zip_lookup = build_zip_centroids(market.geolocation).select(
        "zip_code_prefix",
        struct(col("city").alias("zip_city"), col("state").alias("zip_state")).alias(
            "usual"
        ),
    )

    def is_mismatch(name: str) -> Column:
        actual = col(name)
        expected = col(f"usual.zip_{name}")
        return (actual != expected) & (
            normalise_text(actual) != normalise_text(expected)
        )

    finding = (
        when(col("zip_code_prefix").isNull(), "no_zip")
        .when(col("usual").isNull(), "unknown_zip")
        .when(is_mismatch("state"), "other_state")
        .when(is_mismatch("city"), "other_city")
    )
    return (
        addresses.join(materialize(zip_lookup), "zip_code_prefix", "left")
        .select(
            "party", "party_id", finding.alias("finding"), "zip_code_prefix", "usual.*"
        )
        .dropna(subset="finding")
    )


def flag_outliers(geolocation: DataFrame, max_km: float = OUTLIER_KM) -> DataFrame:
    """Return the complete samples with their zip prefix's exact median coordinates and an `is_outlier` flag.

    An outlier has out-of-range coordinates or lies more than `max_km` from the median.
    """
    samples = select_location_samples(geolocation).dropna(
        subset=["zip_code_prefix", *COORDINATE_COLUMNS]
    )
    point = {axis: degrees_as_double(col(axis)) for axis in COORDINATE_COLUMNS}
    coordinates = samples.select(
        "zip_code_prefix", unpivot_columns(point, "axis", "degrees")
    )
    median_bounds = values_at_ranks(
        coordinates,
        ["zip_code_prefix", "axis"],
        "degrees",
        {"lower": percentile_rank(50), "upper": upper_middle_rank},
    )
    median = (col("lower") + col("upper")) / 2
    medians = median_bounds.groupBy("zip_code_prefix").agg(
        *(
            F.max(when(col("axis") == axis, median)).alias(f"median_{axis}")
            for axis in COORDINATE_COLUMNS
        )
    )
    distance_km = great_circle_km(
        point["lat"], point["lng"], col("median_lat"), col("median_lng")
    )
    is_outlier = ~is_valid_coordinate(col("lat"), col("lng")) | (distance_km > max_km)
    return samples.join(materialize(medians), "zip_code_prefix").withColumn(
        "is_outlier", is_outlier
    )


def summarise_outliers(flagged_samples: DataFrame) -> DataFrame:
    """Return each zip prefix's sample count, median coordinates, outlier count and centroid excluding outliers."""
    inlier_coords = {
        axis: when(~col("is_outlier"), degrees_as_double(col(axis)))
        for axis in COORDINATE_COLUMNS
    }
    return flagged_samples.groupBy("zip_code_prefix").agg(
        count("*").alias("samples"),
        *(
            F.max(f"median_{axis}").alias(f"median_{axis}")
            for axis in COORDINATE_COLUMNS
        ),
        count_if("is_outlier").alias("outliers"),
        *(
            avg(degrees).alias(f"clean_{axis}")
            for axis, degrees in inlier_coords.items()
        ),
    )


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose timestamps or status would distort delivery metrics."""
    return audit_timelines(Marketplace.at(spark, data_dir).orders)


def address_zip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and sellers that can't be geocoded, or whose address doesn't match their zip prefix."""
    return audit_addresses(Marketplace.at(spark, data_dir))


def geolocation_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_km: float = OUTLIER_KM,
) -> DataFrame:
    """Quarantine geolocation outliers and return each zip prefix's centroid computed without them."""
    flagged_samples = flag_outliers(Marketplace.at(spark, data_dir).geolocation, max_km)
    tables = {
        "geolocation_quarantine": flagged_samples.where("is_outlier").drop(
            "is_outlier"
        ),
        "clean_zip_centroids": summarise_outliers(flagged_samples),
    }
    return materialize_tables(tables, output_dir or new_shared_path(spark, "outliers"))[
        "clean_zip_centroids"
    ]
