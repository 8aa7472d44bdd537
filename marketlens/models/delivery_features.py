"""Feature engineering for the delivery models, using information available at purchase time.

Seller, destination and season have too many distinct values for one-hot encoding. Each is
target-encoded instead, as the mean number of days by which its past orders exceeded the
delivery time implied by their estimates.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    month,
    when,
)

from marketlens.analysis.distance import with_route
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    delivery_duration,
    is_late,
)
from marketlens.functions.numbers import clip, or_zero, ratio
from marketlens.functions.times import elapsed_days
from marketlens.models.training import midnight
from marketlens.operators.frames import materialize
from marketlens.sources.marketplace import Marketplace

HISTORY_KEYS = ("seller_id", "customer_state", "season")

# Smooth each target encoding with this many pseudo-observations of zero excess.
PRIOR_ORDERS = 5

# Clipping bounds that limit the influence of outliers on the fit.
MAX_EXCESS_DAYS = 20.0
MAX_ESTIMATE_DAYS = 120.0
MAX_KM = 6000.0


def build_parcels(market: Marketplace, cutoff: str) -> DataFrame:
    """Return one row per dated order and seller. Orders without items get one row with a null seller.

    `learn` flags orders purchased and delivered before the cutoff; `score` flags those purchased on or after it.
    """
    parcel_weights = (
        market.items.join(market.products, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(F.sum("product_weight_g").cast("double").alias("grams"))
    )
    parcels = market.orders.dropna(subset=PURCHASED).join(
        parcel_weights, "order_id", "left"
    )
    return materialize(
        with_route(parcels, market).select(
            "order_id",
            "seller_id",
            "customer_state",
            month(PURCHASED).cast("string").alias("season"),
            "grams",
            clip(col("km"), 0.0, MAX_KM).alias("km"),
            clip(elapsed_days(PURCHASED, ESTIMATED), 1.0, MAX_ESTIMATE_DAYS).alias(
                "estimate"
            ),
            delivery_duration().alias("actual_days"),
            is_late().alias("is_late"),
            (
                (col(PURCHASED) < midnight(cutoff))
                & (col(DELIVERED) < midnight(cutoff))
            ).alias("learn"),
            (col(PURCHASED) >= midnight(cutoff)).alias("score"),
        )
    )


def get_training_parcels(parcels: DataFrame) -> DataFrame:
    """Return training parcels with `excess`: actual days minus the estimate scaled by the overall actual/estimate ratio."""
    training_parcels = parcels.where("learn")
    overall_ratio = (
        training_parcels.dropna(subset="estimate")
        .agg(ratio(F.sum("actual_days"), F.sum("estimate")))
        .first()[0]
    )
    excess = col("actual_days") - col("estimate") * lit(overall_ratio)
    return training_parcels.withColumn(
        "excess", clip(excess, -MAX_EXCESS_DAYS, MAX_EXCESS_DAYS)
    )


def get_scoring_parcels(parcels: DataFrame) -> DataFrame:
    """Return the parcels to score. `excess` is null because their outcomes are not in the history statistics."""
    return parcels.where("score").withColumn("excess", lit(None).cast("double"))


def track_records(training_parcels: DataFrame) -> DataFrame:
    """Aggregate the parcel count and total excess separately by seller, customer state and calendar month."""
    return (
        training_parcels.select(
            "excess",
            unpivot_columns({key: col(key) for key in HISTORY_KEYS}, "kind", "member"),
        )
        .dropna()
        .groupBy("kind", "member")
        .agg(count("*").alias("parcels"), F.sum("excess").alias("excess_sum"))
    )


def build_order_features(parcels: DataFrame, history_stats: DataFrame) -> DataFrame:
    """Return `features`, `actual_days` and `is_late` per order, using its parcels' worst-case values and total weight.

    Training parcels use leave-one-out encoding to prevent target leakage.
    """
    for key in HISTORY_KEYS:
        key_stats = history_stats.where(col("kind") == key).select(
            col("member").alias(key), "parcels", "excess_sum"
        )
        other_count = col("parcels") - col("excess").isNotNull().cast("int")
        effect = or_zero(
            (col("excess_sum") - or_zero("excess")) / (other_count + PRIOR_ORDERS)
        )
        parcels = (
            parcels.join(key_stats, key, "left")
            .withColumn(f"{key}_effect", effect)
            .drop("parcels", "excess_sum")
        )
    max_columns = (
        "estimate",
        "km",
        "actual_days",
        "is_late",
        *(f"{key}_effect" for key in HISTORY_KEYS),
    )
    orders = parcels.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in max_columns),
        F.sum("grams").alias("grams"),
        count("*").alias("parcels"),
    )
    features = array_to_vector(
        array(*(or_zero(feature.cast("double")) for feature in _feature_columns()))
    )
    return orders.select(
        "order_id", features.alias("features"), "actual_days", "is_late"
    )


def build_zero_features(spark: SparkSession) -> DataFrame:
    """Return a single row with an all-zero `features` vector."""
    return spark.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(_feature_columns()))).alias(
            "features"
        )
    )


def _feature_columns() -> list[Column]:
    estimate = col("estimate")
    thousand_km = col("km") / 1000
    effects = [col(f"{key}_effect") for key in HISTORY_KEYS]
    return [
        estimate,
        log(estimate),
        estimate.isNull(),
        thousand_km,
        log1p(thousand_km),
        thousand_km.isNull(),
        when(thousand_km.isNull(), estimate),
        log1p(greatest("grams", lit(0.0))),
        col("parcels") > 1,
        *effects,
        *(effect * thousand_km for effect in effects),
    ]
