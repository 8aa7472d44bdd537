"""Estimate each seller's effect on delivery time, controlling for destination so that sellers can be ranked fairly.

The model is a ridge regression with one effect per seller and one per customer zip prefix.
Given the seller effects, the optimal zip effects are regularised means, so they are eliminated
and the seller effects are solved by conjugate gradients. All vectors are DataFrames; only three
scalars per iteration reach the driver. The shipping lanes are cached twice, partitioned by seller
and by zip prefix, so an iteration shuffles only one value per seller and per prefix.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketlens.functions.delivery import DELIVERED, PURCHASED, delivery_duration
from marketlens.functions.numbers import or_zero, ratio, total
from marketlens.operators.frames import (
    Materialize,
    cached,
    latest_table,
    materialize,
    spread,
    temporary_tables,
)
from marketlens.sources.marketplace import Marketplace
from marketlens.views.sellers import build_shipments

LANE_KEY = ("seller_id", "zip")
PENALTY = 10.0
TOLERANCE_DAYS = 1e-9
MAX_ITERATIONS = 500


def count_lanes(market: Marketplace) -> DataFrame:
    """Count delivered `shipments` and sum their delivery `days` per seller and customer `zip` prefix."""
    return (
        build_shipments(market)
        .where(col(DELIVERED) >= col(PURCHASED))
        .join(market.customers.dropna(subset="customer_zip_code_prefix"), "customer_id")
        .groupBy("seller_id", col("customer_zip_code_prefix").alias("zip"))
        .agg(count("*").alias("shipments"), F.sum(delivery_duration()).alias("days"))
    )


def fit_seller_effects(lanes: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return each seller's shipment count, mean delivery days and adjusted days (overall mean plus seller effect)."""
    with ExitStack() as stack:
        lanes = stack.enter_context(temporary_tables(lanes.sparkSession))(lanes)
        by_seller, by_zip = (
            stack.enter_context(cached(spread(lanes, key).sortWithinPartitions(key)))
            for key in LANE_KEY
        )
        mean_days = lanes.agg(
            or_zero(ratio(F.sum("days"), F.sum("shipments")))
        ).first()[0]
        excess = col("days") - col("shipments") * mean_days
        sellers = (
            by_zip.join(_zip_effects(by_zip, excess, penalty), "zip")
            .groupBy("seller_id")
            .agg(
                F.sum("shipments").alias("shipments"),
                ratio(F.sum("days"), F.sum("shipments")).alias("raw_days"),
                F.sum(excess - col("shipments") * col("zip_effect")).alias("residual"),
            )
        )
        checkpoint = stack.enter_context(latest_table(lanes.sparkSession))
        solution = _conjugate_gradients(sellers, by_seller, by_zip, penalty, checkpoint)
        adjusted_days = (col("effect") + mean_days).alias("adjusted_days")
        return materialize(
            solution.select("seller_id", "shipments", "raw_days", adjusted_days)
        )


def _zip_effects(lanes: DataFrame, residual_days: Column, penalty: float) -> DataFrame:
    effect = F.sum(residual_days) / (F.sum("shipments") + penalty)
    return lanes.groupBy("zip").agg(effect.alias("zip_effect"))


def _conjugate_gradients(
    sellers: DataFrame,
    by_seller: DataFrame,
    by_zip: DataFrame,
    penalty: float,
    checkpoint: Materialize,
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients with one pass per iteration (Chronopoulos and Gear, 1989).

    The `trial` column is the preconditioned residual, and `response` is its product with the
    system matrix after eliminating the zip effects.
    """
    residual = col("residual")
    response = col("response")
    preconditioned_residual = residual / (col("shipments") + penalty)
    sellers = sellers.withColumns(
        dict.fromkeys(("effect", "direction", "direction_response"), lit(0.0))
    )
    previous_norm_sq = step_size = None
    for _ in range(MAX_ITERATIONS):
        trial_lanes = by_seller.join(
            sellers.select("seller_id", preconditioned_residual.alias("trial")),
            "seller_id",
        )
        zip_corrections = (
            by_zip.join(
                _zip_effects(trial_lanes, col("shipments") * col("trial"), penalty),
                "zip",
            )
            .groupBy("seller_id")
            .agg(F.sum(col("shipments") * col("zip_effect")).alias("absorbed"))
        )
        metrics = Observation()
        sellers = checkpoint(
            sellers.join(zip_corrections, "seller_id")
            .withColumn("response", residual - col("absorbed"))
            .drop("absorbed")
            .observe(
                metrics,
                total(preconditioned_residual * residual).alias("size"),
                total(preconditioned_residual * response).alias("curvature"),
                or_zero(F.max(F.abs(preconditioned_residual))).alias("largest"),
            )
        )
        norm_sq, curvature, max_residual = (
            metrics.get[name] for name in ("size", "curvature", "largest")
        )
        if max_residual <= TOLERANCE_DAYS:
            return sellers

        beta = norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        step_size = norm_sq / (
            curvature - (beta * norm_sq / step_size if step_size else 0.0)
        )
        previous_norm_sq = norm_sq
        direction = preconditioned_residual + beta * col("direction")
        direction_response = response + beta * col("direction_response")
        sellers = sellers.withColumns(
            {
                "direction": direction,
                "direction_response": direction_response,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_response,
            }
        )
    raise RuntimeError(
        f"The seller effects did not converge within {MAX_ITERATIONS} iterations"
    )


def seller_delay_effects(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Separate each seller's effect on delivery time from that of the destinations it serves."""
    return fit_seller_effects(count_lanes(Marketplace.at(spark, data_dir)), penalty)
