"""Purchase-time delivery models: late-delivery risk, and a promised delivery time with 90% target coverage.

A saved model is a directory containing the history statistics table and an MLlib model. The table's
commit metadata references the matching model, so retraining replaces both atomically.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, lit, percentile, rint

from marketlens.functions.numbers import clip
from marketlens.models.delivery_features import (
    MAX_ESTIMATE_DAYS,
    build_zero_features,
    build_parcels,
    get_scoring_parcels,
    build_order_features,
    get_training_parcels,
    track_records,
)
from marketlens.models.training import (
    CUTOFF,
    area_under_roc,
    fit_classifier,
    positive_probability,
    report_quality,
    save_model,
)
from marketlens.operators.frames import materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import StoredTable, store

PROMISE_QUANTILE = 0.9
MAX_MARGIN = 20.0
RIDGE_PENALTY = 1e-4


def train_risk_model(parcels: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression that predicts late delivery."""
    history_stats, training_df = _build_training_data(parcels)
    labelled = training_df.withColumnRenamed("is_late", "label")
    model = fit_classifier(
        labelled,
        build_zero_features(parcels.sparkSession),
        regParam=RIDGE_PENALTY,
        maxIter=30,
    )
    _history_stats_table(parcels, model_dir).replace(
        history_stats, {"model": save_model(model, model_dir)}
    )


def predict_risk(parcels: DataFrame, model_dir: str) -> DataFrame:
    """Return the predicted `late_probability` and the outcome, if known, for each order since the cutoff."""
    stats_table = _history_stats_table(parcels, model_dir)
    model = LogisticRegressionModel.load(
        f"{model_dir}/{stats_table.progress()['model']}"
    )
    scored = model.transform(
        build_order_features(get_scoring_parcels(parcels), stats_table.read())
    )
    return scored.select(
        "order_id", positive_probability().alias("late_probability"), "is_late"
    )


def train_promise_model(
    parcels: DataFrame, model_dir: str, quantile: float = PROMISE_QUANTILE
) -> None:
    """Fit and save a delivery-time regression, with a margin calibrated to cover `quantile` of training orders."""
    history_stats, training_df = _build_training_data(parcels)
    labelled = training_df.select(
        "features", clip(col("actual_days"), 0.0, MAX_ESTIMATE_DAYS).alias("label")
    )
    # Add an all-zero row so that the fit is defined even when the training set is empty.
    zero_row = build_zero_features(parcels.sparkSession).withColumn("label", lit(0.0))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        labelled.union(zero_row)
    )
    # Rounding to a fixed grid bounds the memory used by the exact percentile and keeps it deterministic.
    overrun_ratio = (
        rint(clip(col("actual_days") / _expected_days(), 0.0, MAX_MARGIN) * 1000) / 1000
    )
    margin = (
        model.transform(training_df).agg(percentile(overrun_ratio, quantile)).first()[0]
    )
    metadata = {
        "model": save_model(model, model_dir),
        "margin": 1.0 if margin is None else margin,
    }
    _history_stats_table(parcels, model_dir).replace(history_stats, metadata)


def predict_promise(parcels: DataFrame, model_dir: str) -> DataFrame:
    """Return the predicted `promised_days` and the actual days, if known, for each order since the cutoff."""
    stats_table = _history_stats_table(parcels, model_dir)
    model = LinearRegressionModel.load(f"{model_dir}/{stats_table.progress()['model']}")
    promised_days = _expected_days() * stats_table.progress()["margin"]
    scored = model.transform(
        build_order_features(get_scoring_parcels(parcels), stats_table.read())
    )
    return scored.select(
        "order_id", promised_days.alias("promised_days"), "actual_days"
    )


def evaluate_promises(
    promises: DataFrame, quantile: float = PROMISE_QUANTILE
) -> DataFrame:
    """Return one row with the delivered order count (`examples`), on-time rate and mean quantile loss."""
    overrun = col("actual_days") - col("promised_days")
    return promises.agg(
        count(overrun).alias("examples"),
        avg((overrun <= 0).cast("int")).alias("coverage"),
        avg(greatest(overrun * quantile, overrun * (quantile - 1))).alias("mean_loss"),
    )


def _build_training_data(parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
    training_parcels = get_training_parcels(parcels)
    history_stats = materialize(track_records(training_parcels))
    return history_stats, materialize(
        build_order_features(training_parcels, history_stats)
    )


def _history_stats_table(parcels: DataFrame, model_dir: str) -> StoredTable:
    return StoredTable(parcels.sparkSession, f"{model_dir}/track_records")


def _expected_days() -> Column:
    return greatest("prediction", lit(1.0))


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train a late-delivery classifier on pre-cutoff orders, and store predictions and AUC for later orders."""
    output_dir = output_dir or new_shared_path(spark, "models")
    parcels = build_parcels(Marketplace.at(spark, data_dir), cutoff)
    train_risk_model(parcels, f"{output_dir}/late_risk_model")
    risks = store(
        predict_risk(parcels, f"{output_dir}/late_risk_model"),
        f"{output_dir}/late_risks",
    )
    report_quality(
        area_under_roc(risks, "late_probability", "is_late"),
        f"{output_dir}/late_risk_quality",
    )
    return risks


def delivery_promise_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Fit tighter delivery promises on pre-cutoff orders, and store predictions and coverage for later orders."""
    output_dir = output_dir or new_shared_path(spark, "models")
    parcels = build_parcels(Marketplace.at(spark, data_dir), cutoff)
    train_promise_model(parcels, f"{output_dir}/promise_model")
    promises = store(
        predict_promise(parcels, f"{output_dir}/promise_model"),
        f"{output_dir}/promises",
    )
    report_quality(evaluate_promises(promises), f"{output_dir}/promise_quality")
    return promises
