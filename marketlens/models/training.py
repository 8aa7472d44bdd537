"""Shared utilities for supervised models: the cutoff date, classifier training, persistence and evaluation."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit

from marketlens.functions.numbers import ratio, total
from marketlens.operators.running import OrderedGroups, running_sum
from marketlens.sources.stored_table import store

# Models are trained on data available before this date and evaluated on later data.
CUTOFF = "2024-03-01"

logger = logging.getLogger(__name__)


def midnight(day: str) -> Column:
    return lit(day).cast("timestamp_ntz")


def fit_classifier(
    training_df: DataFrame, zero_features: DataFrame, **params
) -> LogisticRegressionModel:
    """Fit a logistic regression of `label` on `features`.

    `zero_features` is a single row of uninformative features. It is added once per class, as in
    Laplace smoothing, so the fit is defined even if the training set is empty or has only one class.
    """
    prior = zero_features.select(
        "features", explode(array(lit(0), lit(1))).alias("label")
    )
    return LogisticRegression(family="binomial", **params).fit(
        training_df.select("features", "label").union(prior)
    )


def positive_probability() -> Column:
    """Extract the probability of class 1 from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def save_model(model: MLWritable, folder: str) -> str:
    """Save a model under a unique name in `folder`, keeping earlier versions, and return that name."""
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{folder}/{name}")
    return name


def report_quality(metrics: DataFrame, path: str) -> None:
    """Store and log a single row of model evaluation metrics."""
    logger.info("%s: %s", path, store(metrics, path).first().asDict())


def area_under_roc(
    scored: DataFrame, probability_column: str, label_column: str
) -> DataFrame:
    """Return one row with the labelled row count (`examples`) and the `auc`, which is null unless both classes occur.

    The AUC is exact: the fraction of positive-negative pairs where the positive scores higher, with ties counting half.
    """
    class_counts = (
        scored.dropna(subset=label_column)
        .groupBy(probability_column)
        .agg(
            count_if(col(label_column) == 1).alias("positives"),
            count_if(col(label_column) == 0).alias("negatives"),
        )
    )
    ranked = (
        OrderedGroups.of(class_counts, [], [probability_column])
        .before(lower=running_sum("negatives"))
        .rows
    )
    u_statistic = F.sum(col("positives") * (col("lower") + col("negatives") / 2))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.agg(
        total(col("positives") + col("negatives")).alias("examples"),
        ratio(u_statistic, total_pairs).alias("auc"),
    )
