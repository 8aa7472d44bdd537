"""Classify negative reviews from their text, so that reviews without a score can be triaged too."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from marketlens.functions.text import normalise_clauses, phrases
from marketlens.models.training import (
    CUTOFF,
    area_under_roc,
    fit_classifier,
    midnight,
    positive_probability,
    report_quality,
    save_model,
)
from marketlens.operators.frames import materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import store
from marketlens.views.reviews import is_low_score

TITLE_COLUMN = "review_comment_title"
MESSAGE_COLUMN = "review_comment_message"

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 2**16
RIDGE_PENALTY = 1e-3


def split_reviews(
    reviews: DataFrame, cutoff: str = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split reviews whose message contains letters into a training set (labelled, pre-cutoff) and a scoring set."""
    text_reviews = reviews.where(col(MESSAGE_COLUMN).rlike(r"\p{L}")).withColumn(
        "is_low", is_low_score().cast("int")
    )
    is_training = (
        col("is_low").isNotNull() & (col("review_creation_date") < midnight(cutoff))
    ).eqNullSafe(True)
    return text_reviews.where(is_training), text_reviews.where(~is_training)


def train_text_model(training_df: DataFrame, model_dir: str) -> str:
    """Fit a logistic regression of `is_low` on unigrams and bigrams, save it and return its path."""
    empty_review = training_df.sparkSession.range(1, numPartitions=1).select(
        lit("").alias(TITLE_COLUMN), lit("").alias(MESSAGE_COLUMN)
    )
    model = fit_classifier(
        materialize(
            _with_features(training_df).select("features", col("is_low").alias("label"))
        ),
        _with_features(empty_review),
        regParam=RIDGE_PENALTY,
        standardization=False,
        maxIter=25,
    )
    return f"{model_dir}/{save_model(model, model_dir)}"


def predict_low_score(reviews: DataFrame, model_path: str) -> DataFrame:
    """Add `low_probability` to each review using a saved model. Predictions are case- and accent-insensitive."""
    scored = LogisticRegressionModel.load(model_path).transform(_with_features(reviews))
    return scored.select(
        *reviews.columns, positive_probability().alias("low_probability")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    terms = reviews.withColumn(
        "clauses", normalise_clauses(concat_ws(".", TITLE_COLUMN, MESSAGE_COLUMN))
    ).withColumn("terms", phrases(col("clauses"), (1, 2)))
    return HashingTF(
        numFeatures=HASHED_FEATURES, binary=True, inputCol="terms", outputCol="features"
    ).transform(terms)


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train on labelled pre-cutoff reviews, and store low-score probabilities and AUC for the remaining reviews."""
    output_dir = output_dir or new_shared_path(spark, "models")
    training_df, scoring_df = split_reviews(
        Marketplace.at(spark, data_dir).reviews, cutoff
    )
    scored = predict_low_score(
        scoring_df, train_text_model(training_df, f"{output_dir}/review_text_model")
    )
    triage = store(
        scored.select("review_pk", "low_probability", "is_low"),
        f"{output_dir}/review_triage",
    )
    report_quality(
        area_under_roc(triage, "low_probability", "is_low"),
        f"{output_dir}/review_triage_quality",
    )
    return triage
