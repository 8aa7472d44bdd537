"""Suggest a product's category from its weight and size.

The model is a Gaussian naive Bayes classifier over four log-transformed measures; missing values
are ignored. It is fitted by aggregating integer sufficient statistics per category. A product's own
contribution can be subtracted from these exactly, so every product is scored by a model that never
saw its label: leave-one-out cross-validation at the cost of a single fit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, rint, when

from marketlens.functions.numbers import total
from marketlens.models.training import report_quality
from marketlens.operators.frames import materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import store

CATEGORY = "product_category_name"
MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Maximum number of categories sent to tasks at once. Additional categories need extra passes over the products.
CATEGORIES_PER_PASS = 1000

# Log values are quantised to hundredths. Variance smoothing keeps each standard deviation at five steps or more.
LOG_STEPS = 100
MIN_VARIANCE = 25.0

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def suggest_categories(
    products: DataFrame, categories_per_pass: int = CATEGORIES_PER_PASS
) -> DataFrame:
    """Return each product's actual category, its `predicted_category` and the prediction's `confidence`."""
    features = products.select(
        "product_id",
        CATEGORY,
        *(rint(log(name) * LOG_STEPS).cast("long").alias(name) for name in MEASURES),
    )
    moments = array(
        *(
            array(count(name), total(name), total(col(name) * col(name)))
            for name in MEASURES
        )
    )
    global_stats = np.array(features.agg(moments).first()[0])
    category_stats = (
        features.dropna(subset=CATEGORY).groupBy(CATEGORY).agg(count("*"), moments)
    )

    scored = features.withColumns(
        {
            "predicted_category": lit(None).cast("string"),
            "best": lit(-np.inf),
            "combined": lit(-np.inf),
        }
    )
    remaining = category_stats
    while category_batch := remaining.orderBy(CATEGORY).take(categories_per_pass):
        names, sizes, sums = zip(*category_batch)
        model = _Model(
            names,
            np.array(sizes),
            np.array(sums),
            average=global_stats / np.maximum(global_stats[:, :1], 1),
        )
        scored = scored.mapInArrow(model.weigh, scored.schema)
        if len(category_batch) < categories_per_pass:
            break
        scored = materialize(scored)
        remaining = category_stats.where(col(CATEGORY) > names[-1])
    confidence = when(
        col("predicted_category").isNotNull(), exp(col("best") - col("combined"))
    )
    return scored.select(
        "product_id", CATEGORY, "predicted_category", confidence.alias("confidence")
    )


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled `examples` and the prediction `accuracy` on them."""
    is_correct = col("predicted_category").eqNullSafe(col(CATEGORY)).cast("int")
    return suggestions.dropna(subset=CATEGORY).agg(
        count("*").alias("examples"), avg(is_correct).alias("accuracy")
    )


@dataclass(frozen=True)
class _Model:
    """`sums` holds count, sum and sum of squares by category and measure. `average` is a smoothing pseudo-observation."""

    names: tuple[str, ...]
    sizes: np.ndarray
    sums: np.ndarray
    average: np.ndarray

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Update each product's prediction and the running max (`best`) and log-sum-exp (`combined`) of its scores."""
        for batch in batches:
            names = pa.array(self.names, batch[CATEGORY].type)
            features = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in MEASURES]
            ).astype(float)
            scores = np.column_stack(
                [
                    self._evidence(features, *stats)
                    for stats in zip(self.sizes, self.sums)
                ]
            )

            category_indices = (
                pc.index_in(batch[CATEGORY], names).fill_null(-1).to_numpy()
            )
            labelled = np.flatnonzero(category_indices >= 0)
            labels = category_indices[labelled]
            row_stats = np.nan_to_num(
                np.stack([~np.isnan(features), features, features**2], axis=-1)
            ).astype(np.int64)[labelled]
            scores[labelled, labels] = self._evidence(
                features[labelled],
                self.sizes[labels] - 1,
                self.sums[labels] - row_stats,
            )

            best_score = scores.max(axis=1)
            is_new_best = best_score > batch["best"].to_numpy()
            # Sum in ascending order so that floating-point rounding does not depend on category order.
            log_sum_exp = np.logaddexp.reduce(np.sort(scores), axis=1)
            updated_columns = [
                pc.if_else(
                    is_new_best,
                    names.take(scores.argmax(axis=1)),
                    batch["predicted_category"],
                ),
                np.maximum(best_score, batch["best"]),
                np.logaddexp(log_sum_exp, batch["combined"]),
            ]
            yield pa.record_batch(
                [*batch.columns[: -len(updated_columns)], *updated_columns],
                schema=batch.schema,
            )

    def _evidence(
        self, features: np.ndarray, category_size: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return each product's unnormalised joint log-likelihood for a category with the given size and sums."""
        mean, mean_square = (
            (sums[..., power] + self.average[:, power]) / (sums[..., 0] + 1)
            for power in (1, 2)
        )
        variance = mean_square - mean**2 + MIN_VARIANCE
        neg_log_likelihood = (
            np.nansum(np.log(variance) + (features - mean) ** 2 / variance, axis=1) / 2
        )
        return np.where(
            category_size > 0,
            np.log(np.maximum(category_size, 1)) - neg_log_likelihood,
            -np.inf,
        )


def missing_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a suggested category for every product, and report accuracy on the labelled products."""
    output_dir = output_dir or new_shared_path(spark, "models")
    products = Marketplace.at(spark, data_dir).products
    suggestions = store(
        suggest_categories(products), f"{output_dir}/category_suggestions"
    )
    report_quality(
        evaluate_suggestions(suggestions), f"{output_dir}/category_suggestion_quality"
    )
    return suggestions
