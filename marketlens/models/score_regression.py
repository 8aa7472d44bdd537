"""Estimate the effect of late delivery on review scores, controlling for other order attributes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from marketlens.functions.numbers import total
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import FactJoin, build_order_facts

PREDICTORS = (
    "is_late",
    "delivery_days",
    "items_count",
    "items_price_total",
    "freight_total",
)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares on complete rows and return each term's coefficient and classical standard error.

    A single pass sums the pairwise column products as decimals, which is exact for inputs with up
    to two decimal places. The normal equations are then solved in rational arithmetic, so singularity
    is detected without a tolerance. If there is no unique solution, both statistics are null.
    """
    columns = [
        lit(1),
        *(col(name).cast("decimal(18,2)") for name in (*predictors, target)),
    ]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = (
        df.dropna(subset=[*predictors, target])
        .agg(*(total(columns[i] * columns[j]) for i, j in pairs))
        .first()
    )
    moments = np.empty((len(columns), len(columns)), dtype=object)
    for (i, j), value in zip(pairs, sums):
        moments[i, j] = moments[j, i] = Fraction(value)

    terms = ("intercept", *predictors)
    row_count = int(moments[0, 0])
    swept = _sweep(moments, len(terms)) if row_count > len(terms) else None

    def estimate_term(index: int) -> tuple[float | None, float | None]:
        if swept is None:
            return None, None
        residual_variance = swept[-1, -1] / (row_count - len(terms))
        return float(swept[index, -1]), math.sqrt(
            -swept[index, index] * residual_variance
        )

    estimates = array(
        *(
            struct(*map(lit, (term, *estimate_term(index), row_count)))
            for index, term in enumerate(terms)
        )
    )
    typed_estimates = estimates.cast(
        "array<struct<term: string, coefficient: double, std_error: double, row_count: bigint>>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(inline(typed_estimates))


def _sweep(moments: np.ndarray, num_terms: int) -> np.ndarray | None:
    """Apply Goodnight's sweep operator to the first `num_terms` columns, or return None if they are linearly dependent.

    The result holds the negated inverse in the swept block, the coefficients in the last column
    and the residual sum of squares in the bottom-right element.
    """
    for k in range(num_terms):
        pivot = moments[k, k]
        if pivot == 0:
            return None
        scaled_row = moments[k] / pivot
        moments = moments - np.outer(moments[k], scaled_row)
        moments[k], moments[:, k] = scaled_row, scaled_row
        moments[k, k] = -1 / pivot
    return moments


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review scores on lateness, delivery time, order size, price and freight."""
    facts = build_order_facts(
        Marketplace.at(spark, data_dir), FactJoin.VALUE | FactJoin.REVIEW
    )
    return fit_least_squares(facts, "review_score", PREDICTORS).withColumnRenamed(
        "row_count", "orders_count"
    )
