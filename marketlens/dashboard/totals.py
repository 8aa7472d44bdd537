"""Shared order measure definitions for all dashboard pages.

Each measure is either an additive total or a ratio of two totals. A report can therefore
pre-aggregate the facts at its finest grain and roll that small table up to coarser grains,
without ever computing a rate as an average of rates.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketlens.functions.numbers import money, or_zero, ratio
from marketlens.views.orders import FACT_COLUMNS

TOTALS = {
    "orders_count": "count(*)",
    "items_sold": "sum(items_count)",
    "revenue": "sum(total_order_value)",
    "freight": "sum(freight_total)",
    "paid": "sum(payment_value_total)",
    "delivered_orders": "count(is_late)",
    "on_time_orders": "count_if(is_late = 0)",
    "late_orders": "count_if(is_late = 1)",
    "undelivered_orders": "count_if(is_late IS NULL)",
    "timed_orders": "count(delivery_days)",
    "delivery_days_sum": "sum(delivery_days)",
    "estimated_orders": "count(delivery_delay_days)",
    "delay_days_sum": "sum(delivery_delay_days)",
    "late_days_sum": "sum(if(is_late = 1, delivery_delay_days, NULL))",
    "reviewed_orders": "count(review_score)",
    "score_sum": "sum(review_score)",
}

MONEY_TOTALS = ("revenue", "freight", "paid")

RATIOS = {
    "avg_order_value": ("revenue", "orders_count"),
    "items_per_order": ("items_sold", "orders_count"),
    "freight_share": ("freight", "revenue"),
    "on_time_rate": ("on_time_orders", "delivered_orders"),
    "late_rate": ("late_orders", "delivered_orders"),
    "avg_delivery_days": ("delivery_days_sum", "timed_orders"),
    "avg_delay_days": ("delay_days_sum", "estimated_orders"),
    "avg_late_delay_days": ("late_days_sum", "late_orders"),
    "avg_review_score": ("score_sum", "reviewed_orders"),
}


def compute_subtotals(
    facts: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the additive totals required by `measures`, grouped by the `grain` columns."""
    return facts.groupBy(*grain).agg(
        *(expr(TOTALS[total]).alias(total) for total in _get_required_totals(measures))
    )


def get_required_columns(measures: Sequence[str]) -> set[str]:
    """Return the fact columns referenced by `measures`."""
    tokens = re.findall(
        r"\w+", " ".join(TOTALS[total] for total in _get_required_totals(measures))
    )
    return set(tokens) & set(FACT_COLUMNS)


def rollup_measures(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that roll `compute_subtotals` rows up into `measures`."""
    return [_measure(name, F.sum) for name in measures]


def summarise(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `measures` grouped by `keys`, or as a single row if `keys` is empty."""
    return facts.groupBy(*keys).agg(
        *(_measure(name, lambda total: expr(TOTALS[total])) for name in measures)
    )


def _get_required_totals(measures: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            total for measure in measures for total in RATIOS.get(measure, (measure,))
        )
    )


def _measure(name: str, aggregate: Callable[[str], Column]) -> Column:
    if name in RATIOS:
        numerator, denominator = map(aggregate, RATIOS[name])
        return ratio(or_zero(numerator), denominator).alias(name)
    return (money if name in MONEY_TOTALS else or_zero)(aggregate(name)).alias(name)
