"""Customer retention cohorts and RFM scores. A buyer is identified by `customer_unique_id`.

Orders are pre-aggregated per buyer and day or month, so each buyer's window partition is bounded
by the date range regardless of their order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, unix_date, when

from marketlens.dashboard.customers import BUYER
from marketlens.dashboard.totals import rollup_measures, compute_subtotals
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import PURCHASED
from marketlens.functions.numbers import ratio
from marketlens.functions.times import day_of, month_key, month_number, month_start
from marketlens.operators.frames import materialize
from marketlens.operators.quantiles import percentile_rank, values_at_ranks
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import FactJoin, build_order_facts

SPEND_MEASURES = ("orders_count", "revenue")
QUINTILE_PERCENTS = (20, 40, 60, 80)


def build_cohorts(facts: DataFrame) -> DataFrame:
    """Compute active buyers, retention, orders and revenue by first-purchase month and months elapsed."""
    valid_orders = facts.dropna(subset=[BUYER, PURCHASED]).withColumn(
        "month", month_start(PURCHASED)
    )
    months_since = month_number("month") - month_number("first_month")
    return (
        compute_subtotals(valid_orders, [BUYER, "month"], SPEND_MEASURES)
        .withColumn("first_month", F.min("month").over(Window.partitionBy(BUYER)))
        .groupBy(
            month_key("first_month").alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(count("*").alias("active_buyers"), *rollup_measures(SPEND_MEASURES))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", ratio("active_buyers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_buyers",
            "retention",
            *SPEND_MEASURES,
        )
    )


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 by the share of lower-ranked buyers.

    A buyer outranks a fifth of all buyers if and only if their value exceeds the exact 20th percentile,
    and likewise for the other quintiles. Twelve cut-offs therefore replace three global sorts.
    """
    buyers = materialize(_aggregate_buyer_history(facts))
    rfm_metrics = {
        "recency_score": unix_date("last_day").cast("double"),
        "frequency_score": col("orders_count").cast("double"),
        "revenue_score": col("revenue").cast("double"),
    }
    ranks = {f"p{percent}": percentile_rank(percent) for percent in QUINTILE_PERCENTS}
    quintiles = values_at_ranks(
        buyers.select(unpivot_columns(rfm_metrics, "score", "value")),
        ["score"],
        "value",
        ranks,
    )
    cutoffs = {
        row["score"]: [row[rank] for rank in ranks] for row in quintiles.collect()
    }
    scores = [
        sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs.get(name, ())), lit(1)
        ).alias(name)
        for name, value in rfm_metrics.items()
    ]
    recency = datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        BUYER,
        *SPEND_MEASURES,
        recency.alias("recency_days"),
        "days_to_second_order",
        *scores,
    )


def _aggregate_buyer_history(facts: DataFrame) -> DataFrame:
    valid_orders = facts.dropna(subset=[BUYER, PURCHASED]).withColumn(
        "day", day_of(PURCHASED)
    )
    has_repeat_order = (col("days_in") > 0) | (col("orders_count") > 1)
    return (
        compute_subtotals(valid_orders, [BUYER, "day"], SPEND_MEASURES)
        .withColumn(
            "days_in", datediff("day", F.min("day").over(Window.partitionBy(BUYER)))
        )
        .groupBy(BUYER)
        .agg(
            *rollup_measures(SPEND_MEASURES),
            F.max("day").alias("last_day"),
            F.min(when(has_repeat_order, col("days_in"))).alias("days_to_second_order"),
        )
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and revenue by the month of each buyer's first purchase."""
    return build_cohorts(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.CUSTOMER | FactJoin.VALUE
        )
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each buyer's recency, frequency and spend, with quintile scores across all buyers."""
    return compute_rfm_scores(
        build_order_facts(
            Marketplace.at(spark, data_dir), FactJoin.CUSTOMER | FactJoin.VALUE
        )
    )
