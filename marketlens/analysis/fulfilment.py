"""Fulfilment stage durations, delivery estimate slack and open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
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
    is_open_order,
)
from marketlens.functions.numbers import ratio, total
from marketlens.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    elapsed_days,
    elapsed_seconds,
)
from marketlens.operators.frames import materialize
from marketlens.operators.quantiles import percentile_rank, values_at_ranks
from marketlens.sources.marketplace import Marketplace
from marketlens.views.calendar import get_purchase_date_range

STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
    "total": (PURCHASED, DELIVERED),
}
STAGE_PERCENTS = (50, 90, 99)
ON_TIME_PERCENT = 90


def compute_stage_durations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean and exact percentile durations in hours per customer state and stage, excluding negative ones."""
    hour_cols = (
        (elapsed_seconds(*bounds) / SECONDS_PER_HOUR).alias(stage)
        for stage, bounds in STAGES.items()
    )
    stage_hours = materialize(
        orders.join(customers, "customer_id", "left").select(
            "customer_state", *hour_cols
        )
    )
    durations = stage_hours.select(
        "customer_state",
        unpivot_columns({stage: col(stage) for stage in STAGES}, "stage", "hours"),
    )
    ranks = {
        f"p{percent}_hours": percentile_rank(percent) for percent in STAGE_PERCENTS
    }
    return values_at_ranks(
        durations.where(col("hours") >= 0), ["customer_state", "stage"], "hours", ranks
    ).withColumnsRenamed({"value_count": "orders_count", "value_mean": "mean_hours"})


def compute_estimate_slack(
    orders: DataFrame, customers: DataFrame, on_time_percent: int = ON_TIME_PERCENT
) -> DataFrame:
    """Compute the slack between actual and estimated delivery per customer state.

    `spare_days` is how much every estimate could be shortened while keeping `on_time_percent` of
    orders on time. A negative value means the estimates need to be extended.
    """
    count, slack = col("count"), col("slack")
    state_window = Window.partitionBy("customer_state")
    meets_target = (
        F.sum(count).over(state_window.orderBy(slack.desc())) * 100
        >= F.sum(count).over(state_window) * on_time_percent
    )
    return (
        orders.dropna(subset=[DELIVERED, ESTIMATED])
        .join(customers, "customer_id", "left")
        .groupBy(
            "customer_state",
            ceil(elapsed_days(DELIVERED, ESTIMATED)).cast("int").alias("slack"),
        )
        .count()
        .withColumn("enough", meets_target)
        .groupBy("customer_state")
        .agg(
            F.sum(count).alias("delivered_orders"),
            ratio(total(when(slack >= 0, count)), F.sum(count)).alias("on_time_rate"),
            ratio(F.sum(slack * count), F.sum(count)).alias("avg_slack_days"),
            F.max(when(col("enough"), slack)).alias("spare_days"),
        )
    )


def count_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return open and overdue order counts and the oldest order's age per day and customer state with a backlog.

    Counts are running sums of daily deltas, which avoids exploding each order into one row per open day.
    A purchase date's orders are the oldest from when all earlier orders have closed until the last of
    its own closes. These intervals cover each day with a backlog exactly once.
    """
    day_window = Window.partitionBy("customer_state").orderBy("day")
    max_prior_close = F.max("last_close").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dates_as_oldest = when(
        col("oldest_from") < col("last_close"),
        sequence("oldest_from", date_sub("last_close", 1)),
    ).otherwise(array())
    is_delta_row = col("entry") == 0
    cumulative_window = Window.partitionBy("customer_state").orderBy("date")
    return (
        _compute_daily_deltas(orders, customers)
        .withColumn("oldest_from", greatest("day", max_prior_close))
        .select(
            "*",
            posexplode(array_prepend(dates_as_oldest, col("day"))).alias(
                "entry", "date"
            ),
        )
        .groupBy("customer_state", "date")
        .agg(
            F.sum(when(is_delta_row, col("open"))).alias("open"),
            F.sum(when(is_delta_row, col("overdue"))).alias("overdue"),
            F.min(when(~is_delta_row, col("day"))).alias("oldest"),
        )
        .select(
            "date",
            "customer_state",
            F.sum("open").over(cumulative_window).alias("open_orders"),
            F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
            datediff("date", "oldest").alias("oldest_open_days"),
        )
        .where(col("open_orders") > 0)
    )


def _compute_daily_deltas(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute open and overdue order deltas per state and day, with the latest close date of that day's purchases."""
    _, last_purchase_date = get_purchase_date_range(orders)
    open_date = col("opens")
    close_date = col("closes")
    due_date = col("falls_due")
    order_intervals = (
        orders.where(col(DELIVERED).isNotNull() | is_open_order())
        .select(
            "customer_id",
            day_of(PURCHASED).alias("opens"),
            least(day_of(DELIVERED), date_add(last_purchase_date, 1)).alias("closes"),
            when(
                col(ESTIMATED).isNotNull(), day_of(greatest(ESTIMATED, PURCHASED))
            ).alias("falls_due"),
        )
        .where(open_date < close_date)
        .join(customers, "customer_id", "left")
    )

    def build_delta(
        day: Column, open_delta: int, overdue_delta: Column | int
    ) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("open"),
            lit(overdue_delta).alias("overdue"),
        )

    becomes_overdue = due_date < close_date
    deltas = array(
        build_delta(open_date, 1, 0),
        build_delta(when(becomes_overdue, due_date), 0, 1),
        build_delta(close_date, -1, when(becomes_overdue, -1).otherwise(0)),
    )
    return (
        order_intervals.select("customer_state", "closes", inline(deltas))
        .dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            F.sum("open").alias("open"),
            F.sum("overdue").alias("overdue"),
            F.max(when(col("open") == 1, close_date)).alias("last_close"),
        )
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of approval, handling, transit and total time per state."""
    market = Marketplace.at(spark, data_dir)
    return compute_stage_durations(market.orders, market.customers)


def estimate_slack(
    spark: SparkSession, data_dir: str, on_time_percent: int = ON_TIME_PERCENT
) -> DataFrame:
    """Report how many days could be cut from each state's delivery estimates while meeting `on_time_percent`."""
    market = Marketplace.at(spark, data_dir)
    return compute_estimate_slack(market.orders, market.customers, on_time_percent)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and state."""
    market = Marketplace.at(spark, data_dir)
    return count_backlog(market.orders, market.customers)
