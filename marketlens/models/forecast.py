"""Four-week forecast of daily revenue per customer state.

The forecast multiplies the state's smoothed level by a weekday factor and a seasonal factor, which
compares the same four weeks last year with the level at that time. State-level data is noisy, so
both factors are pooled across all states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from marketlens.analysis.revenue import daily_state_revenue
from marketlens.functions.columns import unpivot_columns
from marketlens.functions.numbers import clip, money, or_zero, ratio, total
from marketlens.operators.frames import join_null_safe, materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import store

HORIZON_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 42
WEEKDAY_HALF_LIFE_WEEKS = 26

# 52 weeks, so that weekdays line up.
YEAR_DAYS = 364


def forecast_states(daily: DataFrame) -> DataFrame:
    """Backtest the last four observed weeks using earlier data, and forecast the next four using all data.

    `daily` has one row per customer_state and date with `revenue`; missing dates count as 0.
    """
    daily = materialize(daily)
    first_day, last_day = (
        lit(day).cast("date") for day in daily.agg(F.min("date"), F.max("date")).first()
    )
    origins = {"backtest": date_sub(last_day, HORIZON_DAYS), "future": last_day}
    observations = daily.select(
        "*", unpivot_columns(origins, "phase", "origin")
    ).withColumns(
        {
            "age": datediff("origin", "date"),
            "history": datediff("origin", first_day) + 1,
        }
    )
    levels = observations.groupBy("phase", "origin", "history", "customer_state").agg(
        _smoothed_level(0).alias("level")
    )
    factors = observations.groupBy("phase", "history").agg(
        _weekday_factors().alias("weekdays"), _seasonal_adjustment().alias("season")
    )

    # Factors are indexed by age modulo 7: horizons 1, 8, 15 and 22 share a weekday with ages 6, 13 and so on.
    weekday_factor = coalesce(get("weekdays", pmod(-col("ahead"), lit(7))), lit(1.0))
    forecast_days = (
        levels.join(factors, "phase")
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("date", date_add("origin", "ahead"))
    )
    return join_null_safe(
        forecast_days, daily, ["customer_state", "date"], "left"
    ).select(
        "customer_state",
        "date",
        "phase",
        when(col("phase") == "backtest", money("revenue")).alias("actual_revenue"),
        greatest(col("level") * weekday_factor * col("season"), lit(0.0)).alias(
            "forecast_revenue"
        ),
    )


def _weighted_revenue(condition: Column, weight: Column | float = 1.0) -> Column:
    return total(when(condition, col("revenue").cast("double") * weight))


def _smoothed_level(days_ago: int) -> Column:
    """Return an aggregate for the exponentially weighted mean daily revenue as of `days_ago` before the origin."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    age = col("age") - days_ago
    total_weight = (1 - F.pow(decay, col("history") - days_ago)) / (1 - decay)
    return or_zero(ratio(_weighted_revenue(age >= 0, F.pow(decay, age)), total_weight))


def _weekday_factors() -> Column:
    """Return an aggregate for weekday revenue relative to the daily mean over full weeks, indexed by age modulo 7."""
    age = col("age")
    in_full_week = age.between(0, col("history") - col("history") % 7 - 1)
    weight = F.pow(0.5, floor(age / 7) / WEEKDAY_HALF_LIFE_WEEKS)
    daily_mean = _weighted_revenue(in_full_week, weight) / 7
    return array(
        *(
            ratio(
                _weighted_revenue(in_full_week & (age % 7 == day), weight), daily_mean
            )
            for day in range(7)
        )
    )


def _seasonal_adjustment() -> Column:
    """Return an aggregate for last year's same-period revenue-to-level ratio, damped because it is one noisy sample."""
    in_prior_year_window = col("age").between(YEAR_DAYS - HORIZON_DAYS, YEAR_DAYS - 1)
    seasonal_ratio = ratio(
        _weighted_revenue(in_prior_year_window) / HORIZON_DAYS,
        _smoothed_level(YEAR_DAYS),
    )
    has_enough_history = col("history") >= YEAR_DAYS + 3 * LEVEL_HALF_LIFE_DAYS
    return coalesce(
        when(has_enough_history, sqrt(clip(seasonal_ratio, 0.5, 2.0))), lit(1.0)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a four-week forecast of daily revenue per customer state, with a backtest on the last four weeks."""
    output_dir = output_dir or new_shared_path(spark, "models")
    forecast = forecast_states(daily_state_revenue(Marketplace.at(spark, data_dir)))
    return store(forecast, f"{output_dir}/revenue_forecast")
