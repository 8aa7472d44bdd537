"""A contiguous date dimension covering the purchase date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofweek,
    element_at,
    explode,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    year,
)

from marketlens.functions.delivery import PURCHASED
from marketlens.functions.times import day_of, month_key
from marketlens.sources.marketplace import Marketplace

# English day names, indexed by `day_of_week`.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_NAME_WIDTH = 9


def _aggregate_date_range(orders: DataFrame) -> DataFrame:
    return orders.agg(
        day_of(F.min(PURCHASED)).alias("first_day"),
        day_of(F.max(PURCHASED)).alias("last_day"),
    )


def get_purchase_date_range(orders: DataFrame) -> tuple[Column, Column]:
    """Return the first and last purchase dates as literals, or nulls if no order has one. Triggers one scan."""
    date_range: tuple[date | None, date | None] = _aggregate_date_range(orders).first()
    return lit(date_range[0]).cast("date"), lit(date_range[1]).cast("date")


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last purchase date. `day_of_week` is 0 for Sunday."""
    day_names = lit([name.ljust(DAY_NAME_WIDTH) for name in DAY_NAMES])
    dates = _aggregate_date_range(orders).select(
        explode(sequence("first_day", "last_day")).alias("date")
    )
    return dates.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        monthname("date").alias("month_name"),
        month_key("date").alias("year_month"),
        quarter("date").alias("quarter"),
        (dayofweek("date") - 1).alias("day_of_week"),
        element_at(day_names, dayofweek("date")).alias("day_name"),
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension used for dashboard slicers and year-on-year comparisons."""
    return build_date_dimension(Marketplace.at(spark, data_dir).orders)
