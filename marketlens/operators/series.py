"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    row_number,
    sequence,
    when,
)


def fill_missing_days(
    daily_df: DataFrame,
    group_key: str,
    value_column: str,
    first_day: Column,
    last_day: Column,
) -> DataFrame:
    """Return one row per group and day from `first_day` to `last_day`, with `value_column` set to 0 on missing days.

    `daily_df` must have at most one row per group and `date`, all within that range, so window size is
    bounded by the number of days. Each row is exploded to fill the gap that follows it.
    """
    date_window = Window.partitionBy(group_key).orderBy("date")
    start_date = when(row_number().over(date_window) == 1, first_day).otherwise(
        col("date")
    )
    end_date = coalesce(date_sub(lead("date").over(date_window), 1), last_day)
    return (
        daily_df.withColumns({"start": start_date, "end": end_date})
        .withColumn("day", explode(sequence("start", "end")))
        .select(
            col("day").alias("date"),
            group_key,
            when(col("day") == col("date"), col(value_column))
            .otherwise(0)
            .alias(value_column),
        )
    )
