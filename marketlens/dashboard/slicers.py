"""Year and month slicers over order facts partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.operators.frames import union_by_name
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import StoredTable, store
from marketlens.views.orders import build_order_facts

DEFAULT_PERIODS = ("2022", "2023-11")


def filter_by_period(
    facts: DataFrame, year: int, month: int | None = None
) -> DataFrame:
    """Return the orders purchased in the given year or month, labelled with a `period` column.

    If the facts are partitioned by `order_month`, partition pruning limits the scan to that period.
    """
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"A month runs from 1 to 12, not {month}")
    if month is None:
        period = f"{year:04d}"
        predicate = col("order_month").startswith(f"{year:04d}-")
    else:
        period = f"{year:04d}-{month:02d}"
        predicate = col("order_month") == period
    return facts.where(predicate).select(lit(period).alias("period"), "*")


def fetch_period(
    spark: SparkSession, facts_dir: str, year: int, month: int | None = None
) -> DataFrame:
    """Read one year or month from an existing order facts table."""
    return filter_by_period(StoredTable(spark, facts_dir).read(), year, month)


def slice_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[str] = DEFAULT_PERIODS,
) -> DataFrame:
    """Write the order facts partitioned by month, then read back the selected years ('2022') and months ('2023-11')."""
    output_dir = output_dir or new_shared_path(spark, "facts")
    facts = build_order_facts(Marketplace.at(spark, data_dir))
    stored_facts = store(facts, f"{output_dir}/order_facts", partition_by="order_month")
    return union_by_name(
        filter_by_period(stored_facts, *map(int, period.split("-")))
        for period in periods
    )
