"""Export the five views and the first-pass summaries for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.dashboard.overview import REVENUE_MEASURES, revenue_by
from marketlens.operators.frames import union_by_name
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish, publish_all
from marketlens.views.catalog import (
    CALENDAR_VIEW,
    FACTS_VIEW,
    LOCATIONS_VIEW,
    REVIEWS_VIEW,
    SELLERS_VIEW,
    build_views,
)
from marketlens.views.orders import build_order_facts

# The column summed in each view to reconcile its exported values.
CONTROL_COLUMNS = {
    LOCATIONS_VIEW: "lat",
    REVIEWS_VIEW: "review_score",
    FACTS_VIEW: "total_order_value",
    SELLERS_VIEW: "revenue",
    CALENDAR_VIEW: "day_of_week",
}

SUMMARY_DIMENSIONS = {
    "month": "order_month",
    "state": "customer_state",
    "category": "main_category",
}


def compute_control_totals(df: DataFrame, control_column: str) -> DataFrame:
    """Return one row of totals to detect data loss: row count, null count, string length and `control_column` sum."""
    null_counts = (f"count(*) - count({name})" for name in df.columns)
    string_lengths = (
        f"coalesce(sum(length({name})), 0)"
        for name, data_type in df.dtypes
        if data_type == "string"
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{' + '.join(null_counts)} AS null_cells",
        f"{' + '.join(string_lengths)} AS text_length",
        f"CAST(coalesce(sum({control_column}), 0) AS DECIMAL(30, 6)) AS control_total",
    )


def export_views(market: Marketplace, output_dir: str) -> DataFrame:
    """Overwrite each view's Parquet and CSV exports and return control totals computed from the written files.

    Each view is computed once; the CSV export is derived from the Parquet export.
    """
    parquet_views = publish_all(build_views(market), f"{output_dir}/parquet")
    views_by_format = {
        "parquet": parquet_views,
        "csv": publish_all(parquet_views, f"{output_dir}/csv", "csv"),
    }
    return union_by_name(
        compute_control_totals(df, CONTROL_COLUMNS[name]).select(
            lit(name).alias("view_name"), lit(file_format).alias("file_format"), "*"
        )
        for file_format, views in views_by_format.items()
        for name, df in views.items()
    )


def export_summaries(market: Marketplace, output_dir: str) -> DataFrame:
    """Overwrite the order fact table and its three revenue summaries, and return the union of the summaries."""
    facts = publish(build_order_facts(market), f"{output_dir}/merged_orders")
    summaries = publish_all(
        {
            name: revenue_by(facts, column)
            for name, column in SUMMARY_DIMENSIONS.items()
        },
        f"{output_dir}/revenue_by",
    )
    return union_by_name(
        summaries[name].select(
            lit(name).alias("dimension"), col(column).alias("member"), *REVENUE_MEASURES
        )
        for name, column in SUMMARY_DIMENSIONS.items()
    )


def publish_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five views as Parquet and CSV, and return their control totals for reconciliation."""
    return export_views(
        Marketplace.at(spark, data_dir), output_dir or new_shared_path(spark, "views")
    )


def first_pass_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order tables into one fact table, then summarise revenue by month, state and category."""
    return export_summaries(
        Marketplace.at(spark, data_dir),
        output_dir or new_shared_path(spark, "summaries"),
    )
