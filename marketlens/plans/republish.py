"""Refresh all dashboard datasets at fixed paths and record row-level changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from marketlens.changes.orders import get_current_orders
from marketlens.operators.frames import union_by_name, temporary_tables
from marketlens.plans.rebuild import build_dashboard_tables
from marketlens.session import run_concurrently
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish, publish_all
from marketlens.sources.schemas import ORDERS
from marketlens.views.catalog import (
    CALENDAR_VIEW,
    FACTS_VIEW,
    LOCATIONS_VIEW,
    REVIEWS_VIEW,
    SELLERS_VIEW,
    build_views,
)

# The columns that uniquely identify a row in each dataset.
DATASET_KEYS = {
    LOCATIONS_VIEW: ("zip_code_prefix",),
    REVIEWS_VIEW: ("order_id",),
    FACTS_VIEW: ("order_id",),
    SELLERS_VIEW: ("seller_id",),
    CALENDAR_VIEW: ("date",),
    "overview_page": ("period", "visual", "member"),
    "delivery_page": ("period", "visual", "customer_state"),
    "customer_review_page": ("period", "visual", "member"),
    "seller_page": ("visual", "position"),
}
PAGE_TABLES = {
    "overview_page": "overview",
    "delivery_page": "delivery",
    "customer_review_page": "customer_review",
    "seller_page": "seller_lists",
}
CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def publish_dashboard(market: Marketplace, output_dir: str) -> None:
    """Publish the five views and four pages as Parquet, each in a directory named after the dataset."""
    views = publish_all(build_views(market), output_dir)
    tables = build_dashboard_tables(views[FACTS_VIEW], views[SELLERS_VIEW])
    publish_all({page: tables[name] for page, name in PAGE_TABLES.items()}, output_dir)


def compare_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots, returning every `key` from either side as JSON with its change type in `kind`.

    The comparison is null-safe. Double columns are excluded because their rounding depends on summation order.
    """
    value_columns = [
        name
        for name, data_type in before.dtypes
        if data_type != "double" and name not in keys
    ]
    old_df, new_df = (
        df.select(struct(*keys).alias("key"), struct(*value_columns))
        for df in (before, after)
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    joined_df = old_df.toDF("key", "old").join(new_df.toDF("key", "new"), "key", "full")
    return joined_df.select(
        to_json("key", {"ignoreNullFields": "false"}).alias("key"),
        change_type.alias("kind"),
    )


def republish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard datasets, apply the change feed, republish, and return change counts per dataset.

    The dataset, key and change type of every added, removed or changed row are written to `row_changes`.
    """
    market, output_dir = Marketplace.at(spark, data_dir), output_dir or new_shared_path(
        spark, "dashboard"
    )

    def read_published(dataset: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/{dataset}", pathGlobFilter="*.parquet")

    with temporary_tables(spark) as write_temp:
        publish_dashboard(market, output_dir)
        baseline = dict(
            zip(
                DATASET_KEYS,
                run_concurrently(
                    spark, lambda name: write_temp(read_published(name)), DATASET_KEYS
                ),
            )
        )
        publish_dashboard(
            market.replacing({ORDERS.name: write_temp(get_current_orders(market))}),
            output_dir,
        )

        def diff_dataset(name: str) -> DataFrame:
            diff = compare_rows(
                baseline[name], read_published(name), DATASET_KEYS[name]
            )
            return write_temp(diff.select(lit(name).alias("dataset"), "*"))

        diffs = union_by_name(run_concurrently(spark, diff_dataset, DATASET_KEYS))
        publish(diffs.where(col("kind") != "unchanged"), f"{output_dir}/row_changes")
        return publish(_count_changes(diffs), f"{output_dir}/refresh_summary")


def _count_changes(diffs: DataFrame) -> DataFrame:
    all_datasets = diffs.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DATASET_KEYS))).alias("dataset")
    )
    change_type = col("kind")
    return (
        diffs.unionByName(all_datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            count_if(change_type != "added").alias("rows_before"),
            count_if(change_type != "removed").alias("rows_after"),
            *(count_if(change_type == name).alias(name) for name in CHANGE_TYPES),
        )
    )
