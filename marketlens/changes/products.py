"""Merge a re-sent product catalogue into the stored products table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from marketlens.ingest.records import (
    validate_records,
    filter_by_tables,
    get_rejected_records,
    to_typed_rows,
)
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import PRODUCTS
from marketlens.sources.stored_table import StoredTable, materialize_tables


def merge_catalogue(
    products: DataFrame,
    records: DataFrame,
    output_dir: str,
    order_by: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Upsert valid product records into the stored table, and return all products with their `merge_action`.

    The table is initialised from `products` if it doesn't exist. Records are deduplicated per product,
    keeping the last by `order_by`; for records read from files, pass ("file_name", "record_no").
    The deduplicated records and the rejected records are stored alongside the table.
    """
    table = StoredTable(products.sparkSession, f"{output_dir}/{PRODUCTS.name}")
    existing_rows = (table if table.exists() else table.replace(products)).read()

    attributes = struct(*PRODUCTS.columns[1:])
    validated = validate_records(filter_by_tables(records, PRODUCTS))
    action = when(col("old").isNull(), "inserted").when(
        col("new") == col("old"), "unchanged"
    )
    upserts = (
        to_typed_rows(validated, PRODUCTS, *order_by)
        .groupBy("product_id")
        .agg(max_by(attributes, struct(*order_by)).alias("new"))
        .join(
            existing_rows.select("product_id", attributes.alias("old")),
            "product_id",
            "left",
        )
        .select(
            "product_id", "new.*", action.otherwise("updated").alias("merge_action")
        )
    )
    upserts = materialize_tables(
        {
            "products_merged": upserts,
            "products_quarantine": get_rejected_records(validated),
        },
        output_dir,
    )["products_merged"]

    table.replace(
        existing_rows.join(upserts, "product_id", "left_anti").unionByName(
            upserts.drop("merge_action")
        )
    )
    actions = upserts.select("product_id", "merge_action")
    return (
        table.read().join(actions, "product_id", "left").fillna("kept", "merge_action")
    )


def merge_product_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a re-sent product catalogue from CSV into the stored products, reporting what changed."""
    market = Marketplace.at(spark, data_dir)
    return merge_catalogue(
        market.products,
        market.csv_records,
        output_dir or new_shared_path(spark, "merged"),
    )
