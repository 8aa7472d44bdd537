"""Register the nine tables and five views in the catalog so they can be queried with SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.operators.frames import row_counts, union_by_name
from marketlens.session import run_concurrently
from marketlens.sources.folders import Folder, new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import MODEL_TABLES, Table
from marketlens.views.catalog import (
    CALENDAR_VIEW,
    FACTS_VIEW,
    LOCATIONS_VIEW,
    SELLERS_VIEW,
    build_views,
)

DATABASE = "marketplace"
COUNTED_VIEWS = (FACTS_VIEW, LOCATIONS_VIEW, SELLERS_VIEW, CALENDAR_VIEW)


def recreate_tables(
    spark: SparkSession,
    market: Marketplace,
    output_dir: str,
    database: str = DATABASE,
    buckets: int = 0,
) -> None:
    """Write the nine tables with their declared schemas and replace their catalog entries in `database`.

    The tables are external and written to new folders, so dropping the previous ones deletes no files.
    A managed table with the same name raises a ValueError, because dropping it would delete its data.

    If `buckets` is set, orders, items, payments and reviews are bucketed by `order_id`, so jobs that read
    "catalog:<database>" join them without a shuffle. A bucket can't be split, so leave it at 0
    if the data may be heavily skewed towards a single order.
    """
    output_dir = Folder(spark, output_dir).absolute_path()
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": database, "path": output_dir},
    )

    def recreate_table(table: Table) -> None:
        name = f"{database}.{table.name}"
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is not an external table, and dropping it would delete its data"
            )
        df = market.table(table).to(table.schema)
        writer = df.write
        if buckets and "order_id" in table.columns:
            writer = (
                df.repartition(buckets, "order_id")
                .write.bucketBy(buckets, "order_id")
                .sortBy("order_id")
            )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        writer.saveAsTable(
            name, "parquet", path=f"{output_dir}/{table.name}-{uuid.uuid4().hex}"
        )

    run_concurrently(spark, recreate_table, MODEL_TABLES)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count, null count and exact distinct count."""
    column_stats = ", ".join(f"""named_struct(
            'column_name', '{name}', 'position', {position}, 'data_type', '{data_type}', 'row_count', count(*),
            'null_count', count(*) - count(`{name}`), 'distinct_count', count(DISTINCT `{name}`)
        )""" for position, (name, data_type) in enumerate(df.dtypes, start=1))
    return df.selectExpr(f"inline(array({column_stats}))")


def define_views(spark: SparkSession, market: Marketplace) -> None:
    """Create the five temporary views, dropping any existing ones first."""
    for name, view in build_views(market).items():
        spark.catalog.dropTempView(name)
        view.createTempView(name)


def create_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
    buckets: int = 0,
) -> DataFrame:
    """Drop and recreate the nine typed tables, then read each from the catalog and profile its columns."""
    output_dir = output_dir or new_shared_path(spark, "tables")
    recreate_tables(
        spark, Marketplace.at(spark, data_dir), output_dir, database, buckets
    )
    return union_by_name(
        describe_columns(spark.table(f"{database}.{table.name}")).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in MODEL_TABLES
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five temporary views, then return row counts for four of them as a sanity check."""
    define_views(spark, Marketplace.at(spark, data_dir))
    return row_counts({name: spark.table(name) for name in COUNTED_VIEWS}, "view_name")
