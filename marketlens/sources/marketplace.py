"""A single access point for the marketplace tables, shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas
from marketlens.sources.folders import Folder
from marketlens.sources.schemas import Table
from marketlens.sources.stored_table import StoredTable

CATALOG_PREFIX = "catalog:"


def scan_table(
    spark: SparkSession, data_dir: str, table: Table = schemas.ORDERS
) -> DataFrame:
    """Read a full table with its declared schema.

    `data_dir` contains either `<name>.parquet` or a stored table `<name>` written by a load job.
    It can also refer to a catalog database, e.g. "catalog:marketplace".
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(
            f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}"
        ).select(table.columns)
    if Folder(spark, data_dir).has(f"{table.name}.parquet"):
        return spark.read.schema(table.schema).parquet(
            f"{data_dir}/{table.name}.parquet"
        )
    return StoredTable(spark, f"{data_dir}/{table.name}").read().select(table.columns)


def _table_property(table: Table) -> property:
    return property(
        lambda market: market.table(table), doc=f"The `{table.name}` table."
    )


class Marketplace:
    """Loads tables lazily, so a job depends only on the tables it reads."""

    def __init__(self, table_loader: Callable[[Table], DataFrame]):
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Create a marketplace backed by the tables in `data_dir`."""
        return cls(lambda table: scan_table(spark, data_dir, table))

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Marketplace:
        """Create a marketplace from DataFrames keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Marketplace:
        """Return a copy with the tables named in `overrides` replaced by the given DataFrames."""
        return Marketplace(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.table(table)
            )
        )

    def only_for(self, orders: DataFrame) -> Marketplace:
        """Return a copy restricted to `orders`, filtering items, payments and reviews to match."""

        def load_table(table: Table) -> DataFrame:
            if table is schemas.ORDERS:
                return orders
            references_orders = schemas.ORDERS.name in table.foreign_keys.values()
            return (
                self.table(table).join(orders, "order_id", "left_semi")
                if references_orders
                else self.table(table)
            )

        return Marketplace(load_table)

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    customers = _table_property(schemas.CUSTOMERS)
    sellers = _table_property(schemas.SELLERS)
    translations = _table_property(schemas.TRANSLATIONS)
    products = _table_property(schemas.PRODUCTS)
    geolocation = _table_property(schemas.GEOLOCATION)
    orders = _table_property(schemas.ORDERS)
    items = _table_property(schemas.ITEMS)
    payments = _table_property(schemas.PAYMENTS)
    reviews = _table_property(schemas.REVIEWS)
    updates = _table_property(schemas.ORDER_UPDATES)
    csv_records = _table_property(schemas.CSV_RECORDS)
