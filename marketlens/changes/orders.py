"""Apply the order change feed to tables partitioned by purchase month.

Most changes affect recent orders. A merge scans only the key columns of the stored table to
locate them, then rewrites the few affected partitions and leaves the rest untouched.

The feed is batched by calendar month of `sent_at`. Each commit records a fingerprint per batch,
so a rerun skips applied batches but reprocesses any month that has since received new updates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from marketlens.functions.columns import is_one_of
from marketlens.functions.delivery import PURCHASED
from marketlens.functions.times import month_key
from marketlens.operators.frames import materialize
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import LONG, ORDERS, TIME
from marketlens.sources.stored_table import StoredTable
from marketlens.views.orders import build_order_facts

MONTH = "order_month"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, breaking ties by highest `update_id`. Supports streaming input."""
    update_struct = struct("changed_at", "update_id", *ORDERS.columns[1:])
    return (
        updates.groupBy("order_id")
        .agg(F.max(update_struct).alias("winner"))
        .select("order_id", "winner.*")
    )


def get_current_orders(market: Marketplace) -> DataFrame:
    """Return the orders, in their original schema, with the full change feed applied."""
    latest_updates = get_latest_updates(market.updates).select(ORDERS.columns)
    return market.orders.join(latest_updates, "order_id", "left_anti").union(
        latest_updates
    )


def merge_updates(orders: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Upsert the change feed into the orders table at `path`, one commit per batch, and return the table.

    The table is initialised from `orders` if it doesn't exist. An older change never overwrites
    a newer one, so the merge is idempotent and independent of batch order.
    """
    table = StoredTable(orders.sparkSession, path, partition_by=MONTH)
    if not table.exists():
        null_version_columns = {
            "update_id": lit(None).cast(LONG),
            "changed_at": lit(None).cast(TIME),
        }
        table.replace(_to_storage_schema(orders.withColumns(null_version_columns)))

    version = struct("last_changed_at", "last_update_id")
    for month, fingerprint in _find_pending_batches(table, updates).items():
        batch = updates.where(month_key("sent_at") == month)
        existing_rows = _lookup_stored_rows(table, batch).select(
            "order_id", "former_month", version.alias("former_version")
        )
        changes = (
            _to_storage_schema(get_latest_updates(batch))
            .join(existing_rows, "order_id", "left")
            .where(col("former_version").isNull() | (version > col("former_version")))
        )
        _commit_changes(table, changes.drop("former_version"), {month: fingerprint})
    return table.read().drop(MONTH)


def refresh_facts(market: Marketplace, path: str) -> DataFrame:
    """Incrementally refresh the order facts at `path` from the change feed in one commit, and return them.

    The table is built in full if it doesn't exist. After that, facts are recomputed only for
    orders in the pending batches.
    """
    table = StoredTable(market.updates.sparkSession, path, partition_by=MONTH)
    if not table.exists():
        table.replace(build_order_facts(market))

    if batches := _find_pending_batches(table, market.updates):
        changed_ids = (
            market.updates.where(month_key("sent_at").isin(*batches))
            .select("order_id")
            .distinct()
        )
        updated_orders = materialize(
            get_latest_updates(market.updates)
            .join(changed_ids, "order_id")
            .select(ORDERS.columns)
        )
        existing_rows = _lookup_stored_rows(table, updated_orders).select(
            "order_id", "former_month"
        )
        _commit_changes(
            table,
            build_order_facts(market.only_for(updated_orders)).join(
                existing_rows, "order_id", "left"
            ),
            batches,
        )
    return table.read()


def _to_storage_schema(orders: DataFrame) -> DataFrame:
    return orders.select(
        *ORDERS.columns,
        col("update_id").alias("last_update_id"),
        col("changed_at").alias("last_changed_at"),
        month_key(PURCHASED).alias(MONTH),
    )


def _find_pending_batches(table: StoredTable, updates: DataFrame) -> dict[str, str]:
    """Return the fingerprints of new or changed batches, keyed by month, oldest first."""
    fingerprint_expr = concat_ws(
        ":", count("*"), F.sum(xxhash64("update_id").cast("decimal(19,0)"))
    )
    applied_batches = table.progress()
    batches = sorted(
        updates.groupBy(month_key("sent_at")).agg(fingerprint_expr).collect()
    )
    return {
        month: fingerprint
        for month, fingerprint in batches
        if applied_batches.get(month) != fingerprint
    }


def _lookup_stored_rows(table: StoredTable, orders: DataFrame) -> DataFrame:
    """Return the stored rows for `orders`. `former_month` is an array to distinguish a null month from a missing row."""
    return (
        table.read()
        .join(orders, "order_id", "left_semi")
        .withColumn("former_month", array(MONTH))
    )


def _commit_changes(
    table: StoredTable, changes: DataFrame, batches: Mapping[str, str]
) -> None:
    """Overwrite the old and new month partitions of the changed rows."""
    changes = materialize(changes)
    affected_months = array_append(coalesce("former_month", array()), col(MONTH))
    months = [
        month
        for (month,) in changes.select(explode(affected_months)).distinct().collect()
    ]
    unchanged = (
        table.read()
        .where(is_one_of(MONTH, months))
        .join(changes, "order_id", "left_anti")
    )
    table.replace_partitions(
        unchanged.unionByName(changes.drop("former_month")), months, batches
    )


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored orders, handling late, duplicate and replayed updates."""
    market = Marketplace.at(spark, data_dir)
    return merge_updates(
        market.orders,
        market.updates,
        f"{output_dir or new_shared_path(spark, 'merged')}/{ORDERS.name}",
    )


def refresh_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published order facts from the change feed, rewriting only the affected month partitions."""
    return refresh_facts(
        Marketplace.at(spark, data_dir),
        f"{output_dir or new_shared_path(spark, 'facts')}/order_facts",
    )
