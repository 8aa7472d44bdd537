from datetime import datetime

import pytest

from marketlens.changes.orders import (
    merge_order_updates,
    merge_updates,
    refresh_facts,
    refresh_order_facts,
)
from marketlens.changes.products import merge_product_csv
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import StoredTable
from tests.support import assert_same_rows, run_reference_sql, write_tables


def order(order_id: str, month: int | None, status: str = "created") -> tuple:
    return (
        order_id,
        None,
        status,
        month and datetime(2024, month, 5),
        None,
        None,
        None,
        None,
    )


def update(
    update_id: int, new_order: tuple, changed_day: int, sent_month: int
) -> tuple:
    return (
        update_id,
        *new_order,
        datetime(2024, 9, changed_day),
        datetime(2024, sent_month, 20),
    )


@pytest.fixture
def feed_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        marketplace_orders=[
            order("old", 1),
            order("moves", 2),
            order("stays", 3),
            order("undated", None),
        ],
        order_updates=[
            update(1, order("moves", 3, "delivered"), changed_day=9, sent_month=9),
            update(2, order("moves", 2, "shipped"), changed_day=8, sent_month=10),
            update(3, order("undated", 4), changed_day=1, sent_month=10),
            update(4, order("new", None), changed_day=1, sent_month=11),
        ],
    )


def test_interrupted_merge_exposes_only_committed_batches_and_resumes(
    spark, feed_dir, tmp_path, stop_at
):
    table = StoredTable(spark, tmp_path / "marketplace_orders")
    stop_at("marketplace_orders", commit=3)
    with pytest.raises(InterruptedError):
        merge_order_updates(spark, feed_dir, str(tmp_path))
    assert list(table.progress()) == ["2024-09"]
    assert_same_rows(table.read().select("last_update_id").dropna(), [(1,)])
    unaffected_partitions = {
        folder for folder in table.folders() if folder.endswith(("2024-01", "2024-03"))
    }

    assert_same_rows(
        merge_order_updates(spark, feed_dir, str(tmp_path)),
        run_reference_sql(feed_dir, "merge_order_updates"),
    )
    assert unaffected_partitions < set(table.folders())


def test_merge_handles_out_of_order_batches_and_late_updates(spark, feed_dir, tmp_path):
    market = Marketplace.at(spark, feed_dir)
    for predicate in ("update_id = 4", "update_id = 2", "true"):
        merged = merge_updates(
            market.orders, market.updates.where(predicate), f"{tmp_path}/orders"
        )
    assert_same_rows(merged, run_reference_sql(feed_dir, "merge_order_updates"))


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, feed_dir, tmp_path, stop_at
):
    market = Marketplace.at(spark, feed_dir)
    table = StoredTable(spark, tmp_path / "order_facts")
    refresh_facts(
        market.replacing({"order_updates": market.updates.limit(0)}),
        f"{tmp_path}/order_facts",
    )
    initial_partitions = set(table.folders())

    stop_at("order_facts")
    with pytest.raises(InterruptedError):
        refresh_order_facts(spark, feed_dir, str(tmp_path))
    assert set(table.folders()) == initial_partitions

    facts = refresh_order_facts(spark, feed_dir, str(tmp_path))
    refreshed_partitions = table.folders()
    assert_same_rows(facts, run_reference_sql(feed_dir, "refresh_order_facts"))
    assert [
        folder[-7:] for folder in initial_partitions.intersection(refreshed_partitions)
    ] == ["2024-01"]
    assert facts.where("order_month = '2024-02'").isEmpty()

    refresh_order_facts(spark, feed_dir, str(tmp_path))
    assert table.folders() == refreshed_partitions


def test_product_merge_is_idempotent(spark, sample_dir, tmp_path):
    first = merge_product_csv(spark, sample_dir, str(tmp_path))
    second = merge_product_csv(spark, sample_dir, str(tmp_path))

    assert_same_rows(second.drop("merge_action"), first.drop("merge_action"))
    assert_same_rows(
        second.select("merge_action").distinct(), [("kept",), ("unchanged",)]
    )
    assert not StoredTable(spark, tmp_path / "products_quarantine").read().isEmpty()
