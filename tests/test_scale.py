"""Test physical query plans, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from marketlens.analysis.distance import sellers_within_reach
from marketlens.analysis.products import top_products_by_category
from marketlens.dashboard.overview import headline_kpis
from marketlens.dashboard.sellers import top_sellers
from marketlens.operators.frames import materialize
from marketlens.plans.tables import create_tables
from marketlens.quality.audits import audit_addresses
from marketlens.quality.reconcile import bridge_revenue
from marketlens.session import settings
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import CUSTOMERS, ITEMS, ORDERS, Table
from marketlens.views.catalog import build_views
from marketlens.views.orders import build_order_facts, order_facts
from tests.support import assert_same_rows, run_reference_sql, get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, overrides):
        yield


def with_hot_key(market: Marketplace, table: Table, column: str) -> Marketplace:
    """Return the marketplace with `column` set to a single hot key in about a third of the table's rows."""
    skewed = when(pmod(F.hash(table.columns[0]), lit(3)) == 0, "hot").otherwise(
        col(column)
    )
    return market.replacing(
        {
            table.name: materialize(
                market.table(table).withColumn(column, skewed).repartition(8)
            )
        }
    )


@pytest.mark.parametrize(
    ("build", "table", "column"),
    [
        (build_order_facts, ITEMS, "product_id"),
        (build_order_facts, ORDERS, "customer_id"),
        (audit_addresses, CUSTOMERS, "customer_zip_code_prefix"),
        (
            lambda market: bridge_revenue(market.orders, market.items, market.sellers),
            ITEMS,
            "seller_id",
        ),
    ],
)
def test_hot_join_key_triggers_skew_join(spark, sample_dir, build, table, column):
    with settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        plan = get_executed_plan(
            build(with_hot_key(Marketplace.at(spark, sample_dir), table, column))
        )
    assert any(
        column.endswith(key)
        for key in re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)#", plan)
    )


def test_views_avoid_python_udfs_cross_joins_broadcasts_and_windows(spark, sample_dir):
    for view in build_views(Marketplace.at(spark, sample_dir)).values():
        assert not re.search(
            "Python|Arrow|Cartesian|Broadcast|Window", get_executed_plan(view)
        )


def test_order_facts_shuffle_each_input_by_order_id_once_and_prune_review_text(
    spark, sample_dir
):
    plan = get_executed_plan(order_facts(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(order_id") == 4
    assert "review_comment" not in plan


def test_bucketed_joins_avoid_shuffle_on_order_id(spark, sample_dir, tmp_path):
    create_tables(spark, sample_dir, str(tmp_path), database="bucketed", buckets=4)
    for job in (headline_kpis, top_sellers):
        result = job(spark, "catalog:bucketed")
        assert not re.search(
            r"Exchange hashpartitioning\(.*order_id", get_executed_plan(result)
        )
        assert_same_rows(result, run_reference_sql(sample_dir, job.__name__))


def test_report_scans_only_required_tables(spark, sample_dir):
    tables = set(
        re.findall(
            r"/(\w+)\.parquet", get_executed_plan(headline_kpis(spark, sample_dir))
        )
    )
    assert tables == {"marketplace_orders", "order_items", "order_reviews"}


def test_proximity_search_repartitions_for_parallelism(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "REPARTITION_BY_NUM" in get_executed_plan(
            sellers_within_reach(spark, sample_dir)
        )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(top_sellers(spark, sample_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(top_products_by_category(spark, sample_dir)),
    )
