import re
from datetime import date

import pytest

from marketlens.dashboard.measures import evaluate_measures, build_filtered_facts
from marketlens.dashboard.slicers import filter_by_period, fetch_period, slice_period
from marketlens.definitions import render_sql_definition
from marketlens.session import settings
from marketlens.sources.marketplace import Marketplace
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_slicers_apply_to_buyer_and_seller_measures(spark, awkward_dir):
    measures = evaluate_measures(
        Marketplace.at(spark, awkward_dir),
        groupings=[["is_late"]],
        slicers={"year": [2023], "customer_state": ["SP", None]},
        measures=["orders_count", "buyers", "active_sellers"],
    )
    reference_sql = f"""
        UNPIVOT (
            SELECT 'is_late' AS grouping, is_late, count(DISTINCT order_id)::DOUBLE AS orders_count,
                count(DISTINCT customer_unique_id) AS buyers, count(DISTINCT seller_id) AS active_sellers
            FROM ({render_sql_definition("order_facts")})
            LEFT JOIN (FROM order_items JOIN sellers USING (seller_id)) USING (order_id)
            WHERE order_month LIKE '2023%' AND ifnull(customer_state, 'SP') = 'SP'
            GROUP BY is_late
        ) ON orders_count, buyers, active_sellers INTO NAME measure VALUE value
    """
    assert_same_rows(measures, run_sql(awkward_dir, reference_sql))


def test_seller_grouping_uses_order_totals_for_revenue_and_own_items_for_seller_revenue(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        sellers=[
            ("a", None, None, "SP"),
            ("b", None, None, "SP"),
            ("c", None, None, "RJ"),
        ],
        marketplace_orders=[
            ("o1", None, None, "2024-02-29 23:59:59"),
            ("o2", None, None, "2024-03-01 00:00:00"),
        ],
        order_items=[
            (order, ord(seller), None, seller, None, "10", "1")
            for order in ("o1", "o2")
            for seller in "abc"
        ],
    )
    measures = evaluate_measures(
        Marketplace.at(spark, data_dir),
        groupings=[["seller_state", "day_of_week"]],
        slicers={
            "seller_id": ["a", "b"],
            "purchase_date": [date(2024, 2, 29)],
            "order_month": ["2024-02"],
        },
        measures=["orders_count", "revenue", "seller_revenue"],
    )
    expected = [
        ("SP", 4, "orders_count", 1.0),
        ("SP", 4, "revenue", 33.0),
        ("SP", 4, "seller_revenue", 22.0),
    ]
    assert_same_rows(measures.drop("grouping"), expected)


def test_year_slicer_is_pushed_down_and_unused_tables_are_not_scanned(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            build_filtered_facts(
                Marketplace.at(spark, sample_dir),
                {"year": [2023]},
                ["total_order_value"],
            )
        )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(\w+,2023-01-01.*LessThan\(\w+,2024-01-01",
        plan,
    )
    assert set(re.findall(r"/(\w+)\.parquet", plan)) == {
        "marketplace_orders",
        "order_items",
    }


def test_rejects_unknown_dimensions_and_measures(spark, empty_dir):
    with pytest.raises(ValueError, match="colour, profit"):
        evaluate_measures(
            Marketplace.at(spark, empty_dir), [["colour"]], measures=["profit"]
        )


def test_fetch_period_prunes_other_month_partitions(spark, sample_dir, tmp_path):
    november_rows = collect_sorted_tuples(
        slice_period(spark, sample_dir, str(tmp_path), periods=["2023-11"])
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "order_month=2023-11":
            file.write_text("deliberately ruined for the test")
    assert_same_rows(
        fetch_period(spark, f"{tmp_path}/order_facts", 2023, 11), november_rows
    )


def test_rejects_out_of_range_month(spark):
    with pytest.raises(ValueError, match="13"):
        filter_by_period(spark.range(1), 2023, 13)
