"""Tests for the five views on a five-order dataset, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlens.analysis.sellers import seller_signed_delay
from marketlens.dashboard.customers import repeat_customer_rate
from marketlens.dashboard.delivery import delay_trend
from marketlens.dashboard.overview import headline_kpis
from marketlens.quality.keys import check_join_fanout, profile_key
from marketlens.quality.reconcile import reconcile_lateness, reconcile_revenue
from marketlens.views.calendar import date_dimension
from marketlens.views.locations import zip_centroids
from marketlens.views.orders import order_facts
from marketlens.views.reviews import latest_reviews
from marketlens.views.sellers import seller_performance
from tests.support import assert_same_rows, write_tables


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2018, 1, day, hour)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3")],
        sellers=[("s1", "01001"), ("s2", "99999"), ("s3", "20000"), ("s4", "01001")],
        product_category_name_translation=[("cama_mesa_banho", "bed_bath_table")],
        products=[("p1", "cama_mesa_banho"), ("p2", "pc_gamer"), ("p3",)],
        geolocation=[
            ("01001", "-23.000002", "-46.000001", "são paulo", "SP"),
            ("01001", "-23.000003", "-46.000003", "osasco", "SP"),
            ("20000", "-22.9", "-43.2", None, "RJ"),
            ("30000", "0.00000049999999999999", None),
            ("30000", "0.0000005", None),
        ],
        marketplace_orders=[
            ("o1", "c1", "delivered", at(1, 10), None, None, at(10, 15), at(10)),
            ("o2", "c2", "delivered", at(2, 20), None, None, at(13, 8), at(10)),
            ("o3", "c3", "delivered", at(3, 9), None, None, at(8, 12), at(10)),
            ("o4", "c4", "canceled", at(5, 12), None, None, None, at(20)),
            ("o5", None, "delivered", at(7, 23), None, None, at(9, 1), None),
        ],
        order_items=[
            ("o1", 1, "p2", "s1", None, "20", "2"),
            ("o1", 2, "p1", "s1", None, "10", "1"),
            ("o2", 1, "p2", "s1", None, "30", "3"),
            ("o2", 2, "p2", "s2", None, "30", "3"),
            ("o2", 3, "p1", "s2", None, "5", None),
            ("o3", 1, "p3", "s2", None, "40", "4"),
            ("o4", 1, "p1", "s3", None, "50", "5"),
        ],
        order_payments=[
            ("o1", 1, "voucher", 1, "20"),
            ("o1", 2, "credit_card", 3, "13"),
            ("o2", 1, "boleto", 1, "71"),
            ("o4", 1, "credit_card", 2, "55"),
        ],
        order_reviews=[
            (1, "r1", "o1", 2, None, None, at(11), at(11, 10)),
            (2, "r2", "o1", 5, None, None, at(12), at(12, 10)),
            (3, "r3", "o2", 4, None, None, at(14), at(14, 9)),
            (4, "r4", "o2", 1, None, None, at(14), at(15, 9)),
            (5, "r4", "o3", 3, None, None, None, at(9, 8)),
            (6, "r5", "o3", 4, None, None, at(9), at(10, 8)),
        ],
    )


def test_centroids_round_half_up_once_and_break_ties_alphabetically(spark, shop):
    assert_same_rows(
        zip_centroids(spark, shop),
        [
            ("01001", Decimal("-23.000003"), Decimal("-46.000002"), "osasco", "SP"),
            ("20000", Decimal("-22.9"), Decimal("-43.2"), None, "RJ"),
            ("30000", Decimal(0), None, None, None),
        ],
    )


def test_latest_reviews_sorts_null_dates_first_and_breaks_ties_by_latest_answer(
    spark, shop
):
    assert_same_rows(
        latest_reviews(spark, shop),
        [("o1", 5, at(12)), ("o2", 1, at(14)), ("o3", 3, None)],
    )


def test_order_facts_truncates_partial_days_and_counts_estimated_date_as_on_time(
    spark, shop
):
    assert_same_rows(
        order_facts(spark, shop).select(
            "order_id", "delivery_days", "delivery_delay_days", "is_late"
        ),
        [
            ("o1", 9, 0, 0),
            ("o2", 10, 3, 1),
            ("o3", 5, -1, 0),
            ("o4", None, None, None),
            ("o5", 1, None, 0),
        ],
    )


def test_item_and_payment_joins_do_not_fan_out(spark, shop):
    columns = (
        "order_id",
        "items_count",
        "main_category",
        "total_order_value",
        "payment_type",
        "payment_value_total",
    )
    assert_same_rows(
        order_facts(spark, shop).select(*columns),
        [
            ("o1", 2, "bed_bath_table", Decimal(33), "credit_card", Decimal(33)),
            ("o2", 3, "pc_gamer", Decimal(71), "boleto", Decimal(71)),
            ("o3", 1, "unknown", Decimal(44), None, None),
            ("o4", 1, "bed_bath_table", Decimal(55), "credit_card", Decimal(55)),
            ("o5", None, None, Decimal(0), None, None),
        ],
    )


def test_seller_performance_weights_by_item_and_compares_raw_timestamps(spark, shop):
    assert_same_rows(
        seller_performance(spark, shop).drop("seller_city", "seller_state", "lng"),
        [
            (
                "s1",
                Decimal("-23.000003"),
                2,
                Decimal(66),
                Decimal("3.67"),
                Decimal(1),
                3,
            ),
            ("s2", None, 2, Decimal(77), Decimal("1.67"), Decimal(3), 2),
            ("s3", Decimal("-22.9"), 1, Decimal(55), None, None, 0),
        ],
    )


def test_early_deliveries_reduce_signed_delay(spark, shop):
    assert_same_rows(
        seller_signed_delay(spark, shop).select(
            "seller_id", "signed_delay_days", "late_delay_days"
        ),
        [
            ("s1", Decimal(1), Decimal(1)),
            ("s2", Decimal("1.7"), Decimal(3)),
            ("s3", None, None),
        ],
    )


def test_date_dimension_has_no_gaps_and_starts_week_on_sunday(spark, shop):
    date_rows = date_dimension(spark, shop).orderBy("date").collect()
    assert len(date_rows) == 7
    assert tuple(date_rows[0]) == (
        date(2018, 1, 1),
        2018,
        1,
        "Jan",
        "2018-01",
        1,
        1,
        "Monday   ",
    )
    assert tuple(date_rows[-1]) == (
        date(2018, 1, 7),
        2018,
        1,
        "Jan",
        "2018-01",
        1,
        0,
        "Sunday   ",
    )


def test_headline_kpis_and_repeat_customer_rate(spark, shop):
    assert_same_rows(
        headline_kpis(spark, shop), [(5, Decimal(203), 0.75, 3.0, "2018-01", "2018-01")]
    )
    assert_same_rows(repeat_customer_rate(spark, shop), [(3, 1, 1 / 3)])


def test_lateness_rules_differ_for_delivery_on_estimated_date(spark, shop):
    assert_same_rows(reconcile_lateness(spark, shop), [(4, 1, 2, 1, 0.75, 0.5)])


def test_reconcile_revenue_attributes_difference_to_null_freight(spark, shop):
    reconciliation_df = reconcile_revenue(spark, shop)
    assert_same_rows(
        reconciliation_df,
        [("2018-01", Decimal(203), Decimal(0), Decimal(5), Decimal(198), 1)],
    )


def test_calendar_join_fans_out_but_delay_trend_does_not(spark, shop):
    fanout_df = check_join_fanout(spark, shop).where("join_name = 'orders_calendar'")
    assert_same_rows(fanout_df, [("orders_calendar", "2018-01", 5, 7, 35, 30)])
    assert_same_rows(
        delay_trend(spark, shop).select("delivered_orders", "late_rate"), [(4, 0.25)]
    )


def test_review_id_is_not_unique(spark, shop):
    profile_df = (
        profile_key(spark, shop)
        .where("candidate = 'order_reviews.review_id'")
        .drop("candidate")
    )
    assert_same_rows(profile_df, [(6, 0, 5, 1, 2, False)])
