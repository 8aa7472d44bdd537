"""Tests for reports on a five-order dataset, with hand-calculated expected rows.

order  buyer  state  purchased   estimate  delivered      items                   review
o1     ana    SP     2023-02-28  03-05     03-03          toys 30                 5
o2     ana    SP     2024-02-29  03-02     03-04, late    toys 10, 10; books 10   1
o3     bob    RJ     2024-02-29  03-02     03-02, 23:00   books 30                5
o4     cy     null   2024-03-01  03-01     not yet        none                    none
o5     unknown customer, undated                          books 7                 3
"""

from datetime import date
from decimal import Decimal

import pytest

from marketlens.analysis.customers import customer_value_scores
from marketlens.analysis.fulfilment import estimate_slack, open_order_backlog
from marketlens.analysis.revenue import revenue_to_date
from marketlens.dashboard.customers import customer_review_page
from marketlens.dashboard.delivery import delivery_kpi_status, delivery_page
from marketlens.dashboard.overview import overview_page
from marketlens.dashboard.sellers import seller_page
from marketlens.quality.reconcile import reconcile_categories
from tests.support import assert_same_rows, write_tables

SALES = [
    ("o1", "toys", 30),
    *[("o2", "toys", 10)] * 2,
    ("o2", "books", 10),
    ("o3", "books", 30),
    ("o5", "books", 7),
]
BUYERS = {
    "c1": ("ana", "SP"),
    "c2": ("ana", "SP"),
    "c3": ("bob", "RJ"),
    "c4": ("cy", None),
}


def to_decimals(*amounts: int) -> list[Decimal]:
    return [Decimal(f"{amount}.00") for amount in amounts]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[
            (customer_id, unique_id, None, None, state)
            for customer_id, (unique_id, state) in BUYERS.items()
        ],
        sellers=[("sells toys",), ("sells books",)],
        products=[("toys", "toys"), ("books", "books")],
        marketplace_orders=[
            ("o1", "c1", None, "2023-02-28", None, None, "2023-03-03", "2023-03-05"),
            ("o2", "c2", None, "2024-02-29", None, None, "2024-03-04", "2024-03-02"),
            (
                "o3",
                "c3",
                None,
                "2024-02-29",
                None,
                None,
                "2024-03-02 23:00:00",
                "2024-03-02",
            ),
            ("o4", "c4", None, "2024-03-01", None, None, None, "2024-03-01"),
            ("o5", "c9"),
        ],
        order_items=[
            (order_id, i, category, f"sells {category}", None, str(price), "0")
            for i, (order_id, category, price) in enumerate(SALES)
        ],
        order_reviews=[
            (1, None, "o1", 5),
            (2, None, "o2", 1),
            (3, None, "o3", 5),
            (4, None, "o5", 3),
        ],
    )


@pytest.fixture
def refreshed(spark, shop, tmp_path):
    """Return a helper that refreshes a page twice and reads its output directory as plain Parquet."""

    def refresh_and_read(refresh_page, subdir: str, **options):
        for _ in range(2):
            refresh_page(spark, shop, str(tmp_path), **options)
        return spark.read.parquet(f"{tmp_path}/{subdir}")

    return refresh_and_read


def test_overview_page_breaks_ties_by_name_and_includes_undated_orders_in_all_period(
    refreshed,
):
    assert_same_rows(
        refreshed(overview_page, "overview").where(
            "period = '2024-02' OR period = 'all' AND visual != 'category'"
        ),
        [
            ("2024-02", "total", None, 1, 2, *to_decimals(60), 1.0),
            ("2024-02", "state", "RJ", 1, 1, *to_decimals(30), 0.5),
            ("2024-02", "state", "SP", 2, 1, *to_decimals(30), 0.5),
            ("2024-02", "category", "books", 1, 1, *to_decimals(30), 0.5),
            ("2024-02", "category", "toys", 2, 1, *to_decimals(30), 0.5),
            ("all", "total", None, 1, 5, *to_decimals(97), 1.0),
            ("all", "state", "SP", 1, 2, *to_decimals(60), 60 / 97),
            ("all", "state", "RJ", 2, 1, *to_decimals(30), 30 / 97),
            ("all", "state", None, 3, 2, *to_decimals(7), 7 / 97),
        ],
    )


def test_delivery_page_counts_estimated_date_as_on_time(refreshed):
    assert_same_rows(
        refreshed(delivery_page, "delivery").where("period = '2024'"),
        [
            ("2024", "total", None, 1, 1, 1, 0.5, 0.5, 3.0, 1.0, 2.0),
            ("2024", "state", "SP", 0, 1, 0, 0.0, 1.0, 4.0, 2.0, 2.0),
            ("2024", "state", "RJ", 1, 0, 0, 1.0, 0.0, 2.0, 0.0, None),
            ("2024", "state", None, 0, 0, 1, None, None, None, None, None),
        ],
    )


def test_customer_page_counts_repeat_purchases_only_within_period(refreshed):
    assert_same_rows(
        refreshed(customer_review_page, "customer_review").where(
            "period IN ('all', '2024-03') OR period = '2024' AND visual = 'repeat'"
        ),
        [
            ("all", "score", "1", 1, 4, 0.25),
            ("all", "score", "3", 1, 4, 0.25),
            ("all", "score", "5", 2, 4, 0.5),
            ("all", "category", "toys", 6, 2, 3.0),
            ("all", "category", "books", 8, 2, 4.0),
            ("all", "repeat", None, 1, 3, 1 / 3),
            ("2024", "repeat", None, 0, 3, 0.0),
            ("2024-03", "repeat", None, 0, 1, 0.0),
        ],
    )


def test_seller_page_truncates_partial_day_delay_to_zero(refreshed):
    rankings_df = refreshed(seller_page, "seller_lists", min_orders=3).drop(
        "seller_city", "seller_state"
    )
    toy_seller = ("sells toys", 2, *to_decimals(50), Decimal("2.33"), Decimal("2.0"), 2)
    book_seller = (
        "sells books",
        3,
        *to_decimals(47),
        Decimal("3.00"),
        Decimal("1.0"),
        2,
    )
    assert_same_rows(
        rankings_df,
        [
            ("top_revenue", 1, *toy_seller),
            ("top_revenue", 2, *book_seller),
            ("worst_delay", 1, *book_seller),
        ],
    )


def test_revenue_to_date_compares_leap_day_with_prior_year_february_28(spark, shop):
    assert_same_rows(
        revenue_to_date(spark, shop).where(
            "customer_state = 'SP' AND date >= '2024-02-27'"
        ),
        [
            (date(2024, 2, 27), "SP", *to_decimals(0, 0, 0, 0), None),
            (date(2024, 2, 28), "SP", *to_decimals(0, 0, 0, 0, 30)),
            (date(2024, 2, 29), "SP", *to_decimals(30, 30, 30, 30, 30)),
            (date(2024, 3, 1), "SP", *to_decimals(0, 0, 30, 30, 30)),
        ],
    )


def test_backlog_excludes_order_on_delivery_date(spark, shop):
    assert_same_rows(
        open_order_backlog(spark, shop),
        [
            (date(2023, 2, 28), "SP", 1, 0, 0),
            (date(2023, 3, 1), "SP", 1, 0, 1),
            (date(2023, 3, 2), "SP", 1, 0, 2),
            *((date(2024, 2, 29), state, 1, 0, 0) for state in ("SP", "RJ")),
            *((date(2024, 3, 1), state, 1, 0, 1) for state in ("SP", "RJ")),
            (date(2024, 3, 1), None, 1, 1, 0),
        ],
    )


def test_customers_with_equal_values_get_equal_scores(spark, shop):
    assert_same_rows(
        customer_value_scores(spark, shop),
        [
            ("ana", 2, *to_decimals(60), 1, 366, 1, 4, 4),
            ("bob", 1, *to_decimals(30), 1, None, 1, 1, 2),
            ("cy", 1, *to_decimals(0), 0, None, 4, 1, 1),
        ],
    )


def test_estimate_slack_is_negative_when_half_of_orders_are_late(spark, shop):
    assert_same_rows(
        estimate_slack(spark, shop), [("SP", 2, 0.5, 0.0, -2), ("RJ", 1, 1.0, 0.0, 0)]
    )


@pytest.mark.parametrize(("target", "after_a_miss"), [(0.9, "red"), (0.7, "amber")])
def test_kpi_status_is_red_only_when_confidence_interval_is_below_target(
    spark, shop, target, after_a_miss
):
    interval_width = 1.96**2 / (1 + 1.96**2)
    assert_same_rows(
        delivery_kpi_status(spark, shop, target),
        [
            ("2023-02", "SP", 1, 1.0, 1 - interval_width, 1.0, "green"),
            ("2024-02", "RJ", 1, 1.0, 1 - interval_width, 1.0, "green"),
            ("2024-02", "SP", 1, 0.0, 0.0, interval_width, after_a_miss),
        ],
    )


def test_full_order_revenue_is_attributed_to_main_category(spark, shop):
    assert_same_rows(
        reconcile_categories(spark, shop),
        [("toys", *to_decimals(60, 50, 10)), ("books", *to_decimals(37, 47, -10))],
    )
