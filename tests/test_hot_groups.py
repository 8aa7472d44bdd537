"""Tests that jobs return the same rows when groups exceed their skew thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.analysis.competition import compute_seller_competition
from marketlens.analysis.products import find_product_pairs
from marketlens.analysis.sellers import with_seller_history
from marketlens.changes.history import build_status_periods
from marketlens.sources.marketplace import Marketplace
from marketlens.views.sellers import build_shipments
from tests.support import assert_same_rows, run_reference_sql, write_tables

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_seller_history_with_hot_seller(spark, awkward_dir):
    history = with_seller_history(
        build_shipments(Marketplace.at(spark, awkward_dir)), max_rows=40
    )
    assert_same_rows(
        history, run_reference_sql(awkward_dir, "seller_record_at_purchase")
    )


def test_status_periods_with_hot_order(spark, awkward_dir):
    market = Marketplace.at(spark, awkward_dir)
    periods = build_status_periods(market.orders, market.updates, max_rows=4)
    assert_same_rows(periods, run_reference_sql(awkward_dir, "order_status_history"))


@pytest.mark.parametrize("large_basket", [1, 4, 15])
def test_product_pairs_in_overlapping_large_baskets(spark, tmp_path, large_basket):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(70), size) for size in (45, 30, 30, 16, 12, 6, 5, *[3] * 30, 1)
    ]
    items = [
        (f"o{n}", pos, f"p{product}")
        for n, basket in enumerate(baskets)
        for pos, product in enumerate(basket)
    ]
    data_dir = write_tables(tmp_path, order_items=items)
    pairs = find_product_pairs(Marketplace.at(spark, data_dir).items, large_basket)
    assert_same_rows(pairs, run_reference_sql(data_dir, "products_bought_together"))


def test_basket_with_all_products_avoids_pair_explosion(spark):
    """The test would not finish if the job generated all 5 billion product pairs."""
    items = spark.range(100_002).selectExpr(
        "string(id DIV 100000) AS order_id", "string(id % 100000) AS product_id"
    )
    assert_same_rows(find_product_pairs(items), [("0", "1", 2, 2, 2, 1.0)])


@pytest.mark.parametrize("crowded", [2, 8])
def test_seller_competition_with_overlapping_hot_products(spark, tmp_path, crowded):
    rng = random.Random(2)
    products = [
        rng.sample(range(120), size) for size in (30, 20, 9, 9, 5, *[2] * 40, *[1] * 30)
    ]
    items = [
        (f"o{n}", seller, f"p{n}", f"s{seller}")
        for n, sellers in enumerate(products)
        for seller in sellers
    ]
    data_dir = write_tables(tmp_path, order_items=[*items, ("o", 1, None, "alone")])
    groups = compute_seller_competition(Marketplace.at(spark, data_dir).items, crowded)
    assert_same_rows(groups, run_reference_sql(data_dir, "seller_competition_groups"))


def test_product_sold_by_all_sellers_avoids_pair_explosion(spark):
    """The test would not finish if the job generated all 5 billion seller pairs."""
    items = spark.range(100_000).selectExpr(
        "string(id) AS seller_id", "'hit' AS product_id"
    )
    assert_same_rows(
        compute_seller_competition(items).drop("seller_id").distinct(),
        [("0", 100_000, 99_999)],
    )


def test_rival_counts_are_exact_for_many_sellers_of_overlapping_hot_products(spark):
    """The sellers have over 10,000 distinct product sets, far too many to compare pairwise."""
    incidence_matrix = np.random.default_rng(3).random((50_000, 20)) < 0.15
    sellers, products = np.nonzero(incidence_matrix)
    items = spark.createDataFrame(
        pa.table({"seller_id": sellers.astype(str), "product_id": products.astype(str)})
    )
    product_masks = incidence_matrix @ (1 << np.arange(20))
    rival_counts = {
        mask: int(np.count_nonzero(product_masks & mask)) - 1
        for mask in set(product_masks)
    }
    expected = [
        (str(seller_id), rival_counts[mask])
        for seller_id, mask in enumerate(product_masks)
        if mask
    ]
    assert_same_rows(
        compute_seller_competition(items).select("seller_id", "direct_rivals"), expected
    )
