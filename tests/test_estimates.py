"""Tests that approximate results are within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from marketlens.estimates.sampling import draw_sample, sample_order_facts
from marketlens.estimates.sketches import (
    HEAVY_HITTER_COLUMNS,
    approx_distinct_buyers,
    approx_heavy_keys,
    approx_lane_percentiles,
    find_heavy_hitters,
)
from marketlens.sources.marketplace import Marketplace
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    buyers = {}
    for order in collect_dicts(run_reference_sql(data_dir, "facts_by_period")):
        if order["customer_unique_id"] is not None:
            for scope in (("total", None), ("state", order["customer_state"])):
                buyers.setdefault((order["period"], *scope), []).append(
                    order["customer_unique_id"]
                )

    estimates = collect_sorted_tuples(approx_distinct_buyers(spark, data_dir))

    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(ids)) for key, ids in buyers.items()],
    )
    for *key, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(buyers[tuple(key)])), rel=0.05, abs=2)


def test_lane_percentiles_are_within_half_a_percent_in_rank(spark, data_dir):
    lanes = run_sql(
        data_dir,
        """
        SELECT seller_state, customer_state,
            list(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
        FROM (SELECT DISTINCT order_id, seller_id FROM order_items)
        JOIN sellers USING (seller_id) JOIN marketplace_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE order_delivered_customer_date >= order_purchase_timestamp
        GROUP BY ALL
        """,
    )
    durations = {
        (origin, destination): np.array(days)
        for origin, destination, days in collect_sorted_tuples(lanes)
    }

    estimates = collect_sorted_tuples(approx_lane_percentiles(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in estimates],
        [(*lane, len(days)) for lane, days in durations.items()],
    )
    for origin, destination, _, *percentiles in estimates:
        days = durations[origin, destination]
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (days <= value + 1e-9).mean() >= quantile - 0.005
            assert (days < value - 1e-9).mean() <= quantile + 0.005


def assert_heavy_hitters(heavy_hitters: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[1] for row in heavy_hitters
    }
    for _, key, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    heavy_hitters = collect_sorted_tuples(approx_heavy_keys(spark, data_dir))
    for table, column in HEAVY_HITTER_COLUMNS:
        values = run_sql(
            data_dir, f"SELECT {column} FROM {table.name} WHERE {column} IS NOT NULL"
        )[0].to_pylist()
        assert_heavy_hitters(
            [row for row in heavy_hitters if row[0] == f"{table.name}.{column}"],
            Counter(values),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 2100 THEN 'early' WHEN id % 1100 = 1 THEN 'light' END"
    values = spark.range(1_000_000).selectExpr(f"coalesce({key_expr}, string(id))")
    assert_heavy_hitters(
        collect_sorted_tuples(find_heavy_hitters({"made": values})),
        Counter(values.toArrow()[0].to_pylist()),
    )


def test_sample_meets_stratum_quotas_and_weights_recover_totals(spark, data_dir):
    facts = {
        order["order_id"]: order
        for order in collect_dicts(run_reference_sql(data_dir, "order_facts"))
    }
    sample = collect_dicts(sample_order_facts(spark, data_dir))

    def count_by_stratum(orders) -> Counter:
        return Counter(
            (order["order_month"], order["customer_state"]) for order in orders
        )

    assert count_by_stratum(sample) == {
        stratum: min(n, 50) for stratum, n in count_by_stratum(facts.values()).items()
    }
    assert sum(order["weight"] for order in sample) == pytest.approx(len(facts))
    revenue = sum(
        order["weight"] * float(order["total_order_value"]) for order in sample
    )
    assert revenue == pytest.approx(
        float(sum(order["total_order_value"] for order in facts.values())), rel=0.1
    )
    assert all(
        order.items() <= {**facts[order["order_id"]], "weight": order["weight"]}.items()
        for order in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    market = Marketplace.at(spark, sample_dir)
    reordered = market.orders.repartition(5).sortWithinPartitions(desc("order_id"))
    shuffled_market = market.replacing({"marketplace_orders": reordered})
    sample = collect_sorted_tuples(draw_sample(market, per_stratum=2))
    assert sample == collect_sorted_tuples(draw_sample(shuffled_market, per_stratum=2))
    assert sample != collect_sorted_tuples(draw_sample(market, per_stratum=2, seed=2))
