"""Check the skew-safe operators against brute-force results, using low thresholds to exercise the hot-key paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from marketlens.operators.components import find_connected_components
from marketlens.operators.nearby import find_sites_within_radius
from marketlens.operators.pairs import generate_member_pairs
from marketlens.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from marketlens.operators.running import (
    RANGE_COLUMN,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("max_rows", [20, 10_000])
def test_running_aggregates(spark, max_rows):
    rng = random.Random(1)
    values = [None, *range(-9, 9)]
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.choice(values))
        for n in range(600)
    ]
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key string, n int, value int"),
        ["key"],
        ["n"],
        max_rows,
    )
    result = groups.before(
        total=running_sum("value"), highest=running_max("value")
    ).after(lowest=running_min("value"))

    def expected_row(key, n, value):
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        following = [v for k, m, v in rows if k == key and m > n and v is not None]
        return (
            key,
            n,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_same_rows(result.rows, [expected_row(*row) for row in rows])


def test_hot_key_is_split_across_ranges(spark):
    df = spark.range(4000).withColumn("key", least(col("id"), lit(100)))
    sizes = (
        OrderedGroups.of(df, ["key"], ["id"], max_rows=500)
        .ranged.groupBy(RANGE_COLUMN, "key")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("max_rows", [5, 10_000])
def test_exact_quantiles(spark, max_rows):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(501)],
        "needle": [1 + rng.random() * 1e-9 for _ in range(300)] + [-1e9, 1e9],
        "ties": [rng.choice([-0.0, 0.0, 2.0]) for _ in range(200)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranks = {
        "p1": percentile_rank(1),
        "p50": percentile_rank(50),
        "mid": upper_middle_rank,
        "p99": percentile_rank(99),
    }
    result = values_at_ranks(
        spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        "x",
        ranks,
        max_rows,
    )

    def expected_row(key, values):
        values, count = sorted(values), len(values)
        p1, p50, p99 = (
            values[math.ceil(count * percent / 100) - 1] for percent in (1, 50, 99)
        )
        return key, count, p1, p50, values[count // 2], p99

    assert_same_rows(
        result.drop("value_mean"),
        [expected_row(*group) for group in groups.items()],
        tolerance=0,
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_generates_all_member_pairs_per_group(spark, block_size):
    rng = random.Random(3)
    groups = {
        group: rng.sample(range(60), size)
        for group, size in enumerate([1, 2, 3, 4, 17, 50])
    }
    df = spark.createDataFrame(
        [(g, m) for g, members in groups.items() for m in members], "g int, m int"
    )
    expected = [
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    ]
    assert_same_rows(generate_member_pairs(df, "g", "m", block_size), expected)


def test_connected_components_handle_long_chains_hubs_and_loops(spark):
    rng = random.Random(4)
    chain = [f"n{n}" for n in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("😀", f"￮{n}") for n in range(100)),
        ("x", "x"),
        ("b", ""),
        ("", "b"),
    ]
    expected = [(node, "n0") for node in chain if node != "n0"]
    expected += [("😀", "￮0"), *((f"￮{n}", "￮0") for n in range(1, 100)), ("b", "")]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a string, b string")),
        expected,
    )


@pytest.mark.parametrize(
    ("radius_km", "broadcast_sites"), [(3.0, 1000), (100.0, 1000), (100.0, 0)]
)
def test_radius_search_handles_dense_areas_poles_and_antimeridian(
    spark, radius_km, broadcast_sites
):
    rng = random.Random(5)

    def sample_coords():
        lat, lng, spread = rng.choice(
            [(-23, -46, 0.03), (-23, -46, 1.5), (89.2, 0, 0.8), (5, 180, 1)]
        )
        lng_spread = 180 if lat > 80 else spread
        return (
            lat + rng.uniform(-spread, spread),
            (lng + rng.uniform(-lng_spread, lng_spread) + 180) % 360 - 180,
        )

    def to_unit_vector(point):
        lat, lng = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    def distance_km(a, b):
        return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)

    sites = [(site, rng.randint(1, 5), *sample_coords()) for site in range(400)]
    points = [(point, *sample_coords()) for point in range(200)] + [
        (-1, *sites[0][2:]),
        (-2, 0.0, 0.0),
    ]
    weights, neighbors = Counter(), defaultdict(list)
    for point, *point_coords in points:
        for site, weight, *site_coords in sites:
            if distance_km(point_coords, site_coords) <= radius_km:
                weights[point] += weight
                neighbors[point].append((distance_km(point_coords, site_coords), site))

    result = find_sites_within_radius(
        spark.createDataFrame(points, "point int, lat double, lng double"),
        spark.createDataFrame(sites, "site int, weight long, lat double, lng double"),
        radius_km,
        broadcast_sites,
    )
    assert_same_rows(
        result,
        [
            (point, weights[point], *min(matches)[::-1])
            for point, matches in neighbors.items()
        ],
    )
