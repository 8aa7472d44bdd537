"""Tests that compare deterministic model fits with NumPy reference implementations."""

import numpy as np
import pytest

from marketlens.definitions import render_sql_definition
from marketlens.models.hubs import delivery_hub_clusters
from marketlens.models.score_regression import (
    PREDICTORS,
    fit_least_squares,
    review_score_drivers,
)
from marketlens.models.seller_effects import seller_delay_effects
from marketlens.models.zip_centers import find_geometric_medians, robust_zip_centers
from marketlens.sources.marketplace import Marketplace
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_score_regression_matches_numpy_ols(spark, data_dir):
    facts = (
        run_reference_sql(data_dir, "order_facts")
        .select(["review_score", *PREDICTORS])
        .drop_null()
        .to_pandas()
        .astype(float)
    )
    design = np.column_stack([np.ones(len(facts)), facts[list(PREDICTORS)]])
    coefs, (squared_error,), *_ = np.linalg.lstsq(design, facts["review_score"])
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * squared_error / (len(facts) - 6)
    )
    expected = [
        (*term, len(facts))
        for term in zip(("intercept", *PREDICTORS), coefs.tolist(), std_errors.tolist())
    ]
    assert_same_rows(review_score_drivers(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("rows", "second"), [(0, "id * id"), (3, "id * id"), (50, "3 * id + 1"), (50, "7")]
)
def test_too_few_rows_or_collinear_predictors_give_null_coefficients(
    spark, rows, second
):
    points = spark.range(rows).selectExpr("id % 3 AS y", "id AS a", f"{second} AS b")
    fit = fit_least_squares(points, "y", ["a", "b"])
    assert_same_rows(
        fit, [(term, None, None, rows) for term in ("intercept", "a", "b")]
    )


def test_seller_effects_match_numpy_ridge(spark, data_dir):
    shipments = run_sql(
        data_dir,
        f"""
        SELECT seller_id, customer_zip_code_prefix AS zip,
            epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
        FROM ({render_sql_definition("shipments")}) JOIN customers USING (customer_id)
        WHERE zip IS NOT NULL AND days >= 0
        """,
    ).to_pandas()
    (seller_codes, sellers), (zip_codes, zips) = (
        shipments["seller_id"].factorize(),
        shipments["zip"].factorize(),
    )
    design = np.hstack(
        [np.eye(len(sellers))[seller_codes], np.eye(len(zips))[zip_codes]]
    )
    days = shipments["days"].to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (days - days.mean()),
    )
    expected = [
        (
            seller,
            len(seller_days := days[seller_codes == code]),
            float(seller_days.mean()),
            float(days.mean() + effects[code]),
        )
        for code, seller in enumerate(sellers)
    ]
    assert_same_rows(seller_delay_effects(spark, data_dir), expected, tolerance=1e-8)


def test_hub_clusters_match_numpy_kmeans(spark, data_dir):
    points = (
        run_sql(
            data_dir,
            f"""
        SELECT lat::DOUBLE, lng::DOUBLE
        FROM marketplace_orders JOIN customers USING (customer_id)
        JOIN ({render_sql_definition("zip_centroids")}) ON zip_code_prefix = customer_zip_code_prefix
        WHERE lat + lng IS NOT NULL
        """,
        )
        .to_pandas()
        .to_numpy()
    )
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    hubs = unique_points[np.argsort(-counts, kind="stable")[:8]]
    for _ in range(20):
        labels = ((points[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        hubs = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else hub
                for i, hub in enumerate(hubs)
            ]
        )
    expected = [
        (i + 1, *hub.tolist(), int((labels == i).sum())) for i, hub in enumerate(hubs)
    ]
    assert_same_rows(delivery_hub_clusters(spark, data_dir), expected)


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance to `points` by coarse-to-fine grid search, which is safe as the cost is convex."""
    best = points[np.argmin([abs(points - point).mean() for point in points[:200]])]
    steps = np.linspace(-1, 1, 9)
    grid = (steps[:, None] + 1j * steps).ravel()
    for radius in 2000 * 0.8 ** np.arange(110):
        candidates = best + radius * grid
        best = candidates[abs(candidates[:, None] - points).mean(axis=1).argmin()]
    return abs(points - best).mean()


def assert_geometric_medians(spark, data_dir: str, **kwargs: int) -> None:
    samples = {}
    for prefix, lat, lng, *_ in collect_sorted_tuples(
        run_sql(data_dir, "FROM geolocation")
    ):
        if None not in (prefix, lat, lng):
            samples.setdefault(prefix, []).append(complex(lat, lng))
    medians = collect_sorted_tuples(
        find_geometric_medians(Marketplace.at(spark, data_dir).geolocation, **kwargs)
    )

    assert_same_rows(
        [median[:2] for median in medians],
        [(prefix, len(points)) for prefix, points in samples.items()],
    )
    for prefix, _, lat, lng, mean_distance in medians:
        points = np.array(samples[prefix])
        assert mean_distance == pytest.approx(abs(points - complex(lat, lng)).mean())
        assert mean_distance <= find_min_mean_distance(points) * 1.01 + 1e-6


def test_geometric_medians_minimize_mean_distance(spark, data_dir):
    assert_geometric_medians(spark, data_dir)


def test_geometric_medians_handle_skewed_prefixes(spark, sample_dir):
    assert_geometric_medians(spark, sample_dir, max_cells=500)


def test_geometric_medians_handle_degenerate_point_sets(spark, tmp_path):
    point_sets = {
        "one": [(1, 1)],
        "equal": [(-23.123456789, 46.1)] * 7,
        "two": [(0, 0), (3, 4)],
        "narrow majority": [(0, 0)] * 51 + [(80, 80)] * 49,
        "mean on a sample": [
            (-1, 0),
            (0, 0),
            (1, 0),
            (0, 9),
            (0, -3),
            (0, -3),
            (0, -3),
        ],
        "tiny": [(5, 5), (5.0000001, 5), (5, 5.0000003)],
    }
    samples = [
        (prefix, str(lat), str(lng))
        for prefix, points in point_sets.items()
        for lat, lng in points
    ]
    assert_geometric_medians(spark, write_tables(tmp_path, geolocation=samples))


@pytest.mark.parametrize(
    "job", [delivery_hub_clusters, robust_zip_centers, seller_delay_effects]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
