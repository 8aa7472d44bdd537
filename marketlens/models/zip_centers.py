"""Approximate the geometric median of each zip prefix's samples to within 1% of the minimum mean distance.

Iterating over raw samples would scan the largest table dozens of times. Instead, samples are
pre-aggregated into a log-polar grid centred on the prefix's mean, and the solver iterates over the
grid cells. Prefixes with few cells are solved within tasks, in batches of thousands. Prefixes with
many cells use one Spark aggregation per iteration, so no single task has to hold all their cells.

The mean distance from a sample to its cell's centroid is at most 0.36% of its distance to the prefix
mean, and the cost at that mean is at most twice the optimum. Binning therefore adds at most
0.72% error, and the solver stops once it is provably within a further 0.25%.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    hypot,
    lit,
    log,
    struct,
    when,
)

from marketlens.functions.columns import as_column
from marketlens.functions.geo import degrees_as_double
from marketlens.operators.frames import (
    prepare_lookup,
    latest_table,
    materialize,
    spread,
)
from marketlens.operators.running import find_oversized_groups
from marketlens.sources.marketplace import Marketplace
from marketlens.views.locations import COORDINATE_COLUMNS, select_location_samples

PREFIX_COLUMN = "zip_code_prefix"

# Cell width and depth relative to the distance from the mean, and the innermost ring's radius in degrees.
CELL_SIZE = 0.005
SMOOTHING_RADIUS = 2e-7

SOLVER_TOLERANCE = 0.0025
MAX_ITERATIONS = 100_000
CELLS_PER_TASK = 20_000
MEDIANS_SCHEMA = f"{PREFIX_COLUMN} string, lat double, lng double"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_geometric_medians(
    geolocation: DataFrame, max_cells: int = CELLS_PER_TASK
) -> DataFrame:
    """Return each prefix's sample count, geometric median and mean distance to it in degrees, ignoring null samples."""
    samples = (
        select_location_samples(geolocation)
        .dropna(subset=[PREFIX_COLUMN, *COORDINATE_COLUMNS])
        .select(
            PREFIX_COLUMN,
            *(
                degrees_as_double(col(axis)).alias(f"sample_{axis}")
                for axis in COORDINATE_COLUMNS
            ),
        )
    )
    mean_point = [avg(f"sample_{axis}").alias(axis) for axis in COORDINATE_COLUMNS]
    offset = [col(f"sample_{axis}") - col(axis) for axis in COORDINATE_COLUMNS]
    ring = floor(log(greatest(hypot(*offset), lit(SMOOTHING_RADIUS))) / CELL_SIZE)
    sector = floor(atan2(*offset) / CELL_SIZE)

    cells = materialize(
        samples.join(
            materialize(samples.groupBy(PREFIX_COLUMN).agg(*mean_point)), PREFIX_COLUMN
        )
        .groupBy(PREFIX_COLUMN, ring.alias("ring"), sector.alias("sector"))
        .agg(count("*").alias("samples"), *mean_point)
        .drop("ring", "sector")
    )
    if (
        large_prefixes := find_oversized_groups(cells, [PREFIX_COLUMN], max_cells)
    ) is None:
        medians = _solve_in_tasks(cells)
    else:
        small_prefix_cells, large_prefix_cells = (
            cells.join(large_prefixes, PREFIX_COLUMN, how)
            for how in ("left_anti", "left_semi")
        )
        medians = _solve_in_tasks(small_prefix_cells).union(
            _solve_by_aggregates(materialize(large_prefix_cells))
        )
    return (
        samples.join(materialize(medians), PREFIX_COLUMN)
        .groupBy(PREFIX_COLUMN, *COORDINATE_COLUMNS)
        .agg(count("*").alias("samples"), avg(hypot(*offset)).alias("mean_distance"))
        .select(PREFIX_COLUMN, "samples", *COORDINATE_COLUMNS, "mean_distance")
    )


def _solve_in_tasks(cells: DataFrame) -> DataFrame:
    cells_by_prefix = (
        spread(cells, PREFIX_COLUMN)
        .groupBy(PREFIX_COLUMN)
        .agg(collect_list(struct("samples", *COORDINATE_COLUMNS)).alias("cells"))
    )
    return cells_by_prefix.mapInArrow(
        lambda batches: map(_solve_batch, batches), MEDIANS_SCHEMA
    )


def _solve_batch(prefixes: pa.RecordBatch) -> pa.RecordBatch:
    """Run Weiszfeld's algorithm vectorised over a batch of prefixes, smoothed to allow convergence onto a cell.

    Centring the direction vectors to the cells and scaling them to at most unit length gives a
    feasible dual solution. Its lower bound on the optimal cost is used to test each prefix for convergence.
    """
    cells, prefix_index = (
        prefixes["cells"].flatten(),
        prefixes["cells"].value_parent_indices().to_numpy(),
    )

    def sum_by_prefix(values: np.ndarray) -> np.ndarray:
        real = np.bincount(prefix_index, values.real, len(prefixes))
        return (
            real + 1j * np.bincount(prefix_index, values.imag, len(prefixes))
            if np.iscomplexobj(values)
            else real
        )

    samples, lat, lng = (
        cells.field(name).to_numpy() for name in ("samples", *COORDINATE_COLUMNS)
    )
    points, weights = lat + 1j * lng, samples / sum_by_prefix(samples)[prefix_index]
    mean = sum_by_prefix(weights * points)
    smoothing = np.maximum(
        SOLVER_TOLERANCE * sum_by_prefix(weights * abs(points - mean[prefix_index])),
        SMOOTHING_RADIUS / 100,
    )
    centre = mean.copy()
    for _ in range(MAX_ITERATIONS):
        offsets = points - centre[prefix_index]
        distances = abs(offsets)
        inv_distance_weights = weights / np.maximum(distances, smoothing[prefix_index])
        neg_gradient = sum_by_prefix(inv_distance_weights * offsets)
        lower_bound = (
            sum_by_prefix(inv_distance_weights * distances**2)
            - (neg_gradient.conjugate() * (mean - centre)).real
        ) / (1 + abs(neg_gradient))
        is_active = (
            sum_by_prefix(weights * distances)
            > lower_bound * (1 + SOLVER_TOLERANCE) + SMOOTHING_RADIUS
        )
        if not is_active.any():
            return pa.record_batch(
                {
                    PREFIX_COLUMN: prefixes[PREFIX_COLUMN],
                    "lat": centre.real,
                    "lng": centre.imag,
                }
            )
        centre[is_active] += (
            neg_gradient[is_active] / sum_by_prefix(inv_distance_weights)[is_active]
        )
        points, weights, prefix_index = (
            values[is_active[prefix_index]]
            for values in (points, weights, prefix_index)
        )
    raise RuntimeError(
        f"A geometric median was not found within {MAX_ITERATIONS} steps"
    )


def _solve_by_aggregates(cells: DataFrame) -> DataFrame:
    """Apply the same update and convergence test as `_solve_batch`, using one Spark aggregation per iteration."""
    cells = cells.withColumnsRenamed(
        {axis: f"cell_{axis}" for axis in COORDINATE_COLUMNS}
    )
    offset = {axis: col(f"cell_{axis}") - col(axis) for axis in COORDINATE_COLUMNS}
    distance = hypot(*offset.values())
    inv_distance = 1 / greatest(distance, "smoothing")

    def weighted_mean(value: Column | str) -> Column:
        return F.sum(as_column(value) * col("samples")) / F.sum("samples")

    neg_gradient = {
        axis: weighted_mean(inv_distance * offset[axis]) for axis in COORDINATE_COLUMNS
    }
    centring_term = sum(
        neg_gradient[axis] * weighted_mean(offset[axis]) for axis in COORDINATE_COLUMNS
    )
    lower_bound = (weighted_mean(inv_distance * distance**2) - centring_term) / (
        1 + hypot(*neg_gradient.values())
    )
    is_active = (
        weighted_mean(distance)
        > lower_bound * (1 + SOLVER_TOLERANCE) + SMOOTHING_RADIUS
    )
    next_centre = [
        col(axis)
        + when(is_active, neg_gradient[axis] / weighted_mean(inv_distance)).otherwise(0)
        for axis in COORDINATE_COLUMNS
    ]

    means = cells.groupBy(PREFIX_COLUMN).agg(
        *(weighted_mean(f"cell_{axis}").alias(axis) for axis in COORDINATE_COLUMNS)
    )
    smoothing = greatest(
        SOLVER_TOLERANCE * weighted_mean(distance), lit(SMOOTHING_RADIUS / 100)
    ).alias("smoothing")
    with latest_table(cells.sparkSession) as checkpoint:
        initial_centres = (
            cells.join(prepare_lookup(means), PREFIX_COLUMN)
            .groupBy(PREFIX_COLUMN, *COORDINATE_COLUMNS)
            .agg(smoothing)
        )
        centres = checkpoint(initial_centres.withColumn("moving", lit(True)))
        for _ in range(MAX_ITERATIONS):
            active_groups = cells.join(centres.where("moving"), PREFIX_COLUMN).groupBy(
                PREFIX_COLUMN, *COORDINATE_COLUMNS, "smoothing"
            )
            updated_centres = active_groups.agg(
                struct(PREFIX_COLUMN, *next_centre, "smoothing", is_active).alias(
                    "next"
                )
            ).select("next.*")
            centres = checkpoint(centres.where("NOT moving").union(updated_centres))
            if centres.where("moving").isEmpty():
                return materialize(centres.select(PREFIX_COLUMN, *COORDINATE_COLUMNS))
    raise RuntimeError(
        f"A geometric median was not found within {MAX_ITERATIONS} steps"
    )


def robust_zip_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zip prefix's centre as the geometric median of its samples, which is robust to outliers."""
    return find_geometric_medians(Marketplace.at(spark, data_dir).geolocation)
