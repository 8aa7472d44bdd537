"""Radius search: find the total weight of the sites around each point, and the nearest site.

Sites are indexed in a hierarchical grid of cubes in Earth-centred coordinates. Each point starts with
the 27 coarsest cubes around it, and a cube is refined only if its sites straddle the radius or may include
the nearest one. Cubes fully inside the radius contribute a pre-aggregated weight, which avoids a
Cartesian product of points and sites in dense cities.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from marketlens.functions.geo import EARTH_RADIUS_KM, earth_centred_km, great_circle_km
from marketlens.functions.numbers import or_zero, total
from marketlens.operators.frames import materialize, spread

# Grid resolutions in cube edges per radius, from coarsest to finest.
CUBES_PER_RADIUS = (1, 8, 64)

# Cubes within this tolerance of a boundary are refined, so rounding errors can't affect which sites match.
MARGIN_KM = 1e-6

# Maximum number of sites to broadcast, at about 100 bytes each. Larger tables use a sort-merge join on the cube.
BROADCAST_SITES = 200_000


def find_sites_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    max_broadcast_sites: int = BROADCAST_SITES,
) -> DataFrame:
    """Return the total `weight`, `nearest_site` and `nearest_km` for each `point` with a site within `radius_km`.

    `points` has the columns point, lat and lng; `sites` has site, weight, lat and lng. Distance
    ties are broken by the lowest `site`.
    """
    xyz_columns = earth_centred_km(col("lat"), col("lng"))
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    sites = materialize(sites.withColumns(xyz_columns))
    # Without a hint, Spark may broadcast the points because it estimates their size before the explode.
    join_strategy = "broadcast" if sites.count() <= max_broadcast_sites else "merge"

    def build_cube_key(resolution: int, offset: str = "0") -> Column:
        indices = (
            f"floor({axis} / {radius_km} * {resolution}) + {offset.format(axis=axis)} AS {axis}"
            for axis in "xyz"
        )
        return expr(f"struct({', '.join(indices)})")

    candidates = spread(points, "point").withColumns(xyz_columns)
    for axis in "xyz":
        candidates = candidates.withColumn(f"step_{axis}", explode(lit([-1, 0, 1])))
    initial_state = {
        "cube": build_cube_key(1, offset="step_{axis}"),
        "counted": lit(False),
        "settled": lit(0),
    }
    candidates = candidates.withColumns(initial_state).drop(
        "step_x", "step_y", "step_z"
    )

    for coarse, fine in pairwise(CUBES_PER_RADIUS):
        bounding_boxes = sites.groupBy(
            build_cube_key(coarse).alias("cube"),
            build_cube_key(fine).alias("inner_cube"),
        ).agg(
            F.sum("weight").alias("weight"),
            *(F.min(axis).alias(f"min_{axis}") for axis in "xyz"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xyz"),
        )
        candidates = _refine_candidate_cubes(
            candidates, bounding_boxes.hint(join_strategy), chord_km
        )

    finest_cube = build_cube_key(CUBES_PER_RADIUS[-1]).alias("cube")
    indexed_sites = sites.select(
        finest_cube, "site", "weight", struct("lat", "lng").alias("at")
    )
    return (
        candidates.join(indexed_sites.hint(join_strategy), "cube")
        .withColumn(
            "km", great_circle_km(col("lat"), col("lng"), col("at.lat"), col("at.lng"))
        )
        .where(col("km") <= radius_km)
        .groupBy("point")
        .agg(
            (F.max("settled") + total(when(~col("counted"), col("weight")))).alias(
                "weight"
            ),
            F.min(
                struct(col("km").alias("nearest_km"), col("site").alias("nearest_site"))
            ).alias("nearest"),
        )
        .select("point", "weight", "nearest.nearest_site", "nearest.nearest_km")
    )


def _refine_candidate_cubes(
    candidates: DataFrame, bounding_boxes: DataFrame, chord_km: float
) -> DataFrame:
    """Replace each point's candidate cubes with their child cubes, pruning those that need no further search.

    `settled` accumulates the weight of the point's cubes that are fully inside the radius. These cubes are
    flagged as `counted` and retained only while they may contain the nearest site.
    """
    below_min = [col(f"min_{axis}") - col(axis) for axis in "xyz"]
    above_max = [col(axis) - col(f"max_{axis}") for axis in "xyz"]
    min_distance = sqrt(
        sum(
            greatest(low, high, lit(0.0)) ** 2
            for low, high in zip(below_min, above_max)
        )
    )
    max_distance = sqrt(
        sum(least(low, high) ** 2 for low, high in zip(below_min, above_max))
    )

    point_window = Window.partitionBy("point")
    is_fully_inside = col("farthest") < chord_km - MARGIN_KM
    added_weight = F.sum(when(is_fully_inside & ~col("counted"), col("weight"))).over(
        point_window
    )
    return (
        candidates.join(bounding_boxes, "cube")
        .withColumns({"closest": min_distance, "farthest": max_distance})
        .where(col("closest") <= chord_km + MARGIN_KM)
        .withColumns(
            {
                "cube": col("inner_cube"),
                "settled": col("settled") + or_zero(added_weight),
                "counted": col("counted") | is_fully_inside,
                "may_be_nearest": col("closest")
                <= F.min("farthest").over(point_window) + MARGIN_KM,
            }
        )
        .where(col("may_be_nearest") | ~col("counted"))
        .select(candidates.columns)
    )
