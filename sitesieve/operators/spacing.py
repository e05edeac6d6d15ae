"""Find the nearest neighbour of every point in a layer.

Spark sorts the distinct positions along a Z-order curve, which yields equally sized batches regardless of point
density. A position's nearest neighbour within its batch is final if the search circle through that neighbour lies
within the batch's Z-order range. For the few other positions, the circle bounds a box join against the whole layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import geodesy
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.grids import z_order
from sitesieve.operators.boxes import BoxIndex, with_radius_boxes
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_first_rows
from sitesieve.runtime import checkpoint, get_shuffle_partitions

# Up to this length, a chord and its geodesic differ by about a micrometre at most.
_MAX_EXACT_CHORD_M = 1000.0

# In a typical batch sorted along one axis, the nearest neighbour is rarely more than this many rows away.
_MAX_SHIFTS = 128

_ESTIMATE_SCHEMA = "id long, lon double, lat double, is_single boolean, guess long, chord double, first long, last long"


def _find_nearest_along_axis(
    xyz: np.ndarray, axis_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's nearest-neighbour index and chord length. Input must be sorted by ``axis_values``."""
    indices = np.arange(len(axis_values))
    offsets = np.zeros_like(indices)
    chord_sq = np.full(len(axis_values), np.inf)
    for shift in range(1, min(_MAX_SHIFTS, len(axis_values))):
        dist_sq = ((xyz[:, shift:] - xyz[:, :-shift]) ** 2).sum(axis=0)
        for query_slice, direction in (
            (slice(None, -shift), 1),
            (slice(shift, None), -1),
        ):
            offsets[query_slice][dist_sq < chord_sq[query_slice]] = direction * shift
            np.minimum(chord_sq[query_slice], dist_sq, out=chord_sq[query_slice])
    search_radius = np.sqrt(chord_sq) + 1e-6
    start, stop = np.searchsorted(
        axis_values, [axis_values - search_radius, axis_values + search_radius]
    )
    for i in np.flatnonzero(
        (indices - start >= _MAX_SHIFTS) | (stop - indices > _MAX_SHIFTS)
    ):
        dist_sq = ((xyz[:, start[i] : stop[i]] - xyz[:, i, None]) ** 2).sum(axis=0)
        dist_sq[i - start[i]] = np.inf
        offsets[i], chord_sq[i] = start[i] + dist_sq.argmin() - i, dist_sq.min()
    return indices + offsets, np.sqrt(chord_sq)


def _estimate_nearest_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        curve_bounds = {
            name: pa.repeat(batch["curve"][i], len(batch))
            for name, i in (("first", 0), ("last", -1))
        }
        longest_axis = max("xyz", key=lambda axis: np.ptp(batch[axis].to_numpy()))
        sorted_batch = batch.sort_by(longest_axis)
        xyz = np.array([sorted_batch[axis].to_numpy() for axis in "xyz"])
        nearest, chord = _find_nearest_along_axis(
            xyz, sorted_batch[longest_axis].to_numpy()
        )
        passthrough = {
            name: sorted_batch[name] for name in ("id", "lon", "lat", "is_single")
        }
        yield pa.record_batch(
            {
                **passthrough,
                "guess": sorted_batch["id"].take(nearest),
                "chord": chord,
                **curve_bounds,
            }
        )


def _estimate_nearest_neighbours(positions: DataFrame) -> DataFrame:
    """Add an estimated nearest neighbour (``guess``), a distance upper bound (``radius_m``) and ``is_final``."""
    lon, lat = F.col("lon"), F.col("lat")
    with_z_order = positions.withColumn("geom", point(lon, lat)).select(
        "id",
        "lon",
        "lat",
        "is_single",
        *geodesy.earth_centred("geom"),
        z_order(lon, lat).alias("curve"),
    )
    num_partitions = get_shuffle_partitions(positions.sparkSession)
    ordered = with_z_order.repartitionByRange(
        num_partitions, "curve", "id"
    ).sortWithinPartitions("curve")
    # A geodesic's length is bounded by the arc over its chord at the ellipsoid's maximum curvature.
    diameter = 2 * geodesy.POLAR_RADIUS**2 / geodesy.EQUATORIAL_RADIUS
    sine = F.col("chord") / diameter
    radius = F.when(sine < 0.9, diameter * F.asin(sine) + 1e-6).otherwise(
        math.pi * geodesy.EQUATORIAL_RADIUS
    )
    max_lon_offset, max_lat_offset = geodesy.max_degree_offsets(lat, F.col("radius_m"))
    east, north = F.col("east"), F.col("north")
    is_small = (F.col("radius_m") <= _MAX_EXACT_CHORD_M) & (F.abs(lon) + east < 180)
    # Z-order is monotonic in both coordinates, so a box's south-west and north-east corners bound its Z-order range.
    south_west = z_order(lon - east, lat - north)
    north_east = z_order(lon + east, lat + north)
    is_within_batch = (F.col("first") < south_west) & (north_east < F.col("last"))
    estimates = (
        ordered.mapInArrow(_estimate_nearest_in_batches, _ESTIMATE_SCHEMA)
        .withColumn("radius_m", radius)
        .withColumns({"east": max_lon_offset, "north": max_lat_offset})
        .withColumns({"east": F.when(is_small, east), "north": F.when(is_small, north)})
        .withColumn("is_final", F.coalesce(is_within_batch, F.lit(False)))
    )
    return checkpoint(estimates.drop("first", "last", "east", "north")).withColumn(
        "geom", point(lon, lat)
    )


def _search_within_radius(
    query_points: DataFrame, all_positions: DataFrame
) -> DataFrame:
    """Find the nearest neighbour of each query point by searching within its ``radius_m``."""
    search_boxes = with_radius_boxes(
        query_points.selectExpr("id AS seeker", "geom", "radius_m"), F.col("radius_m")
    )
    matches = (
        BoxIndex(search_boxes, cells_across=1)
        .holding(all_positions.select("id", "geom"), "id")
        .where("found.seeker != id")
    )
    pairs = matches.selectExpr("found.seeker", "found.geom AS start", "id", "geom")
    distances = geodesy.with_geodesic_distance(pairs, "start", "geom").select(
        "seeker", "id", "distance_m"
    )
    # Add a null fallback row so that a layer's only position, which has no match, stays in the result.
    candidates = distances.union(query_points.selectExpr("id", "NULL", "NULL"))
    return get_first_rows(
        candidates, ["seeker"], [F.asc_nulls_last("distance_m"), "id"]
    )


def find_nearest_neighbours(points: DataFrame, key: str) -> DataFrame:
    """Return each located point's nearest neighbour (``neighbour_id``) and the geodesic ``distance_m`` to it."""
    located_points = mapped(points).selectExpr(
        f"{key} AS point", "geom.x AS lon", "geom.y AS lat"
    )
    by_position = located_points.groupBy("lon", "lat")
    positions = checkpoint(
        by_position.agg(F.min("point").alias("id"), F.max("point").alias("highest"))
    )
    coincident_points = LookupTable(
        positions.where("id < highest"), ["lon", "lat"]
    ).join(located_points, ["point"])
    estimates = _estimate_nearest_neighbours(
        positions.withColumn("is_single", F.expr("id = highest"))
    )
    arc_length = F.col("chord") + F.col("chord") ** 3 / (
        24 * geodesy.EQUATORIAL_RADIUS * geodesy.POLAR_RADIUS
    )
    return (
        estimates.where("is_single AND is_final")
        .select("id", "guess", arc_length)
        .union(
            _search_within_radius(
                estimates.where("is_single AND NOT is_final"), estimates
            )
        )
        .union(
            coincident_points.selectExpr("point", "if(point = id, highest, id)", "0D")
        )
        .toDF(key, "neighbour_id", "distance_m")
    )
