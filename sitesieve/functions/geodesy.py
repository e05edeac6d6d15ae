"""Distances on the WGS84 ellipsoid.

Short geodesics are computed in closed form from the chord length and the ellipsoid's curvature along it, so radius
joins stay within Spark codegen. Longer geodesics do too, using four iterations of Vincenty's method (1975).
That method fails to converge for nearly antipodal points, so those pairs fall back to NumPy.

The larger expression builders take column names and are cached, because each build makes many JVM calls.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitesieve.functions.values import coalesce_for_join
from sitesieve.runtime import checkpoint_with_metrics

# The two defining constants of WGS84.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
MEAN_RADIUS = (EQUATORIAL_RADIUS + POLAR_RADIUS) / 2
ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQ = ECCENTRICITY_SQ / (1 - ECCENTRICITY_SQ)

# Bounds on the length of one degree of any arc: a meridian degree at the equator and at the poles.
MIN_METRES_PER_DEGREE = 110_574.0
MAX_METRES_PER_DEGREE = 111_694.0

# Up to this distance, the closed-form approximation is within 0.1 mm of the geodesic.
SHORT_RANGE_M = 200_000.0
# Up to this central angle, ``_ITERATION_STEPS`` iterations are within 0.001 mm of the converged value.
_MAX_ITERATIVE_ARC_DEGREES = 160
_ITERATION_STEPS = 4
_PYTHON_PAIRS_PER_TASK = 50_000

# The next five formulas accept Spark columns or NumPy arrays; ``backend`` is the matching module (``F`` or ``np``).
Values = TypeVar("Values", Column, np.ndarray)


def _parallel_radius_and_height(
    lat: Values, backend: ModuleType
) -> tuple[Values, Values]:
    """Return the radius of a circle of latitude and its height above the equatorial plane."""
    lat_rad = backend.radians(lat)
    normal_radius = EQUATORIAL_RADIUS / backend.sqrt(
        1 - ECCENTRICITY_SQ * backend.sin(lat_rad) ** 2
    )
    return normal_radius * backend.cos(lat_rad), normal_radius * (
        1 - ECCENTRICITY_SQ
    ) * backend.sin(lat_rad)


def _chord_squared(
    dlon: Values,
    a_r: Values,
    a_z: Values,
    b_r: Values,
    b_z: Values,
    backend: ModuleType,
) -> Values:
    return (
        (a_r - b_r) ** 2
        + (a_z - b_z) ** 2
        + a_r * b_r * 4 * backend.sin(dlon * (math.pi / 360)) ** 2
    )


def _curvature_correction(chord_sq: Values | float, a_z: Values, b_z: Values) -> Values:
    """Return a short geodesic's squared length minus its squared chord, using the local curvature along it."""
    adjusted_sq = SECOND_ECCENTRICITY_SQ * (a_z - b_z) ** 2 + (
        chord_sq + chord_sq**2 * (1 / (15 * MEAN_RADIUS**2))
    )
    radius_sq = (
        EQUATORIAL_RADIUS**2
        + SECOND_ECCENTRICITY_SQ / (4 * (1 - ECCENTRICITY_SQ)) * (a_z + b_z) ** 2
    )
    return adjusted_sq**2 / (12 * radius_sq)


def _longitude_correction(
    sigma: Values, sin_alpha: Values, cos_2sigma_m: Values, backend: ModuleType
) -> Values:
    """Return a geodesic's longitude difference on the auxiliary sphere minus that on the ellipsoid.

    In Vincenty's notation, ``sigma`` is the arc length on the auxiliary sphere, ``sin_alpha`` is the sine of the
    azimuth at the equator, and ``cos_2sigma_m`` is the cosine of twice the arc from the equator to the midpoint.
    """
    cos_sq_alpha = 1 - sin_alpha**2
    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    series = sigma + c * backend.sin(sigma) * (
        cos_2sigma_m + c * backend.cos(sigma) * (2 * cos_2sigma_m**2 - 1)
    )
    return (1 - c) * FLATTENING * sin_alpha * series


def _arc_length(
    sigma: Values,
    sin_alpha: Values,
    cos_2sigma_m: Values,
    residual: Values,
    backend: ModuleType,
) -> Values:
    """Return the geodesic length in metres from Vincenty's series, corrected for the longitude ``residual``."""
    root = backend.sqrt(1 + (1 - sin_alpha**2) * SECOND_ECCENTRICITY_SQ)
    k = (root - 1) / (root + 1)
    a = (1 + k**2 / 4) / (1 - k)
    b = k * (1 - 3 * k**2 / 8)
    third_term = (
        b
        / 6
        * cos_2sigma_m
        * (4 * backend.sin(sigma) ** 2 - 3)
        * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b
        * backend.sin(sigma)
        * (
            cos_2sigma_m
            + b / 4 * (backend.cos(sigma) * (2 * cos_2sigma_m**2 - 1) - third_term)
        )
    )
    # Convert the longitude residual to distance using Clairaut's relation, which also handles equatorial lines.
    return (
        POLAR_RADIUS * a * (sigma - delta_sigma)
        + EQUATORIAL_RADIUS * sin_alpha * residual
    )


def position_column_names(prefix: str) -> list[str]:
    """Return the column names of a *position*: longitude, distance from the polar axis and height above the equator.

    Joins use this representation so that the trigonometry is computed once per row rather than once per pair.
    """
    return [f"{prefix}_lon", f"{prefix}_r", f"{prefix}_z"]


@cache
def _point_to_position(geom: str) -> tuple[Column, Column, Column]:
    radius, height = _parallel_radius_and_height(F.col(f"{geom}.y"), F)
    return (
        coalesce_for_join(F.col(f"{geom}.x")),
        coalesce_for_join(radius),
        coalesce_for_join(height),
    )


def position_columns(geom: str, prefix: str) -> dict[str, Column]:
    """Build the position columns for a lon/lat point column. Their values are meaningless for a null point."""
    return dict(zip(position_column_names(prefix), _point_to_position(geom)))


@cache
def earth_centred(geom: str) -> tuple[Column, Column, Column]:
    """Return the Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres for a column of valid lon/lat points."""
    lon, r, z = _point_to_position(geom)
    return (
        (r * F.cos(F.radians(lon))).alias("x"),
        (r * F.sin(F.radians(lon))).alias("y"),
        z.alias("z"),
    )


def longitude_difference(a: Column, b: Column) -> Column:
    """Return the smallest angle between two longitudes, in degrees."""
    dlon = F.abs(a - b)
    return F.least(dlon, 360 - dlon)


@cache
def chord_squared(a: str, b: str) -> Column:
    """Return the squared chord length between two positions. Equal offsets east and west give identical results."""
    a_lon, a_r, a_z, b_lon, b_r, b_z = map(
        F.col, position_column_names(a) + position_column_names(b)
    )
    dlon = a_lon - b_lon
    return _chord_squared(dlon - 360 * F.rint(dlon * (1 / 360)), a_r, a_z, b_r, b_z, F)


@cache
def short_geodesic(a: str, b: str) -> Column:
    """Return the closed-form geodesic distance in metres between two positions at most ``SHORT_RANGE_M`` apart."""
    chord_sq = chord_squared(a, b)
    return F.sqrt(
        chord_sq + _curvature_correction(chord_sq, F.col(f"{a}_z"), F.col(f"{b}_z"))
    )


def geodesic_to_chord(length_m: float) -> float:
    """Convert a short geodesic length to a chord length using the mean Earth radius. Accurate to 0.4 mm at 30 km."""
    return 2 * MEAN_RADIUS * math.sin(length_m / (2 * MEAN_RADIUS))


@cache
def is_within(a: str, b: str, radius_m: float) -> Column:
    """Check whether two positions are within ``radius_m``, which must not exceed ``SHORT_RANGE_M``."""
    if radius_m > SHORT_RANGE_M:
        raise ValueError(
            f"the radius must be at most {SHORT_RANGE_M:g} m, not {radius_m:g} m"
        )
    # The correction only matters at the threshold, where the chord is a constant. This keeps the join codegen small.
    correction = _curvature_correction(
        geodesic_to_chord(radius_m) ** 2, F.col(f"{a}_z"), F.col(f"{b}_z")
    )
    return chord_squared(a, b) + correction <= radius_m**2


def metres_per_degree(lat: Column) -> tuple[Column, Column]:
    """Return the length in metres of one degree of longitude and of latitude at the given latitude."""
    w_sq = 1 - ECCENTRICITY_SQ * F.sin(F.radians(lat)) ** 2
    meridional_radius = (
        EQUATORIAL_RADIUS * (1 - ECCENTRICITY_SQ) / (w_sq * F.sqrt(w_sq))
    )
    return F.radians(_parallel_radius_and_height(lat, F)[0]), F.radians(
        meridional_radius
    )


def max_degree_offsets(
    lat: Column, distance_m: Column | float
) -> tuple[Column, Column]:
    """Return upper bounds on the longitude and latitude offsets within ``distance_m`` of a point at ``lat``."""
    lat_offset = F.lit(distance_m) / MIN_METRES_PER_DEGREE + 1e-12
    min_cos_lat = F.cos(F.radians(F.least(F.abs(lat) + lat_offset, F.lit(90.0))))
    return F.least(lat_offset / min_cos_lat, F.lit(360.0)), lat_offset


def _long_range_lengths(
    dlon: np.ndarray, lat1: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute geodesic distances in metres using the series of Vincenty (1975).

    Vincenty's iteration fails for nearly antipodal points, so the initial azimuth is found by bisection instead,
    in the canonical configuration where Karney (2013) shows that longitude increases monotonically with azimuth.
    """
    max_abs_lat = np.maximum(np.abs(lat1), np.abs(lat2))
    min_abs_lat = np.minimum(np.abs(lat1), np.abs(lat2))
    beta1 = -np.arctan((1 - FLATTENING) * np.tan(np.radians(max_abs_lat)))
    beta2 = np.arctan(
        (1 - FLATTENING)
        * np.tan(np.radians(np.where(lat1 * lat2 > 0, -min_abs_lat, min_abs_lat)))
    )
    sin_beta1 = np.sin(beta1)
    cos_beta1 = np.cos(beta1)
    sin_beta2 = np.sin(beta2)
    cos_sq_diff = np.abs(np.sin(beta1 + beta2) * np.sin(beta1 - beta2))

    azimuth = np.full(dlon.shape, np.pi / 2)
    for step in range(2, 34):
        sin_alpha = np.sin(azimuth) * cos_beta1
        north1 = np.cos(azimuth) * cos_beta1
        north2 = np.sqrt(north1**2 + cos_sq_diff)
        sigma1 = np.arctan2(sin_beta1, north1)
        sigma2 = np.arctan2(sin_beta2, north2)
        sigma = sigma2 - sigma1
        cos_2sigma_m = np.cos(sigma1 + sigma2)
        sphere_dlon = np.arctan2(sin_alpha * sin_beta2, north2) - np.arctan2(
            sin_alpha * sin_beta1, north1
        )
        residual = (
            np.radians(dlon)
            - sphere_dlon
            + _longitude_correction(sigma, sin_alpha, cos_2sigma_m, np)
        )
        azimuth += np.copysign(np.pi / 2**step, residual)
    return _arc_length(sigma, sin_alpha, cos_2sigma_m, residual, np)


def geodesic_lengths(
    lon_apart: np.ndarray, lat1: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute geodesic distances in metres at any range with NumPy, for use on executors."""
    dlon = np.minimum(np.abs(lon_apart), 360 - np.abs(lon_apart))
    (a_r, a_z), (b_r, b_z) = _parallel_radius_and_height(
        lat1, np
    ), _parallel_radius_and_height(lat2, np)
    chord_sq = _chord_squared(dlon, a_r, a_z, b_r, b_z, np)
    lengths = np.sqrt(chord_sq + _curvature_correction(chord_sq, a_z, b_z))
    if (is_long := lengths > SHORT_RANGE_M).any():
        lengths[is_long] = _long_range_lengths(
            dlon[is_long], lat1[is_long], lat2[is_long]
        )
    return lengths


@F.arrow_udf(DoubleType())
def _geodesic_lengths_arrow(
    lon_apart: pa.Array, lat1: pa.Array, lat2: pa.Array
) -> pa.Array:
    lengths = geodesic_lengths(
        *(values.to_numpy(zero_copy_only=False) for values in (lon_apart, lat1, lat2))
    )
    return pa.array(lengths, mask=np.isnan(lengths))


def geodesic_distance(a: Column, b: Column) -> Column:
    """Return the distance in metres between lon/lat points at any range via a Python UDF; null if either is null."""
    return _geodesic_lengths_arrow(a["x"] - b["x"], a["y"], b["y"])


def _is_nearly_antipodal(a: str, b: str) -> Column:
    axial_term = f"sin(radians({a}.y)) * sin(radians({b}.y))"
    equatorial_term = (
        f"cos(radians({a}.y)) * cos(radians({b}.y)) * cos(radians({a}.x - {b}.x))"
    )
    return F.expr(
        f"{axial_term} + {equatorial_term} < cos(radians({_MAX_ITERATIVE_ARC_DEGREES}))"
    )


@cache
def _build_vincenty_steps() -> tuple[list[dict[str, Column]], Column]:
    """Build the unrolled ``withColumns`` steps and the distance expression from ``_apart`` and two reduced latitudes."""
    east = "_cos_b * sin(_turn)"
    north = "_cos_a * _sin_b - _sin_a * _cos_b * cos(_turn)"
    trig_cols = {
        "_sin_arc": F.expr(f"sqrt(pow({east}, 2) + pow({north}, 2))"),
        "_cos_arc": F.expr("_sin_a * _sin_b + _cos_a * _cos_b * cos(_turn)"),
    }
    arc_cols = {
        "_arc": F.expr("atan2(_sin_arc, _cos_arc)"),
        "_cross": F.expr("_cos_a * _cos_b * sin(_turn) / _sin_arc"),
    }
    cos_2sigma_m = F.expr(
        "_cos_arc - 2 * _sin_a * _sin_b / greatest(1 - _cross * _cross, 1e-15)"
    )
    arc_params = F.col("_arc"), F.col("_cross"), cos_2sigma_m
    next_lambda = F.col("_apart") + _longitude_correction(*arc_params, F)
    steps = [{"_turn": F.col("_apart")}, trig_cols, arc_cols]
    steps += [{"_turn": next_lambda}, trig_cols, arc_cols] * (_ITERATION_STEPS - 1)
    return steps, _arc_length(*arc_params, next_lambda - F.col("_turn"), F)


def _with_vincenty_distance(
    pairs_df: DataFrame, a: str, b: str, output_col: str
) -> DataFrame:
    """Overwrite ``output_col`` with the distance in metres between points that are neither close nor nearly antipodal."""
    initial_cols = {
        "_apart": F.radians(longitude_difference(F.col(f"{a}.x"), F.col(f"{b}.x")))
    }
    for suffix, geom in {"a": a, "b": b}.items():
        reduced_lat = F.atan((1 - FLATTENING) * F.tan(F.radians(f"{geom}.y")))
        initial_cols |= {
            f"_sin_{suffix}": F.sin(reduced_lat),
            f"_cos_{suffix}": F.cos(reduced_lat),
        }
    steps, distance = _build_vincenty_steps()
    iterated_df = reduce(
        lambda df, columns: df.withColumns(columns), [initial_cols, *steps], pairs_df
    )
    # The explode blocks predicate pushdown, which would otherwise inline every step into one huge filter condition.
    return iterated_df.withColumn(output_col, F.explode(F.array(distance))).select(
        pairs_df.columns
    )


def with_geodesic_distance(
    pairs_df: DataFrame, a: str, b: str, output_col: str = "distance_m"
) -> DataFrame:
    """Add the geodesic distance in metres between two point columns at any range; null if either point is null.

    All distances are first computed in closed form and checkpointed. Any beyond ``SHORT_RANGE_M`` are recomputed,
    and only nearly antipodal pairs need the Python UDF.
    """
    positions_df = pairs_df.withColumns(
        position_columns(a, "_from") | position_columns(b, "_to")
    )
    short_distance = F.when(
        F.isnotnull(a) & F.isnotnull(b), short_geodesic("_from", "_to")
    )
    is_long = F.coalesce(F.col(output_col) > SHORT_RANGE_M, F.lit(False))
    is_antipodal = is_long & _is_nearly_antipodal(a, b)
    metrics = {"long": F.count_if(is_long), "remote": F.count_if(is_antipodal)}
    approx_df, counts = checkpoint_with_metrics(
        positions_df.select(*pairs_df.columns, short_distance.alias(output_col)),
        **metrics,
    )
    if not counts["long"]:
        return approx_df
    distances_df = approx_df.where(~is_long).union(
        _with_vincenty_distance(
            approx_df.where(is_long & ~is_antipodal), a, b, output_col
        )
    )
    if not counts["remote"]:
        return distances_df
    # Starting a Python worker costs as much as thousands of distances, so pack antipodal pairs into few partitions.
    antipodal_df = approx_df.where(is_antipodal).repartition(
        math.ceil(counts["remote"] / _PYTHON_PAIRS_PER_TASK)
    )
    return distances_df.union(
        antipodal_df.withColumn(output_col, geodesic_distance(F.col(a), F.col(b)))
    )
