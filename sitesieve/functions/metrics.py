"""Distance metrics for nearest-neighbour search: planar (degrees) and geodesic (metres).

A search compares *positions* (a few columns precomputed per row) by a *proxy distance* (``gap``): a straight-line
length that is cheap to compute, satisfies the triangle inequality and approximates the distance used for ranking.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitesieve.functions import geodesy


class Planar:
    """Euclidean distance in raw lon/lat degrees, without wrapping at the antimeridian."""

    column = "distance_degrees"

    # The maximum proxy distance for which ``distance`` is accurate.
    exact_range = math.inf

    def place(self, geom: str, prefix: str) -> dict[str, Column]:
        """Build the position columns for a point column, named with ``prefix``."""
        return {f"{prefix}_x": F.col(f"{geom}.x"), f"{prefix}_y": F.col(f"{geom}.y")}

    def gap(self, a: str, b: str) -> Column:
        """Return the proxy distance between two positions."""
        return F.expr(f"sqrt(pow({a}_x - {b}_x, 2) + pow({a}_y - {b}_y, 2))")

    def distance(self, a: str, b: str) -> Column:
        """Return the distance between two positions."""
        return self.gap(a, b)

    def half_diagonal(
        self, width: Column, height: Column, min_abs_lat: Column
    ) -> Column:
        """Return an upper bound on the proxy distance from the centre of a bounding box to any point in it."""
        return F.hypot(width, height) / 2

    def widened(self, proxy_distance: Column) -> Column:
        """Pad ``proxy_distance`` so that it covers every target that could be equally near by true distance."""
        return proxy_distance + 1e-11


class Geodesic:
    """Ellipsoidal distance in metres. Implements the ``Planar`` interface, with chord length as the proxy distance."""

    column = "distance_m"
    exact_range = geodesy.SHORT_RANGE_M

    def place(self, geom: str, prefix: str) -> dict[str, Column]:
        return geodesy.position_columns(geom, prefix)

    def gap(self, a: str, b: str) -> Column:
        return F.sqrt(geodesy.chord_squared(a, b))

    def distance(self, a: str, b: str) -> Column:
        return geodesy.short_geodesic(a, b)

    def half_diagonal(
        self, width: Column, height: Column, min_abs_lat: Column
    ) -> Column:
        return F.hypot(width * F.cos(F.radians(min_abs_lat)), height) * (
            geodesy.MAX_METRES_PER_DEGREE / 2
        )

    def widened(self, proxy_distance: Column) -> Column:
        # Chords of equal-length geodesics differ by under 1% at global range, and quadratically less at shorter ranges.
        return (
            proxy_distance
            * (1 + 0.01 * (proxy_distance / (2 * geodesy.POLAR_RADIUS)) ** 2)
            + 1e-6
        )

    def longest_arc(self, chord: Column) -> Column:
        """Return an upper bound on the geodesic length for a chord within ``exact_range``."""
        return chord * (1 + (chord / geodesy.POLAR_RADIUS) ** 2 / 20) + 1e-3


Metric = Planar | Geodesic
PLANAR = Planar()
GEODESIC = Geodesic()
