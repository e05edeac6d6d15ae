"""Brute-force reference geometry that shares no code with the library."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Sequence

import numpy as np

A = 6378137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY = np.sqrt(FLATTENING * (2 - FLATTENING))


def geodesic(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Return the geodesic distance in metres using Vincenty's formula. Not suitable for nearly antipodal points."""
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    delta_lon = np.abs(np.subtract(lon1, lon2))
    lam = delta_lon = np.radians(np.minimum(delta_lon, 360 - delta_lon))
    sin_u1 = np.sin(u1)
    cos_u1 = np.cos(u1)
    sin_u2 = np.sin(u2)
    cos_u2 = np.cos(u2)
    for _ in range(8):
        sin_sigma = np.hypot(
            cos_u2 * np.sin(lam), cos_u1 * sin_u2 - sin_u1 * cos_u2 * np.cos(lam)
        )
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = cos_u1 * cos_u2 * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = cos_sigma - 2 * sin_u1 * sin_u2 / np.maximum(cos_sq_alpha, 1e-16)
        c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
        lam = delta_lon + (1 - c) * FLATTENING * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos_sq_alpha * (1 / (1 - FLATTENING) ** 2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner_term = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        A
        * (1 - FLATTENING)
        * a
        * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * inner_term))
    )


def utm(lon, lat, srid: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact UTM projection by numerically integrating the meridian arc up to a complex latitude."""
    phi = np.radians(np.asarray(lat, float))
    isometric_lat = np.arcsinh(np.tan(phi)) - ECCENTRICITY * np.arctanh(
        ECCENTRICITY * np.sin(phi)
    )
    isometric_lat = isometric_lat + 1j * np.radians(
        (np.asarray(lon) - (srid % 100 * 6 - 183) + 180) % 360 - 180
    )
    sin_lat = np.tanh(isometric_lat)
    for _ in range(12):
        sin_lat = np.tanh(
            isometric_lat + ECCENTRICITY * np.arctanh(ECCENTRICITY * sin_lat)
        )
    complex_lat = np.arcsin(sin_lat)[..., None]
    nodes, weights = np.polynomial.legendre.leggauss(24)
    arc = (
        A
        * (1 - ECCENTRICITY**2)
        / (1 - (ECCENTRICITY * np.sin(complex_lat * (nodes + 1) / 2)) ** 2) ** 1.5
        * weights
        * complex_lat
        / 2
    ).sum(axis=-1)
    return 500_000 + 0.9996 * arc.imag, (1e7 if srid > 32700 else 0) + 0.9996 * arc.real


def utm_to_lonlat(easting, northing, srid: int) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``utm`` by fixed-point iteration."""
    lon = np.full(np.shape(easting), srid % 100 * 6 - 183.0)
    lat = np.zeros(np.shape(easting))
    for _ in range(25):
        x, y = utm(lon, lat, srid)
        lon = lon + (easting - x) / 111_300 / np.cos(np.radians(lat))
        lat = lat + (northing - y) / 111_000
    return (lon + 180) % 360 - 180, lat


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a rectangle as a closed anticlockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon_wkt(*rings: Sequence[tuple[float, float]]) -> str:
    return (
        "POLYGON("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def extract_rings(geom: list | str) -> list[np.ndarray]:
    """Return all rings of a geometry given as nested parts or as WKT."""
    if isinstance(geom, str):
        return [
            np.array(text.replace(",", " ").split(), float).reshape(-1, 2)
            for text in re.findall(r"\(([^()]*)\)", geom)
        ]
    return [
        np.array([(vertex["x"], vertex["y"]) for vertex in ring])
        for part in geom
        for ring in part
    ]


def extract_edges(geom: list | str) -> np.ndarray:
    return np.concatenate(
        [np.hstack([ring[:-1], ring[1:]]) for ring in extract_rings(geom)]
    )


def _orientation(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the orientation cross products, with one row per point and one column per edge."""
    x1, y1, x2, y2 = edges.T
    return (x2 - x1) * (y[:, None] - y1) - (y2 - y1) * (x[:, None] - x1)


def points_in_polygon(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return whether each point is strictly inside the polygon, using northward ray casting."""
    x1, y1, x2, y2 = edges.T
    inside = np.zeros(len(x), bool)
    candidates = np.flatnonzero(
        (x1.min() <= x) & (x <= x1.max()) & (y1.min() <= y) & (y <= y1.max())
    )
    for chunk in np.array_split(candidates, len(candidates) // 500 + 1):
        side = _orientation(edges, x[chunk], y[chunk])
        px = x[chunk, None]
        py = y[chunk, None]
        on_edge = (
            (side == 0) & ((px - x1) * (px - x2) <= 0) & ((py - y1) * (py - y2) <= 0)
        )
        crossed = ((x1 > px) != (x2 > px)) & ((side < 0) == (x2 > x1))
        inside[chunk] = (crossed.sum(axis=1) % 2 == 1) & ~on_edge.any(axis=1)
    return inside


def bboxes_disjoint(a: np.ndarray, b: np.ndarray) -> bool:
    return bool(
        np.any(a.min(axis=0) > b.max(axis=0)) or np.any(b.min(axis=0) > a.max(axis=0))
    )


def _straddle_signs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sign(_orientation(b, a[:, 0], a[:, 1])) * np.sign(
        _orientation(b, a[:, 2], a[:, 3])
    )


def edges_intersect(a: np.ndarray, b: np.ndarray) -> bool:
    (min_a, max_a), (min_b, max_b) = (
        (np.minimum(e[:, :2], e[:, 2:]), np.maximum(e[:, :2], e[:, 2:])) for e in (a, b)
    )
    bboxes_overlap = np.all(
        (min_a[:, None] <= max_b) & (min_b <= max_a[:, None]), axis=2
    )
    return bool(
        np.any(
            bboxes_overlap
            & (_straddle_signs(a, b) <= 0)
            & (_straddle_signs(b, a).T <= 0)
        )
    )


def find_intersection_xs(edges: np.ndarray) -> np.ndarray:
    """Return the x coordinate of every point where two edges cross."""
    xs = []
    for a in np.array_split(edges, len(edges) // 200 + 1):
        b = edges[
            (edges[:, ::2].max(axis=1) >= a[:, ::2].min())
            & (edges[:, ::2].min(axis=1) <= a[:, ::2].max())
        ]
        i, j = np.nonzero((_straddle_signs(a, b) < 0) & (_straddle_signs(b, a).T < 0))
        start_side = _orientation(b, a[:, 0], a[:, 1])[i, j]
        end_side = _orientation(b, a[:, 2], a[:, 3])[i, j]
        xs.append(a[i, 0] + start_side / (start_side - end_side) * (a[i, 2] - a[i, 0]))
    return np.concatenate(xs)


def common_area(*shapes: np.ndarray) -> float:
    """Return the intersection area of shapes given as edge arrays, summed over vertical slabs with no edge crossings."""
    edges = np.concatenate(shapes)
    west = max(shape[:, 0].min() for shape in shapes)
    east = min(shape[:, 0].max() for shape in shapes)
    edges = edges[
        (edges[:, ::2].max(axis=1) >= west) & (edges[:, ::2].min(axis=1) <= east)
    ]
    slab_bounds = np.unique(
        np.clip(np.concatenate([edges[:, 0], find_intersection_xs(edges)]), west, east)
    )
    total = 0.0
    for x, width in zip((slab_bounds[1:] + slab_bounds[:-1]) / 2, np.diff(slab_bounds)):
        crossed_edges = [
            shape[(shape[:, 0] > x) != (shape[:, 2] > x)].T for shape in shapes
        ]
        ys_by_shape = [
            np.sort(y1 + (x - x1) / (x2 - x1) * (y2 - y1))
            for x1, y1, x2, y2 in crossed_edges
        ]
        all_ys = np.sort(np.concatenate(ys_by_shape))
        inside_all = np.all(
            [
                np.searchsorted(ys, (all_ys[1:] + all_ys[:-1]) / 2) % 2 == 1
                for ys in ys_by_shape
            ],
            axis=0,
        )
        total += width * np.diff(all_ys)[inside_all].sum()
    return float(total)


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[set]:
    """Find connected components by merging node sets (union by size)."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


class Points:
    """A set of (id, lon, lat) rows, sorted by id, for distance queries."""

    def __init__(self, rows: Iterable[Sequence]) -> None:
        rows = sorted(tuple(row) for row in rows)
        self.ids = [row[0] for row in rows]
        self.lon, self.lat = np.array([row[1:] for row in rows], float).reshape(-1, 2).T
        lon = np.radians(self.lon)
        lat = np.radians(self.lat)
        self.unit = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def pairs(
        self, radius_m: float, other: Points | None = None, nearest: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return indices into ``self`` and ``other``, and distances in metres, for pairs in range and each point's ``nearest`` neighbours."""
        other = other or self
        candidates = [np.empty((0, 2), int)]
        for start in range(0, len(self.ids) if other.ids else 0, 500):
            great_circle_m = 6_371_000 * np.arccos(
                np.clip(self.unit[start : start + 500] @ other.unit.T, -1, 1)
            )
            rank = min(nearest, len(other.ids)) - 1
            limit_m = (
                np.maximum(np.partition(great_circle_m, rank)[:, [rank]], radius_m)
                if nearest
                else radius_m
            )
            candidates.append(
                np.argwhere(great_circle_m <= 1.02 * limit_m + 1) + (start, 0)
            )
        i, j = np.concatenate(candidates).T
        distances_m = geodesic(self.lon[i], self.lat[i], other.lon[j], other.lat[j])
        mask = (distances_m <= radius_m) | bool(nearest)
        return i[mask], j[mask], distances_m[mask]
