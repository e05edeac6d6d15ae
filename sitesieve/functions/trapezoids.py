"""Trapezoidal decomposition of polygons under the even-odd rule, vectorised over the rows of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TOLERANCE_DEGREES = 1e-12

# Large enough to amortise NumPy call overhead, small enough for the arrays to stay in the CPU cache.
_ROWS_PER_CHUNK = 64


class Trapezoids(NamedTuple):
    """Trapezoids with horizontal top and bottom edges, each belonging to one ``row`` of a batch.

    ``west`` and ``east`` hold each side's x coordinate at the bottom and at the top.
    """

    row: np.ndarray
    south: np.ndarray
    north: np.ndarray
    west: np.ndarray
    east: np.ndarray

    @property
    def areas(self) -> np.ndarray:
        return (self.east - self.west).mean(axis=1) * (self.north - self.south)


class _SlabEdges(NamedTuple):
    """Edges clipped to slabs, sorted by slab and then west to east. ``x`` and ``y`` hold the bottom and top endpoints."""

    edge: np.ndarray
    slab: np.ndarray
    x: np.ndarray
    y: np.ndarray


def _sides(edges: np.ndarray, spans: np.ndarray, levels: np.ndarray) -> _SlabEdges:
    first, last = np.searchsorted(levels, spans)
    edge = np.repeat(np.arange(len(edges)), last - first)
    slab = np.arange(len(edge)) - np.repeat(
        np.cumsum(last - first) - last, last - first
    )
    x1, y1, x2, y2 = edges[edge].T
    y = levels.imag[[slab, slab + 1]]
    x = x1 + (y - y1) / (y2 - y1) * (x2 - x1)
    order = np.argsort(slab + 1j * x.sum(axis=0), kind="stable")
    return _SlabEdges(edge[order], slab[order], x[:, order], y[:, order])


def _find_crossing_levels(sides: _SlabEdges, levels: np.ndarray) -> np.ndarray:
    """Return the new levels at which adjacent edges cross inside a slab."""
    widths = np.diff(sides.x)
    swapped = np.flatnonzero(
        (np.diff(sides.slab) == 0) & (np.minimum(*widths) < -_TOLERANCE_DEGREES)
    )
    fraction = np.clip(
        widths[0, swapped] / (widths[0, swapped] - widths[1, swapped]), 0, 1
    )
    south, north = sides.y[:, swapped]
    crossings = levels.real[sides.slab[swapped]] + 1j * (
        south + fraction * (north - south)
    )
    return crossings[(south < crossings.imag) & (crossings.imag < north)]


def _decompose_rows(
    south: np.ndarray, north: np.ndarray, *polygons: pa.ListArray
) -> Iterator[Trapezoids]:
    """Split each row into slabs at its vertex latitudes, then at edge crossings until none remain.

    A *level* is a (row index, latitude) pair, stored as a complex number because NumPy sorts those lexicographically.
    """
    edges = np.concatenate(
        [polygon.flatten().to_numpy() for polygon in polygons]
    ).reshape(-1, 4)
    edge_counts = np.concatenate(
        [polygon.value_lengths().to_numpy() // 4 for polygon in polygons]
    )
    polygon_idx, row = np.divmod(
        np.repeat(np.arange(len(edge_counts)), edge_counts), len(south)
    )
    spans = row + 1j * np.clip(edges[:, [1, 3]].T, south[row], north[row])
    is_active = spans[0] != spans[1]
    levels = spans[:, is_active].ravel()
    while is_active.any():
        edges = edges[is_active]
        spans = spans[:, is_active]
        polygon_idx = polygon_idx[is_active]
        row = row[is_active]
        levels = np.sort(levels)
        levels = levels[np.diff(levels, prepend=-1) != 0]
        sides = _sides(edges, spans, levels)
        crossings = _find_crossing_levels(sides, levels)
        has_crossings = (
            np.bincount(crossings.real.astype(int), minlength=len(south)) > 0
        )
        is_active = has_crossings[row]
        inside_mask = np.bitwise_xor.accumulate(1 << polygon_idx[sides.edge])
        west = np.flatnonzero(
            (inside_mask == 2 ** len(polygons) - 1) & ~is_active[sides.edge]
        )
        yield Trapezoids(
            row[sides.edge[west]],
            *sides.y[:, west],
            sides.x[:, west].T,
            sides.x[:, west + 1].T,
        )
        levels = np.concatenate(
            [levels[has_crossings[levels.real.astype(int)]], crossings]
        )


def intersection_trapezoids(
    south: np.ndarray, north: np.ndarray, *polygons: pa.ListArray
) -> Trapezoids:
    """Return the intersection of each row's polygons as trapezoids, clipped to the ``south`` and ``north`` latitudes.

    Each polygon is a flat list of x1, y1, x2, y2 per edge, with every edge oriented south to north.
    """
    results = [
        Trapezoids(
            np.empty(0, int),
            np.empty(0),
            np.empty(0),
            np.empty((0, 2)),
            np.empty((0, 2)),
        )
    ]
    for start in range(0, len(south), _ROWS_PER_CHUNK):
        columns = (
            column[start : start + _ROWS_PER_CHUNK]
            for column in (south, north, *polygons)
        )
        results += [
            trapezoids._replace(row=trapezoids.row + start)
            for trapezoids in _decompose_rows(*columns)
        ]
    return Trapezoids(*map(np.concatenate, zip(*results)))
