"""Sequential reference implementations of the distributed operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pytest

from tests.support.geometry import Points, geodesic, groups


def clusters(points: Points, radius_m: float) -> list[tuple]:
    i, j, _ = points.pairs(radius_m)
    components = [
        sorted(component)
        for component in groups(range(len(points.ids)), zip(i.tolist(), j.tolist()))
    ]
    return [
        (points.ids[idx], points.ids[component[0]], len(component))
        for component in components
        for idx in component
    ]


def spaced_selection(points: Points, spacing_m: float) -> list[tuple]:
    conflicts = defaultdict(set)
    selected = set()
    rows = []
    for i, j in np.transpose(points.pairs(spacing_m)[:2]).tolist():
        conflicts[points.ids[i]].add(points.ids[j])
    for point_id in points.ids:
        blocker_id = min(conflicts[point_id] & selected, default=None)
        rows.append((point_id, blocker_id is None, blocker_id))
        if blocker_id is None:
            selected.add(point_id)
    return rows


def allocate_with_capacity(
    candidates: Iterable[Sequence], capacity: int
) -> dict[int, tuple[int, float]]:
    """Greedily assign each point a (target, distance) from (distance, point, target) candidates, nearest first."""
    assignments, load = {}, Counter()
    for distance, point, target in sorted(candidates):
        if point not in assignments and load[target] < capacity:
            assignments[point] = target, distance
            load[target] += 1
    return assignments


def siting(
    points: Points, radius_m: float, max_picks: int, cells_per_degree: int
) -> list[tuple]:
    """Return each greedy pick's number, cell, coverage gain and uncovered count, recomputing all gains per pick."""
    cells = {
        (math.floor(cells_per_degree * lon), math.floor(cells_per_degree * lat))
        for lon, lat in zip(points.lon, points.lat)
    }
    valid_cells = [
        (x, y)
        for x, y in cells
        if x < 180 * cells_per_degree and y < 90 * cells_per_degree
    ]
    centres = Points(
        ((x, y), (x + 0.5) / cells_per_degree, (y + 0.5) / cells_per_degree)
        for x, y in valid_cells
    )
    coverage = defaultdict(set)
    uncovered = set(range(len(points.ids)))
    rows = []
    for site, centre, _ in zip(*points.pairs(radius_m, centres)):
        coverage[centres.ids[centre]].add(site)
    for pick_no in range(1, max_picks + 1):
        best_cell = min(
            centres.ids, key=lambda cell: -len(coverage[cell] & uncovered), default=None
        )
        if newly_covered := coverage[best_cell] & uncovered:
            uncovered -= newly_covered
            rows.append((pick_no, *best_cell, len(newly_covered), len(uncovered)))
    return rows


def routes(edges: Sequence[Sequence[int]], sources: Iterable[int]) -> list[tuple]:
    """Return (node, length, source, hops) for each reachable node's shortest path, using multi-source Bellman-Ford."""
    best = {source: (0, source, 0) for source in sources}
    previous = None
    while best != previous:
        previous = dict(best)
        for a, b, length in [*edges, *((b, a, length) for a, b, length in edges)]:
            if a in best:
                candidate = (best[a][0] + length, best[a][1], best[a][2] + 1)
                best[b] = min(best.get(b, candidate), candidate)
    return [(node, *route) for node, route in best.items()]


def assert_nearest_neighbours(rows: Sequence[tuple], points: Points) -> None:
    rows = sorted(rows)
    assert [row[0] for row in rows] == points.ids
    if len(rows) < 2:
        assert all(tuple(row[1:]) == (None, None) for row in rows)
        return
    i, j, distances_m = points.pairs(0, nearest=2)
    min_distances_m = np.full(len(rows), np.inf)
    np.minimum.at(min_distances_m, i[i != j], distances_m[i != j])
    assert [row[2] for row in rows] == pytest.approx(min_distances_m, abs=1e-4)
    neighbour_idx = np.searchsorted(points.ids, [row[1] for row in rows])
    assert not np.any(neighbour_idx == np.arange(len(rows)))
    assert geodesic(
        points.lon, points.lat, points.lon[neighbour_idx], points.lat[neighbour_idx]
    ) == pytest.approx(min_distances_m, abs=1e-4)


def assert_neighbour_counts(
    rows: Sequence[tuple], points: Points, inner_m: float, outer_m: float
) -> None:
    assert sorted(point_id for point_id, _ in rows) == points.ids
    counts, (i, _, distances_m) = np.array(
        [count for _, count in sorted(rows)]
    ), points.pairs(outer_m)
    assert np.all(np.bincount(i[distances_m <= inner_m]) - 1 <= counts) and np.all(
        counts <= np.bincount(i) - 1
    )
    assert len(set(zip(points.lon, points.lat, counts))) == len(
        set(zip(points.lon, points.lat))
    )


def assert_hubs_converged(rows: Sequence[tuple], points: Points, count: int) -> None:
    assert sorted(row[0] for row in rows) == points.ids
    hubs = Points({row[1:] for row in rows})
    assignments = np.array([row[1] for row in sorted(rows)])
    assert hubs.ids == list(
        range(1, min(count, len(np.unique(points.unit.round(14), axis=0))) + 1)
    )
    distances = np.linalg.norm(points.unit[:, None] - hubs.unit, axis=2)
    for i, hub in enumerate(hubs.unit):
        member_distances = distances[assignments == i + 1]
        centroid = points.unit[assignments == i + 1].mean(axis=0)
        assert np.all(member_distances[:, i] <= member_distances.min(axis=1) + 1e-12)
        assert (
            np.linalg.norm(centroid / np.linalg.norm(centroid) - hub)
            <= 0.02 * np.sqrt(np.mean(member_distances[:, i] ** 2)) + 1e-6
        )
