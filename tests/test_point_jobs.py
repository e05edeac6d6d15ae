"""Tests for the clustering, selection, connection and estimation jobs against sequential reference implementations."""

import heapq
import itertools
import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.support import geometry, sequential
from tests.support.geometry import Points
from tests.support.world import assert_same_rows


@pytest.fixture(scope="session")
def located(world):
    return Points(world.sql("SELECT id, lon, lat FROM sites WHERE lon IS NOT NULL"))


@pytest.fixture(scope="session")
def passing(world):
    return Points(world.sql("SELECT id, lon1, lat1 FROM links"))


@pytest.fixture(scope="session")
def unserved(world):
    return Points(
        world.sql(
            "SELECT id, lon, lat FROM verdicts WHERE lon IS NOT NULL AND NOT in_zone AND NOT near_grid"
        )
    )


@pytest.mark.job("site_spacing")
def test_spacing(rows, located):
    sequential.assert_nearest_neighbours(rows, located)


@pytest.mark.job("site_crowding")
def test_crowding(rows, located):
    sequential.assert_neighbour_counts(rows, located, 950, 1050)


@pytest.mark.job("site_clusters")
def test_clusters(rows, located):
    assert_same_rows(rows, sequential.clusters(located, 250))


@pytest.mark.job("spaced_site_selection")
def test_spaced_selection(rows, passing):
    assert_same_rows(rows, sequential.spaced_selection(passing, 500))


@pytest.mark.job("connection_allocation")
def test_allocation(rows, world, passing):
    links = world.sql(
        "SELECT round(metres, 1), id, substation_id FROM in_range WHERE id IN (SELECT id FROM links)"
    )
    assignments = sequential.allocate_with_capacity(links, 100)
    assert_same_rows(
        rows,
        [(site_id, *assignments.get(site_id, (None, None))) for site_id in passing.ids],
    )


@pytest.mark.job("new_substation_siting")
def test_siting(rows, unserved):
    assert_same_rows(rows, sequential.siting(unserved, 30_000, 10, 8))


@pytest.mark.job("connection_routing")
def test_routing(rows, world, passing):
    zones = [
        geometry.extract_edges(geom)
        for (geom,) in world.sql("SELECT geom FROM zones WHERE status = 'ok'")
    ]

    @cache
    def get_blocked_mask(tile_x, tile_y):
        x, y = (np.indices((128, 128)).reshape(2, -1) + 0.5) / 128 + [
            [tile_x],
            [tile_y],
        ]
        return (
            np.any(
                [x > 181, *(geometry.points_in_polygon(zone, x, y) for zone in zones)],
                axis=0,
            )
            .reshape(128, 128)
            .tolist()
        )

    @cache
    def get_step_length_m(y, dx, dy):
        return float(
            geometry.geodesic(0, (y + 0.5) / 128, dx / 128, (y + dy + 0.5) / 128)
        )

    # Skip polar substations: millions of cells fall within the distance limit there, too many for this Dijkstra search.
    targets = world.sql(
        "SELECT 0::DOUBLE, floor(128 * lon)::INT, floor(128 * lat)::INT FROM stations WHERE abs(lat) < 85"
    )
    queue = sorted(map(tuple, targets))
    costs = {}
    while queue:
        cost, x, y = heapq.heappop(queue)
        is_blocked = (
            abs(x) > 180 * 128 or get_blocked_mask(x // 128, y // 128)[x % 128][y % 128]
        )
        if (x, y) in costs or cost > 45_000 or is_blocked:
            continue
        costs[x, y] = cost
        for dx, dy in itertools.product((-1, 0, 1), repeat=2):
            if (x + dx, y + dy) not in costs:
                heapq.heappush(
                    queue, (cost + get_step_length_m(y, dx, dy), x + dx, y + dy)
                )
    start_cells = {
        site: (math.floor(128 * x), math.floor(128 * y))
        for site, x, y in zip(passing.ids, passing.lon, passing.lat)
    }
    assert sorted(row.site_id for row in rows) == passing.ids
    non_polar_rows = [
        row for row in rows if abs(start_cells[row.site_id][1]) < 84 * 128
    ]
    assert_same_rows(
        non_polar_rows,
        [(row.site_id, costs.get(start_cells[row.site_id])) for row in non_polar_rows],
    )


@pytest.mark.job("grid_backbone_distance")
def test_backbone_distance(rows, world):
    station_ids = {key for (key,) in world.sql("SELECT id FROM substations")}
    lines = world.sql(
        "SELECT from_id, to_id, length_m, voltage_kv FROM grid_lines WHERE length_m > 0 AND from_id <> to_id"
    )
    valid_lines = [line for line in lines if {line.from_id, line.to_id} <= station_ids]
    backbone_ids = {
        endpoint
        for line in valid_lines
        if (line.voltage_kv or 0) >= 400
        for endpoint in line[:2]
    }
    routes = {
        key: (source, length, hops)
        for key, length, source, hops in sequential.routes(
            [line[:3] for line in valid_lines], backbone_ids
        )
    }
    assert_same_rows(rows, [(key, *routes.get(key, [None] * 3)) for key in station_ids])


@pytest.mark.job("unserved_site_hubs")
def test_hubs(rows, unserved):
    sequential.assert_hubs_converged(rows, unserved, 8)


@pytest.mark.job("grid_distance_quantiles")
def test_quantiles(rows, world):
    distances_by_tech = world.sql("""
        SELECT coalesce(nullif(lower(trim(tech)), ''), 'unknown'), list(metres ORDER BY metres)
        FROM site_distances JOIN sites USING (id) WHERE choice = 1 GROUP BY 1
    """)
    assert_same_rows(
        [row[:2] for row in rows],
        [(tech, len(distances)) for tech, distances in distances_by_tech],
    )
    for tech, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.clip(
                [
                    math.floor((quantile - 0.002) * count),
                    math.ceil((quantile + 0.002) * count),
                ],
                1,
                count,
            )
            low, high = np.array(dict(distances_by_tech)[tech])[ranks - 1]
            assert low - 0.001 <= estimate <= high + 0.001


@pytest.mark.job("distinct_plots_estimate")
def test_distinct_plots(rows, world):
    exact_counts = world.sql("""
        WITH covered AS (SELECT id, substation_id, [floor(1024 * lon1), floor(1024 * lat1)] AS plot FROM in_range)
        SELECT s.id, count(DISTINCT covered.id), count(DISTINCT plot)
        FROM substations s LEFT JOIN covered ON s.id = substation_id GROUP BY ROLLUP (s.id)
    """)
    assert Counter(row[:2] for row in rows) == Counter(row[:2] for row in exact_counts)
    plot_counts = {substation_id: count for substation_id, _, count in exact_counts}
    assert all(
        row.plots == pytest.approx(plot_counts[row.substation_id], rel=0.05, abs=2)
        for row in rows
    )


def test_plot_estimate_is_invariant_to_duplicates_and_row_order(made_up):
    positions = (
        np.random.default_rng(1).uniform(-0.1, 0.1, (20_000, 2)) + [24, -29]
    ).tolist()

    def estimate_plots(site_positions):
        sites = [
            (site_id, None, None, *position)
            for site_id, position in enumerate(site_positions)
        ]
        env = made_up(
            candidate_sites=sites,
            substations=[(1, None, 24.0, -29.0), (2, None, 24.3, -29.0)],
        )
        return {
            row.substation_id: row.plots
            for row in env.run("distinct_plots_estimate").rows
        }

    assert estimate_plots(positions) == estimate_plots(sorted(positions * 2))
