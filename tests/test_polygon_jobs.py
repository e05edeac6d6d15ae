"""Test the polygon area and topology jobs against brute-force reference implementations."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import geometry
from tests.support.geometry import (
    Points,
    bboxes_disjoint,
    common_area,
    extract_edges,
    points_in_polygon,
    extract_rings,
)
from tests.support.world import assert_same_rows, collect_rows


@pytest.fixture(scope="session")
def zones(world):
    return {
        zone_id: extract_edges(geom)
        for zone_id, geom in world.sql("SELECT id, geom FROM zones WHERE status = 'ok'")
    }


@pytest.fixture(scope="session")
def readable(world):
    return world.sql(
        "SELECT gid, district, geom FROM municipalities WHERE gid IN (SELECT id FROM border_edges)"
    )


@pytest.fixture(scope="session")
def municipalities(readable):
    return {row.gid: extract_edges(row.geom) for row in readable}


def make_sample_points(edges, count):
    """Return low-discrepancy sample points covering the bounding box of the edges."""
    bbox_min = edges[:, :2].min(axis=0)
    bbox_max = edges[:, :2].max(axis=0)
    return (
        bbox_min
        + (bbox_max - bbox_min)
        * (
            np.arange(1, count + 1)[:, None]
            * [0.7548776662466927, 0.5698402909980532]
            % 1
        )
    ).T


@pytest.mark.job("zone_municipality_overlay")
def test_zone_municipality_overlay(rows, zones, municipalities):
    zone_areas, municipality_areas = (
        {key: common_area(edges) for key, edges in layer.items()}
        for layer in (zones, municipalities)
    )
    candidate_pairs = [
        (a, b)
        for a in zones
        for b in municipalities
        if not bboxes_disjoint(zones[a], municipalities[b])
    ]
    overlap_areas = {
        (a, b): common_area(zones[a], municipalities[b]) for a, b in candidate_pairs
    }
    assert_same_rows(
        rows,
        [
            (a, b, area / zone_areas[a], area / municipality_areas[b])
            for (a, b), area in overlap_areas.items()
            if area > 1e-9
        ],
    )


@pytest.mark.job("municipality_overlaps")
def test_municipality_overlaps(rows, world, municipalities):
    sites_by_gid = defaultdict(set)
    for site_id, gid in world.sql("FROM site_municipalities"):
        sites_by_gid[gid].add(site_id)
    pairs = itertools.combinations(sorted(municipalities), 2)
    candidate_pairs = [
        (a, b)
        for a, b in pairs
        if not bboxes_disjoint(municipalities[a], municipalities[b])
    ]
    overlap_areas = {
        (a, b): common_area(municipalities[a], municipalities[b])
        for a, b in candidate_pairs
    }
    expected = [
        (a, b, area, len(sites_by_gid[a] & sites_by_gid[b]))
        for (a, b), area in overlap_areas.items()
        if area > 1e-9
    ]
    assert_same_rows(rows, expected, tolerance=1e-13)


@pytest.mark.job("protected_complexes")
def test_protected_complexes(rows, world, zones):
    def polygons_intersect(a, b):
        return (
            geometry.edges_intersect(a, b)
            or points_in_polygon(a, *b.T[:2]).any()
            or points_in_polygon(b, *a.T[:2]).any()
        )

    candidate_pairs = [
        (a, b)
        for a, b in itertools.combinations(zones, 2)
        if not bboxes_disjoint(zones[a], zones[b])
    ]
    site_zones = world.sql("FROM site_zones")
    expected = []
    for component in geometry.groups(
        zones,
        [(a, b) for a, b in candidate_pairs if polygons_intersect(zones[a], zones[b])],
    ):
        site_ids = {site_id for site_id, zone_id in site_zones if zone_id in component}
        expected += [
            (zone_id, min(component), len(component), len(site_ids))
            for zone_id in component
        ]
    assert_same_rows(rows, expected)


def undirected(geom):
    return [
        tuple(sorted([(x1, y1), (x2, y2)]))
        for x1, y1, x2, y2 in extract_edges(geom).tolist()
        if (x1, y1) != (x2, y2)
    ]


@pytest.mark.job("district_dissolve")
def test_district_dissolve(rows, world, readable):
    stored_rows = collect_rows(
        world.store("district_dissolve").layer("district_outlines").read()
    )
    expected = []
    for district in {row.district for row in readable} - {None}:
        member_geoms = [row.geom for row in readable if row.district == district]
        boundary_edges = [
            edge
            for edge, count in Counter(
                itertools.chain(*map(undirected, member_geoms))
            ).items()
            if count % 2
        ]
        components = geometry.groups(itertools.chain(*boundary_edges), boundary_edges)
        perimeter = float(
            geometry.geodesic(*np.reshape(boundary_edges, (-1, 4)).T).sum()
        )
        expected.append(
            (
                district,
                len(member_geoms),
                len(boundary_edges),
                len(components),
                perimeter,
            )
        )

        stored_geoms = [
            row.geom["parts"] for row in stored_rows if row.district == district
        ]
        assert sorted(itertools.chain(*map(undirected, stored_geoms))) == sorted(
            boundary_edges
        )
        assert all(
            (ring[0] == ring[-1]).all()
            for parts in stored_geoms
            for ring in extract_rings(parts)
        )
    assert_same_rows(rows, expected)


def douglas_peucker_indices(ring, first, last):
    (ax, ay), (bx, by) = sorted([ring[first], ring[last]])

    def distance_to_segment(i):
        x, y = ring[i]
        if (x - ax) * (bx - ax) + (y - ay) * (by - ay) <= 0 or (x - bx) * (ax - bx) + (
            y - by
        ) * (ay - by) <= 0:
            return min(math.hypot(x - ax, y - ay), math.hypot(x - bx, y - by))
        return abs((y - ay) * (bx - ax) - (x - ax) * (by - ay)) / math.hypot(
            bx - ax, by - ay
        )

    farthest = min(
        range(first + 1, last),
        key=lambda i: (-distance_to_segment(i), ring[i]),
        default=None,
    )
    if farthest is None or distance_to_segment(farthest) <= 0.001:
        return []
    return [
        *douglas_peucker_indices(ring, first, farthest),
        farthest,
        *douglas_peucker_indices(ring, farthest, last),
    ]


@pytest.mark.job("boundary_simplify")
def test_boundary_simplify(rows, world, readable):
    rings = {
        (row.gid, part_no, ring_no): [(vertex["x"], vertex["y"]) for vertex in ring]
        for row in readable
        for part_no, part in enumerate(row.geom, 1)
        for ring_no, ring in enumerate(part, 1)
    }
    vertex_degrees = Counter(
        itertools.chain(*{edge for row in readable for edge in undirected(row.geom)})
    )
    fixed_vertices = {ring[0] for ring in rings.values()} | {
        vertex for vertex, degree in vertex_degrees.items() if degree > 2
    }
    expected = []
    for ring_key, ring in rings.items():
        split_indices = [i for i, vertex in enumerate(ring) if vertex in fixed_vertices]
        retained_indices = split_indices + [
            i
            for arc in itertools.pairwise(split_indices)
            for i in douglas_peucker_indices(ring, *arc)
        ]
        expected += [(*ring_key, i + 1, *ring[i]) for i in retained_indices]
    assert_same_rows(rows, expected, tolerance=0)

    stored_rows = collect_rows(
        world.store("boundary_simplify").layer("simplified_municipalities").read()
    )
    stored_vertices = {
        (row.gid, *vertex)
        for row in stored_rows
        if row.geom
        for vertex in extract_edges(row.geom["parts"])[:, :2].tolist()
    }
    assert stored_vertices <= {(row.gid, row.lon, row.lat) for row in rows}
    assert len(stored_rows) == world.sql("SELECT count(*) FROM municipalities")[0][0]


@pytest.mark.job("screenable_area")
def test_screenable_area_is_within_one_percent(rows, world, zones, readable):
    stations = Points(world.sql("SELECT id, lon, lat FROM stations"))
    area_fractions = {row.gid: row[1:] for row in rows}
    assert area_fractions.keys() == {
        row.gid for row in readable if common_area(extract_edges(row.geom)) > 0
    }
    for row in filter(lambda row: row.gid in area_fractions, readable):
        areas = np.zeros(3)
        for part in row.geom:
            edges = extract_edges([part])
            x, y = make_sample_points(edges, 12_000)
            x, y = (axis[points_in_polygon(edges, x, y)] for axis in (x, y))
            candidate_zones = [
                zone for zone in zones.values() if not bboxes_disjoint(zone, edges)
            ]
            is_protected = np.any(
                [
                    np.zeros(len(x), bool),
                    *(points_in_polygon(zone, x, y) for zone in candidate_zones),
                ],
                axis=0,
            )
            is_near_station = np.isin(
                np.arange(len(x)),
                Points(zip(itertools.count(), x, y)).pairs(30_000, stations)[0],
            )
            verdict_counts = np.sum(
                [
                    is_near_station & ~is_protected,
                    ~is_near_station & ~is_protected,
                    is_protected,
                ],
                axis=1,
            )
            areas += verdict_counts * np.ptp(edges[:, 0]) * np.ptp(edges[:, 1])
        assert area_fractions[row.gid] == pytest.approx(areas / areas.sum(), abs=0.006)
        assert sum(area_fractions[row.gid]) == pytest.approx(1, abs=1e-9)


@pytest.mark.job("zone_repair")
def test_repaired_zones_are_valid_and_preserve_coverage(rows, world, zones):
    assert sorted(row.zone_id for row in rows) == sorted(
        zone_id for (zone_id,) in world.sql("SELECT id FROM zones")
    )
    clean_zone_ids = {
        row.zone_id for row in world.stated("zone_validity").rows if row.is_clean
    }
    assert {row.zone_id for row in rows if row.status == "intact"} == clean_zone_ids
    for row in rows:
        assert (row.wkt is None) == (row.status == "unrepairable")
        if row.status in ("repaired", "guessed"):
            assert not len(geometry.find_intersection_xs(extract_edges(row.wkt)))
            assert all(
                len(np.unique(ring, axis=0)) == len(ring) - 1 >= 3
                for ring in extract_rings(row.wkt)
            )
        if row.zone_id in zones.keys() - clean_zone_ids:
            original_edges = zones[row.zone_id]
            repaired_areas = (
                [
                    common_area(extract_edges(row.wkt)),
                    common_area(extract_edges(row.wkt), original_edges),
                ]
                if row.wkt
                else [0, 0]
            )
            assert repaired_areas == pytest.approx(
                [common_area(original_edges)] * 2, rel=1e-7
            )


@pytest.mark.job("boundary_topology_repair")
def test_repaired_boundaries_cover_land_without_overlaps(rows, world, municipalities):
    unfilled_gaps, rows = [row for row in rows if row.gid is None], [
        row for row in rows if row.gid is not None
    ]
    repaired = {row.gid: extract_edges(row.wkt) for row in rows if row.wkt}
    assert "unresolved" not in {row.status for row in rows}
    for row in filter(lambda row: row.wkt, rows):
        original_area = common_area(municipalities[row.gid])
        assert row.area_sq_degrees == pytest.approx(common_area(repaired[row.gid]))
        assert row.area_sq_degrees == pytest.approx(
            original_area - row.ceded_sq_degrees + row.gained_sq_degrees
        )
    for a, b in itertools.combinations(repaired.values(), 2):
        assert bboxes_disjoint(a, b) or common_area(a, b) < 1e-11
    for edges in municipalities.values():
        x, y = make_sample_points(edges, 200)
        assigned_gids = [
            np.min(
                [
                    np.where(points_in_polygon(polygon, x, y), gid, np.inf)
                    for gid, polygon in layer.items()
                ],
                axis=0,
            )
            for layer in (municipalities, repaired)
        ]
        assert np.all(
            (assigned_gids[0] == assigned_gids[1]) | np.isinf(assigned_gids[0])
        )

    land_mask_rows = world.sql(
        "WITH texts AS (FROM land_mask) SELECT geom FROM ($parse_polygons) WHERE status = 'ok'"
    )
    coverage_cases = [(extract_edges(geom), 1) for (geom,) in land_mask_rows] + [
        (extract_edges(row.wkt), 0) for row in unfilled_gaps
    ]
    for edges, expected_count in coverage_cases:
        x, y = make_sample_points(edges, 600)
        assert np.all(
            sum(points_in_polygon(polygon, x, y) for polygon in repaired.values())[
                points_in_polygon(edges, x, y)
            ]
            == expected_count
        )
    for row in unfilled_gaps:
        assert row.area_sq_degrees == pytest.approx(common_area(extract_edges(row.wkt)))
