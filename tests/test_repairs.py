"""Test the zone and boundary topology repair jobs on deliberately invalid synthetic geometries."""

import numpy as np
import pytest

from tests.support import geometry
from tests.support.geometry import (
    box,
    common_area,
    extract_edges,
    polygon_wkt,
    extract_rings,
)
from tests.support.world import assert_same_rows, collect_rows


def municipalities(*geometries):
    return [(gid, *[None] * 11, parts) for gid, parts in enumerate(geometries, 1)]


def test_unambiguous_repairs_are_stored_and_guesses_are_quarantined(made_up):
    square = box(24.0, -29.0, 24.1, -28.9)
    utm_ring = box(500_000, 6_800_000, 500_500, 6_800_400)
    lonlat_by_srid = {
        srid: np.column_stack(geometry.utm_to_lonlat(*np.transpose(utm_ring), srid))
        for srid in (32734, 32735)
    }
    cases = [
        (polygon_wkt(square), 32735, "intact", square),
        (polygon_wkt(square[:-1]), None, "repaired", square),
        (polygon_wkt(utm_ring), 32734, "repaired", lonlat_by_srid[32734]),
        (polygon_wkt(utm_ring), 4326, "guessed", lonlat_by_srid[32735]),
        (
            "POLYGON((24 -29, 24.1 -29, 24.1 -28.9, 24 -2",
            4326,
            "guessed",
            [*square[:3], square[0]],
        ),
        (
            "POLYGON((24 -29, 24.1 -29, 24.1 -28.9, smudge, 24 -29))",
            4326,
            "guessed",
            [*square[:3], square[0]],
        ),
        (
            polygon_wkt(square).replace("POLYGON(", "LINESTRING")[:-1],
            0,
            "guessed",
            square,
        ),
        ("outline to follow", 4326, "unrepairable", None),
    ]
    env = made_up(
        exclusion_zones=[
            (zone_id, None, case[0]) for zone_id, case in enumerate(cases)
        ],
        zone_systems=[(zone_id, case[1]) for zone_id, case in enumerate(cases)],
    )
    rows = sorted(env.run("zone_repair").rows)
    store = env.store("zone_repair")
    stored_zones = sorted(
        collect_rows(store.layer("exclusion_zones").read()), key=lambda zone: zone.id
    )
    for (*_, status, ring), row, zone in zip(cases, rows, stored_zones, strict=True):
        assert row.status == status
        assert (
            row.wkt is None
            if ring is None
            else np.allclose(extract_rings(row.wkt), [ring], rtol=0, atol=1e-9)
        )
        assert (
            np.array_equal(extract_rings(zone.geom["parts"]), extract_rings(row.wkt))
            if row.zone_id < 3
            else zone.geom is None
        )
    quarantined_df = (
        store.quarantine("zone_outlines")
        .read()
        .select("zone_id", "wkt", "status", "suggestion")
    )
    expected_quarantined = [
        (row.zone_id, cases[row.zone_id][0], row.status, row.wkt) for row in rows[3:]
    ]
    assert_same_rows(collect_rows(quarantined_df), expected_quarantined)


def test_gap_of_any_size_is_merged_by_longest_shared_border_and_lake_is_reported(
    made_up,
):
    lake = box(0.2, 0.2, 0.7, 0.7)
    south = [box(0, 0, 5, 1), lake]
    north = [[(0, 3), (2, 3), (2, 4), (0, 4), (0, 3)]]
    west = [box(0, 1, 1, 3)]
    east = [[(4, 1), (5, 1), (5, 4), (2, 4), (2, 3), (4, 3), (4, 1)]]
    env = made_up(municipalities=municipalities([south], [north], [west], [east]))
    rows = env.run("boundary_topology_repair").rows
    assert_same_rows(
        [
            (row.gid, row.status, row.gained_sq_degrees, row.area_sq_degrees)
            for row in rows
        ],
        [
            (1, "unchanged", 0.0, 4.75),
            (2, "unchanged", 0.0, 2.0),
            (3, "unchanged", 0.0, 2.0),
            (4, "extended", 6.0, 11.0),
            (None, "lake", None, 0.25),
        ],
    )
    repaired_df = (
        env.store("boundary_topology_repair").layer("repaired_municipalities").read()
    )
    geom_by_gid = {row.gid: row.geom for row in collect_rows(repaired_df)}
    assert common_area(
        extract_edges(geom_by_gid[4]["parts"]),
        extract_edges(polygon_wkt(box(1, 1, 4, 3))),
    ) == pytest.approx(6)


def test_land_mask_adds_shores_dry_lakes_and_islands_but_excludes_water(made_up):
    shrunk_lake = box(0.25, 0.25, 0.75, 0.75)
    dry_lake = box(1.25, 0.25, 1.75, 0.75)
    mask_polygons = [
        [box(0, 0, 1, 1), box(0.25, 0.25, 0.5, 0.5)],
        [box(1, 0, 3.5, 1)],
        [box(-2, 0, -1.5, 0.5)],
    ]
    env = made_up(
        municipalities=municipalities(
            [[box(0, 0, 1, 1), shrunk_lake]], [[box(1, 0, 2, 1), dry_lake]]
        ),
        land_mask=[
            (mask_id, polygon_wkt(*rings))
            for mask_id, rings in enumerate(mask_polygons)
        ]
        + [(9, "unreadable")],
    )
    actual = [
        (row.gid, row.status, row.area_sq_degrees)
        for row in env.run("boundary_topology_repair").rows
    ]
    assert_same_rows(
        actual,
        [
            (1, "extended", 1 - 1 / 16 + 1 / 4),
            (2, "extended", 2.5),
            (None, "water", 1 / 16),
        ],
    )
