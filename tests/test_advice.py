"""Tests for verdict reasons, borderline sites and planar versus geodesic nearest substations."""

import pytest

from sitesieve.functions.geodesy import with_geodesic_distance
from tests.support.geometry import box, polygon_wkt
from tests.support.world import assert_same_rows, get_executed_plan

NESTED_ZONES = [
    (1, "Outer", polygon_wkt(box(23, -30, 25, -28))),
    (2, "Inner", polygon_wkt(box(24, -29, 24.1, -28.9))),
]


def sites(*positions):
    return [
        (site_id, None, None, *position)
        for site_id, position in enumerate(positions, 1)
    ]


def test_verdict_reasons_returns_one_row_per_site_and_reason(made_up):
    env = made_up(
        candidate_sites=sites(
            (24.05, -28.95), (24.99, -29.0), (25.1, -29.0), (27.0, -29.0), (None, 3.0)
        ),
        exclusion_zones=[*NESTED_ZONES, (3, "Copy", NESTED_ZONES[1][2])],
        substations=[(7, None, 25.05, -29.0)],
    )
    assert_same_rows(
        [
            (site_id, verdict[:6], *reason)
            for site_id, verdict, *reason, _ in env.run("verdict_reasons").rows
        ],
        [
            *((1, "REJECT", "zone", zone_id, None) for zone_id in (1, 2, 3)),
            (1, "REJECT", "no_grid", None, 7),
            (2, "REJECT", "zone", 1, None),
            (4, "REVIEW", "no_grid", None, 7),
            (5, "REVIEW", "unlocated", None, None),
        ],
    )


def test_borderline_sites_ignores_boundaries_deep_inside_another_zone(made_up):
    near_inner_edge = [(23.9995, -28.95), (24.0005, -28.95)]
    near_outer_edge = [(22.9995, -29.0), (23.0005, -29.0)]
    env = made_up(
        candidate_sites=sites(*near_inner_edge, *near_outer_edge),
        exclusion_zones=NESTED_ZONES,
    )
    assert sorted(row.site_id for row in env.run("borderline_sites").rows) == [3, 4]


@pytest.mark.job("nearest_substation_geodesic")
def test_geodesic_nearest_is_never_further_than_planar_nearest(rows):
    assert all(row.distance_m <= row.planar_pick_m for row in rows)
    assert all(row.distance_m == row.planar_pick_m for row in rows if not row.differs)


@pytest.mark.parametrize(
    ("degrees", "needs_python"), [(1, False), (159, False), (170, True)]
)
def test_python_udf_is_only_used_for_distant_pairs(spark, degrees, needs_python):
    pairs_df = spark.range(degrees + 1).selectExpr(
        "(0D AS x, 0D AS y) AS a", "(double(id) AS x, 0D AS y) AS b"
    )
    distances_df = with_geodesic_distance(pairs_df, "a", "b")
    assert ("Python" in get_executed_plan(distances_df)) == needs_python
    equator_distances = [111_319.490793 * lon for lon in range(degrees + 1)]
    assert sorted(row.distance_m for row in distances_df.collect()) == pytest.approx(
        equator_distances, abs=1e-3
    )
