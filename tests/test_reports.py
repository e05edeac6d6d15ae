"""Test report contents and sort order on a few sites with known results (FIXTURES.md, section 2)."""

import pytest

from sitesieve.plans import reports
from sitesieve.sources.layers import point_layer, polygon_layer
from tests.support.geometry import box, polygon_wkt
from tests.support.world import collect_rows

PASS = "PASS - screenable"
REJECT = "REJECT - protected land"
REVIEW = "REVIEW - no grid within 30 km"


def make_sites(spark, *rows):
    return point_layer(
        spark.createDataFrame(
            rows, "site_id long, site string, tech string, lon double, lat double"
        )
    )


def make_substations(spark, *rows):
    return point_layer(
        spark.createDataFrame(
            rows, "substation_id long, substation string, lon double, lat double"
        )
    )


@pytest.fixture
def sites(spark):
    """Return sites with fictional names, located at towns in the Northern Cape."""
    return make_sites(
        spark,
        (1, "River", "solar", 21.256, -28.448),
        (2, "mine", "solar", 24.762, -28.741),
        (3, "Plain", "solar", 22.748, -29.664),
        (4, "Falls", "solar", 20.480, -28.400),
        (5, "Junction", "wind", 24.012, -30.649),
        (6, None, "wind", 17.886, -29.665),
    )


@pytest.fixture
def substations(spark):
    return make_substations(
        spark,
        (1, "West", 21.230, -28.460),
        (2, "South", 23.990, -30.640),
        (3, "East", 24.770, -28.730),
    )


@pytest.fixture
def zones(spark):
    return polygon_layer(
        spark.createDataFrame(
            [(1, "Park", polygon_wkt(box(20, -28.8, 21, -28)))],
            ["zone_id", "exclusion_zone", "wkt"],
        )
    )


def test_screening_report_is_sorted_by_verdict_and_name(
    spark, sites, substations, zones
):
    municipality_rows = [
        (1, "Karoo", polygon_wkt(box(22, -31, 24.5, -29))),
        (2, "Gorge", polygon_wkt(box(20, -29, 21, -28))),
    ]
    municipalities_df = polygon_layer(
        spark.createDataFrame(municipality_rows, ["gid", "municipality", "wkt"])
    )
    report_df = reports.in_report_order(
        reports.build_screening_report(sites, substations, zones, municipalities_df)
    )
    assert collect_rows(report_df.select("site", "municipality", "verdict")) == [
        ("Junction", "Karoo", PASS),
        ("mine", None, PASS),
        ("River", None, PASS),
        ("Falls", "Gorge", REJECT),
        ("Plain", "Karoo", REVIEW),
        (None, None, REVIEW),
    ]


def test_radius_appears_in_flag_column_name_and_verdict(sites, substations, zones):
    rows = collect_rows(reports.site_verdicts(sites, substations, zones, radius_m=2500))
    assert [row.site_id for row in rows if row.grid_within_2_5km] == [5, 2]
    assert rows[-1].verdict == "REVIEW - no grid within 2.5 km"


def test_grid_pairs_are_sorted_by_site_name(sites, substations):
    pairs_df = reports.grid_pairs(sites, substations).select(
        "site", "substation", "distance_km"
    )
    assert collect_rows(pairs_df) == [
        ("Junction", "South", 2.3),
        ("mine", "East", 1.4),
        ("River", "West", 2.9),
    ]


def test_radius_filter_uses_unrounded_ellipsoidal_distance(spark):
    borderline_substations_df = make_substations(
        spark, (1, "29999.4 m", 21.0, -28.2707), (2, "30000.4 m", 21.305, -28.0)
    )
    pairs_df = reports.grid_pairs(
        make_sites(spark, (1, "", "", 21.0, -28.0)), borderline_substations_df
    )
    assert collect_rows(pairs_df.select("substation_id", "distance_km")) == [(1, 30.0)]


def test_nearest_substations_are_sorted_by_distance(sites, substations):
    nearest_df = reports.nearest_substation(sites, substations).select(
        "site_id", "substation_id", "distance_km"
    )
    assert collect_rows(nearest_df) == [
        (2, 3, 1.4),
        (5, 2, 2.3),
        (1, 1, 2.9),
        (4, 1, 73.8),
        (3, 2, 161.3),
        (6, 1, 351.9),
    ]


def test_nearest_substation_is_ranked_in_degrees_not_metres(spark):
    candidates_df = make_substations(
        spark,
        (1, "96.5 km", 23.0, -30.0),
        (2, "105.3 km", 22.0, -30.95),
        (0, "lost", None, None),
    )
    nearest_df = reports.nearest_substation(
        make_sites(spark, (1, "", "", None, 0.0), (2, "", "", 22.0, -30.0)),
        candidates_df,
    )
    assert collect_rows(
        nearest_df.select("site_id", "substation_id", "distance_km")
    ) == [(2, 2, 105.3), (1, 0, None)]


def test_nearest_falls_back_to_lowest_id_when_no_substation_has_valid_coordinates(
    spark, sites
):
    nearest_df = reports.nearest_substation(
        sites, make_substations(spark, (9, "b", None, None), (4, None, 500.0, 0.0))
    )
    assert (
        collect_rows(
            nearest_df.select("substation_id", "nearest_substation", "distance_km")
        )
        == [(4, None, None)] * 6
    )


def test_named_pair_distance_returns_three_distance_metrics(sites, substations):
    assert collect_rows(
        reports.named_pair_distance(sites, substations, "River", "West")
    ) == [(1, 1, 0.0286, 2873.0, 2871.8)]


def test_named_pair_distance_is_null_for_duplicate_or_unknown_name(sites, substations):
    assert collect_rows(
        reports.named_pair_distance(sites.union(sites), substations, "River", "west")
    ) == [(2, 0, None, None, None)]
