"""Tests for distance, projection, WKT and rounding functions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sitesieve.functions import geodesy, utm, wkt
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.trapezoids import intersection_trapezoids
from sitesieve.functions.values import case_insensitive_sort_keys, round_half_away
from sitesieve.operators.nearest import GEODESIC
from sitesieve.operators.ordering import sort_globally
from sitesieve.sources.layers import checked_polygons
from tests.support import geometry
from tests.support.geometry import box, polygon_wkt
from tests.support.world import collect_rows

LONGITUDES = st.floats(-180, 180)
LATITUDES = st.floats(-90, 90)


def measure(spark, pairs):
    df = spark.createDataFrame(
        [(i, *map(float, pair)) for i, pair in enumerate(pairs)],
        ["at", "a", "b", "c", "d"],
    )
    points_df = df.select(
        "at", point(df.a, df.b).alias("start"), point(df.c, df.d).alias("end")
    )
    distances_df = geodesy.with_geodesic_distance(
        points_df.withColumn(
            "in_python", geodesy.geodesic_distance(points_df.start, points_df.end)
        ),
        "start",
        "end",
    )
    rows = sorted(
        collect_rows(distances_df.where("distance_m >= 0").drop("start", "end"))
    )
    assert [row.distance_m for row in rows] == pytest.approx(
        [row.in_python for row in rows], abs=1e-6
    )
    return [row.distance_m for row in rows]


def test_known_geodesics(spark):
    expected = {
        (21, -28, 21, -28.2707): 29999.417,
        (21, -28, 21.305, -28): 30000.362,
        (179.9, -17, -179.9, -17): 21297.165,
        (0, 89.9, 180, 89.9): 22338.796,
        (0, 0, 1, 0): 111319.491,
        (0, 0, 100, 0): 11131949.079,
        (0, 0, 180, 0): 20003931.459,
        (0, -90, 0, 90): 20003931.459,
        (0, -30, 179.8, 29.9): 19989832.828,
    }
    assert measure(spark, expected) == pytest.approx(list(expected.values()), abs=1e-3)


def test_coincident_points_have_zero_distance(spark):
    assert measure(
        spark, [(24.1, -29.3, 24.1, -29.3), (180, -17, -180, -17), (0, 0, 0, 0)]
    ) == [0, 0, 0]


def test_geodesics_match_iterative_method_at_all_distances(spark):
    rng = np.random.default_rng(1)
    starts = rng.uniform([-180, -90], [180, 90], (3000, 2))
    ends = np.clip(
        starts + rng.uniform(-1, 1, (3000, 2)) * 10 ** rng.uniform(-6, 2, (3000, 1)),
        [-180, -90],
        [180, 90],
    )
    assert measure(spark, np.hstack([starts, ends])) == pytest.approx(
        geometry.geodesic(*starts.T, *ends.T), abs=1e-4, rel=1e-11
    )


def test_long_geodesics_are_east_west_symmetric_at_poles_and_equator(spark):
    latitudes = [-90, -89.999, -45, -1e-9, 0, 1e-7, 3, 24, 90]
    pairs = np.array(
        [
            (0, a, lon, b)
            for a in latitudes
            for b in latitudes
            for lon in (0, 2, 90, 159, 161, 180)
        ]
    )
    lengths = np.reshape(
        measure(spark, np.vstack([pairs, pairs * [1, 1, -1, 1]])), (2, -1)
    )
    assert lengths[0].tolist() == lengths[1].tolist() and lengths.shape[1] == len(pairs)


@pytest.mark.parametrize("radius_m", [50, 30_000, 200_000])
def test_is_within_is_accurate_to_a_tenth_of_a_millimetre(spark, radius_m):
    rng = np.random.default_rng(4)
    lat = rng.uniform(-80, 80, 200)
    heading = np.exp(2j * np.pi * rng.random(200))
    target_m = radius_m + np.resize([-1e-4, 1e-4], 200)
    offset = heading * radius_m / 1e5
    for _ in range(30):
        offset *= target_m / geometry.geodesic(
            0 * lat, lat, offset.real, lat + offset.imag
        )
    pairs = np.column_stack([target_m, lat, offset.real, lat + offset.imag]).tolist()
    df = spark.createDataFrame(pairs, "wanted double, lat double, x double, y double")
    points_df = df.withColumns({"a": point(F.lit(0), df.lat), "b": point(df.x, df.y)})
    positions_df = points_df.withColumns(
        geodesy.position_columns("a", "a") | geodesy.position_columns("b", "b")
    )
    result_df = positions_df.select(
        "wanted",
        geodesy.is_within("a", "b", radius_m),
        geodesy.short_geodesic("a", "b"),
    )
    for expected_m, is_within, actual_m in collect_rows(result_df):
        assert (is_within, actual_m) == (
            expected_m < radius_m,
            pytest.approx(expected_m, abs=1e-4),
        )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(LONGITUDES, LATITUDES), min_size=3, max_size=3))
def test_long_geodesics_satisfy_triangle_inequality(vertices):
    lon, lat = np.transpose(vertices)
    next_lon, next_lat = np.roll(vertices, 1, axis=0).T
    sides = np.sort(geodesy.geodesic_lengths(lon - next_lon, lat, next_lat))
    assert 0 <= sides[0] and sides[2] <= sides[0] + sides[1] + 1e-3


def test_nearest_search_margin_covers_chord_and_geodesic_rank_differences():
    rng = np.random.default_rng(2)
    delta_lon = rng.uniform(0, 180, 100_000)
    lats = rng.uniform(-90, 90, (2, 100_000))
    reduced_lats = np.arctan((1 - geometry.FLATTENING) * np.tan(np.radians(lats)))
    r = geodesy.EQUATORIAL_RADIUS * np.cos(reduced_lats)
    z = geodesy.POLAR_RADIUS * np.sin(reduced_lats)
    chords = np.hypot(
        np.abs(r[0] - r[1] * np.exp(1j * np.radians(delta_lon))), z[0] - z[1]
    )
    chords_by_geodesic = chords[np.argsort(geodesy.geodesic_lengths(delta_lon, *lats))]
    assert np.all(
        np.maximum.accumulate(chords_by_geodesic)
        <= GEODESIC.widened(chords_by_geodesic)
    )


@pytest.mark.parametrize("srid", [32734, 32601])
def test_utm_projection_is_accurate_and_round_trips_far_from_central_meridian(
    spark, srid
):
    lon, lat = np.random.default_rng(3).uniform([-20, -80], [20, 84], (300, 2)).T
    lon = (lon + srid % 100 * 6 - 3) % 360 - 180
    df = spark.createDataFrame(
        list(zip(range(300), lon.tolist(), lat.tolist())), ["at", "lon", "lat"]
    )
    round_trip_df = utm.with_lonlat(
        utm.with_utm(df, "utm", point(df.lon, df.lat), srid), "back", F.col("utm")
    )
    actual = np.array(
        sorted(
            collect_rows(
                round_trip_df.select("at", "utm.x", "utm.y", "back.x", "back.y").toDF(
                    *"abcde"
                )
            )
        )
    )
    assert actual[:, 1:3] == pytest.approx(
        np.column_stack(geometry.utm(lon, lat, srid)), abs=1e-5
    )
    assert actual[:, 3:] == pytest.approx(np.column_stack([lon, lat]), abs=1e-10)
    assert utm.vertices_to_lonlat(actual[:, 1:3], srid) == pytest.approx(
        actual[:, 3:], abs=1e-12
    )


def test_converts_south_africa_extent_from_utm_35s_to_lonlat():
    corners = np.array(
        [
            [-534343.5477, 6122918.7859],
            [1091130.5808, 6122918.7859],
            [-534343.5477, 7550943.768],
        ]
    )
    (west, _), (east, _), (_, north) = utm.vertices_to_lonlat(corners, utm.UTM_35S)
    assert [west, east, north] == pytest.approx(
        [15.756999, 33.462579, -21.841920], abs=1e-6
    )


def test_polygon_wkt_validation_reports_first_error(spark):
    # Synthetic WKT, deliberately malformed.
    expected_statuses = {
        "\n pOlYgOn\t( ( 0 0,+1. 0 , .1e1\r\n1E0,-0.0 0 ) )\n": "ok",
        "POLYGON((0 0, 1 0, 1 1, 0 0)) x": "not_polygon",
        "POLYGON((0 0, 1 0, 1 1, 0 0),)": "not_polygon",
        "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))": "not_polygon",
        "POLYGON((0 0, NaN 0, 1 1, 0 0))": "not_polygon",
        "POLYGON((0 0, 1d 0, 1 1, 0 0))": "not_polygon",
        "POLYGON((0 0, 1 0, 1 1, 0 1), (0 0, 500 0, 0 0))": "short_ring",
        "POLYGON((0 0, 500 0, 1 1, 0 1))": "open_ring",
        "POLYGON((0 0, 1 0, 1 90.01, 0 0))": "out_of_range",
        None: "missing",
    }
    df = checked_polygons(
        spark.createDataFrame([(text,) for text in expected_statuses], "wkt string")
    )
    assert dict(collect_rows(df.select("wkt", "status"))) == expected_statuses


def test_large_polygon_round_trips_through_wkt(spark):
    ring = [(i / 1000, float(i % 2)) for i in range(1000, 101_000)]
    text = polygon_wkt([*ring, ring[0]], box(2.0, 2.0, 3.0, 3.0))
    df = checked_polygons(spark.createDataFrame([(text,)], "wkt string"))
    assert df.select(wkt.to_polygon_wkt(F.col("geom.parts"))).first()[0] == text


def test_round_half_away_matches_decimal_rounding(spark):
    cases = [
        (0.25, 1, 0.3),
        (-0.25, 1, -0.3),
        (1.4499999999999997, 1, 1.5),
        (1.005, 2, 1.01),
        (1.44999999, 1, 1.4),
    ]
    actual = (
        spark.range(1)
        .select(*(round_half_away(F.lit(value), places) for value, places, _ in cases))
        .first()
    )
    assert list(actual) == [expected for *_, expected in cases]


def test_names_sort_case_insensitively_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("Sand",), (None,), ("eThorn",), ("Ember",)], "name string"
    )
    assert [
        row.name
        for row in sort_globally(df, *case_insensitive_sort_keys("name")).collect()
    ] == ["Ember", "eThorn", "Sand", None]


def test_rejects_geometry_with_unexpected_srid(spark):
    layer = spark.range(1).select(
        point(F.lit(5e5), F.col("id"), utm.UTM_34S).alias("geom")
    )
    with pytest.raises(SparkRuntimeException, match="found 32734"):
        mapped(layer).collect()


ARBITRARY_RINGS = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 8)), min_size=3, max_size=9
)


@settings(deadline=None, database=None)
@given(ARBITRARY_RINGS, ARBITRARY_RINGS)
def test_trapezoids_sum_to_intersection_area_of_self_intersecting_rings(ring_a, ring_b):
    shapes = [
        geometry.extract_edges(polygon_wkt([*ring, ring[0]])) / 64
        for ring in (ring_a, ring_b)
    ]
    northward = [
        np.where(
            edges[:, [1]] < edges[:, [3]], edges, np.roll(edges, 2, axis=1)
        ).ravel()
        for edges in shapes
    ]
    expected = 0 if geometry.bboxes_disjoint(*shapes) else geometry.common_area(*shapes)
    trapezoids = intersection_trapezoids(
        np.zeros(2), np.ones(2), pa.array(northward), pa.array(northward[::-1])
    )
    assert np.bincount(trapezoids.row, trapezoids.areas, 2) == pytest.approx(
        [expected] * 2, abs=1e-14
    )
