"""Test the spatial operators against brute-force results, using point distributions that stress their grid indexes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitesieve.functions.metrics import PLANAR
from sitesieve.operators import neighbours
from sitesieve.operators.boxes import BoxIndex
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.hubs import assign_hubs
from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.probing import Probe
from sitesieve.operators.proximity import NearestNeighbourIndex, RadiusIndex
from sitesieve.operators.selection import select_spaced_points
from sitesieve.operators.siting import select_max_coverage_cells
from sitesieve.operators.spacing import find_nearest_neighbours
from sitesieve.sources.layers import point_layer, polygon_layer
from tests.support import geometry, sequential
from tests.support.geometry import Points, box, polygon_wkt
from tests.support.world import assert_same_rows, collect_rows, clone_session


def make_random_points(seed, *clusters):
    """Generate random points with shuffled ids. Each cluster is (longitude, latitude, spread in degrees, count)."""
    rng = np.random.default_rng(seed)
    lon, lat = np.concatenate(
        [
            rng.uniform(-spread, spread, (count, 2)) + centre
            for *centre, spread, count in clusters
        ]
    ).T
    lon = np.where(np.abs(lat) > 90, lon + 180, lon)
    lat = np.where(np.abs(lat) > 90, np.sign(lat) * 180 - lat, lat)
    return Points(zip(rng.permutation(len(lon)).tolist(), (lon + 180) % 360 - 180, lat))


def layer(spark, points, key="id"):
    rows = list(zip(points.ids, points.lon.tolist(), points.lat.tolist()))
    return point_layer(
        spark.createDataFrame(rows, f"{key} long, lon double, lat double")
    )


GLOBAL_CLUSTERS = [
    (24, -29, 1, 60),
    (180, 60, 0.6, 40),
    (0, 0, 0.5, 30),
    (0, 90, 0.4, 30),
    (90, -90, 0.4, 30),
    (5, 5, 0, 3),
]


@pytest.mark.parametrize(
    ("radius_m", "cells_per_radius"),
    [(0, 2), (30_000, 0.3), (30_000, 5), (7_000_000, 2)],
)
def test_radius_join_finds_each_pair_once(spark, radius_m, cells_per_radius):
    points = make_random_points(1, *GLOBAL_CLUSTERS)
    targets = make_random_points(2, *GLOBAL_CLUSTERS)
    index = RadiusIndex(layer(spark, targets, "target"), radius_m, cells_per_radius)
    actual_df = index.pairs(layer(spark, points), "id").select(
        "id", "target", "distance_m"
    )
    assert_same_rows(
        collect_rows(actual_df),
        zip(*(column.tolist() for column in points.pairs(radius_m, targets))),
    )


def nearest_by_brute_force(points, targets, count, distance_fn):
    distances = distance_fn(
        points.lon[:, None], points.lat[:, None], targets.lon, targets.lat
    )
    nearest_indices = np.argsort(distances, axis=1, kind="stable")[:, :count].tolist()
    return [
        (point, rank, target)
        for point, row in enumerate(nearest_indices)
        for rank, target in enumerate(row, 1)
    ]


def test_nearest_join_is_exact_for_distant_points_and_dense_clusters(spark):
    points = make_random_points(
        3, (24.03, -29.03, 0.004, 900), (0, 0, 80, 60), (180, 0, 1, 20)
    )
    targets = make_random_points(
        4,
        (24.03, -29.03, 0.004, 600),
        (24.03, -29.03, 0, 40),
        (20, -25, 5, 50),
        (179, 0, 0.5, 4),
    )
    sites_df = layer(spark, points)
    stations_df = layer(spark, targets, "target")
    expected_geodesic = nearest_by_brute_force(points, targets, 3, geometry.geodesic)
    assert_same_rows(
        collect_rows(
            nearest_join(sites_df, "id", stations_df, "target", 3).select(
                "id", "rank", "target"
            )
        ),
        expected_geodesic,
    )

    expected_planar = nearest_by_brute_force(
        points, targets, 1, lambda x1, y1, x2, y2: np.hypot(x1 - x2, y1 - y2)
    )
    actual_df = nearest_join(sites_df, "id", stations_df, "target", metric=PLANAR)
    assert_same_rows(
        collect_rows(actual_df.select("id", "rank", "target")), expected_planar
    )

    matched_df = (
        Probe(sites_df, "id")
        .matched(NearestNeighbourIndex(stations_df, "target", 30_000))
        .rows.select("id")
    )
    assert sorted(key for (key,) in collect_rows(matched_df)) == sorted(
        set(points.pairs(30_000, targets)[0])
    )


@pytest.mark.parametrize(
    ("radius_m", "count"), [(30_000, 1), (60_000, 2), (900_000, 1)]
)
def test_nearest_within_radius_handles_poles_and_antimeridian(spark, radius_m, count):
    points = make_random_points(12, *GLOBAL_CLUSTERS)
    targets = make_random_points(13, *GLOBAL_CLUSTERS)
    pairs_in_range = set(zip(*points.pairs(radius_m, targets)[:2]))
    nearest = nearest_by_brute_force(points, targets, count, geometry.geodesic)
    index = NearestNeighbourIndex(
        layer(spark, targets, "target"), "target", radius_m, count
    )
    actual_df = index.nearest(Probe(layer(spark, points), "id"))
    expected = [
        (point, rank, target)
        for point, rank, target in nearest
        if (point, target) in pairs_in_range
    ]
    assert_same_rows(collect_rows(actual_df.select("id", "rank", "target")), expected)


def test_siting_expands_search_when_all_initial_candidates_are_in_one_cluster(spark):
    points = make_random_points(
        14, (24, -29, 0.15, 1500), (30, -20, 0.1, 20), (31, -25, 0.1, 10)
    )
    selected_df = select_max_coverage_cells(
        layer(spark, points), "id", 30_000, picks=2, cells_per_degree=64
    )
    assert_same_rows(
        collect_rows(selected_df), sequential.siting(points, 30_000, 2, 64)
    )


def test_containment_is_exact_for_lattice_points_in_self_intersecting_polygons(
    either_way,
):
    rng = np.random.default_rng(5)
    wkts = []
    for size in [4, 4, 8, 8, 16, 16, 64, 512]:
        shell, hole = (
            (rng.integers(-size, size, (num_vertices, 2)) / 16).tolist()
            for num_vertices in (rng.integers(3, 60), 4)
        )
        wkts += [
            polygon_wkt([*shell, shell[0]], [*hole, hole[0]]),
            polygon_wkt([*shell, shell[0]][::-1]),
        ]
    lattice = Points(
        (i, *position)
        for i, position in enumerate(
            (np.indices((65, 65)).reshape(2, -1).T / 32 - 1).tolist()
        )
    )
    index = PolygonIndex(
        polygon_layer(
            either_way.createDataFrame(list(enumerate(wkts)), "shape long, wkt string")
        )
    )
    inside = [
        geometry.points_in_polygon(
            geometry.extract_edges(wkt), lattice.lon, lattice.lat
        )
        for wkt in wkts
    ]
    assert_same_rows(
        collect_rows(
            index.containing(layer(either_way, lattice), "id").select("shape", "id")
        ),
        np.argwhere(inside).tolist(),
    )


def test_covering_flags_boundary_points_and_excludes_holes(spark):
    index = PolygonIndex(
        polygon_layer(
            spark.createDataFrame(
                [(1, polygon_wkt(box(0, 0, 4, 4), box(1, 1, 3, 3)))], ["shape", "wkt"]
            )
        )
    )
    points_df = layer(
        spark,
        Points([(1, 0.5, 1), (2, 2, 2), (3, 1, 2), (4, 4, 4), (5, 2, 0), (6, 5, 0)]),
    )
    assert sorted(
        collect_rows(index.covering(points_df, "id").select("id", "on_ring"))
    ) == [
        (1, False),
        (3, True),
        (4, True),
        (5, True),
    ]


def test_box_join_finds_each_intersecting_pair_once_for_any_box_size(either_way):
    rng = np.random.default_rng(6)
    min_corners = rng.integers(-40, 40, (150, 2)) / 16
    bounds = np.hstack(
        [min_corners, min_corners + rng.choice([0, 1 / 16, 0.5, 3, 70], (150, 2))]
    )
    boxes_df = either_way.createDataFrame(
        [(i, *row) for i, row in enumerate(bounds.tolist())],
        ["id", "xmin", "ymin", "xmax", "ymax"],
    )
    intersects = np.all(
        (bounds[:, None, :2] <= bounds[:, 2:]) & (bounds[:, :2] <= bounds[:, None, 2:]),
        axis=2,
    )
    actual_df = (
        BoxIndex(boxes_df, finest=0)
        .meeting(boxes_df, "id")
        .selectExpr("probe.id AS a", "found.id AS b")
    )
    assert_same_rows(collect_rows(actual_df), np.argwhere(intersects).tolist())
    unique_pairs_df = (
        BoxIndex(boxes_df)
        .pairs(["id"])
        .selectExpr(
            "least(probe.id, found.id) AS a", "greatest(probe.id, found.id) AS b"
        )
    )
    assert_same_rows(
        collect_rows(unique_pairs_df), np.argwhere(np.triu(intersects)).tolist()
    )


def test_dense_clusters_merge_only_if_a_point_pair_is_within_distance(spark):
    clusters = [
        (24 + row / 10 + side * gap, -29 + side * gap, 0.0001, 60)
        for row, gap in enumerate(np.linspace(0.00183, 0.0019, 8))
        for side in (0, 1)
    ]
    points = make_random_points(7, *clusters, (180, 0, 0.004, 25), (0, 90, 0.003, 10))
    expected = sequential.clusters(points, 250)
    assert {60, 120} <= {size for *_, size in expected}
    assert_same_rows(
        collect_rows(neighbours.cluster_by_distance(layer(spark, points), "id", 250)),
        expected,
    )


@pytest.mark.parametrize(
    "spots",
    [
        [(1, 2, 0, 1)],
        [(-100, 40, 0, 1), (70, -20, 0, 1)],
        [*GLOBAL_CLUSTERS, (24, -29, 1e-5, 300)],
    ],
)
def test_nearest_neighbours_match_brute_force(spark, spots):
    points = make_random_points(8, *spots)
    sequential.assert_nearest_neighbours(
        collect_rows(find_nearest_neighbours(layer(spark, points), "id")), points
    )


def test_neighbour_counts_handle_dense_clusters_poles_and_antimeridian(spark):
    points = make_random_points(
        9,
        (24, -29, 0.012, 1200),
        (180, 50, 0.012, 300),
        (0, -90, 0.012, 200),
        (60, -90, 0.012, 100),
    )
    sequential.assert_neighbour_counts(
        collect_rows(neighbours.count_neighbours(layer(spark, points), "id", 1000, 50)),
        points,
        950,
        1050,
    )


def test_spaced_selection_handles_a_chain_across_many_tiles_and_a_dense_cluster(spark):
    clustered = make_random_points(10, (180, 10, 0.007, 1500), (0, 90, 0.02, 60))
    chain = [
        (-1000 + step, (179.5 + step * 0.003 + 180) % 360 - 180, 10.0)
        for step in range(330)
    ]
    points = Points([*zip(clustered.ids, clustered.lon, clustered.lat), *chain])
    assert_same_rows(
        collect_rows(select_spaced_points(layer(spark, points), "id", 500)),
        sequential.spaced_selection(points, 500),
    )


def test_finds_nearest_neighbours_separated_by_a_dense_cluster_in_every_sort_order(
    spark,
):
    points = make_random_points(15, (24, -29, 0.0002, 1500), (24, -29, 0.02, 150))
    sequential.assert_nearest_neighbours(
        collect_rows(find_nearest_neighbours(layer(spark, points), "id")), points
    )


@pytest.mark.parametrize(
    "spots",
    [
        [(1, 2, 0, 5), (3, 4, 0, 1)],
        [(1, 2, 1e-6, 30)],
        [(0, 0, 0, 400), *GLOBAL_CLUSTERS],
    ],
)
def test_hub_assignment_converges_with_no_empty_hubs(spark, spots):
    points = make_random_points(11, *spots)
    sequential.assert_hubs_converged(
        collect_rows(assign_hubs(layer(spark, points), "id", 8)), points, 8
    )


def test_nearest_neighbour_index_refines_only_dense_cells(either_way):
    dense_cluster = (24.03, -29.03, 0.01, 5000)
    sparse_cluster = (26, -27, 1.5, 40)
    points = make_random_points(
        16, (24.03, -29.03, 0.012, 150), (24.03, -29.03, 0.4, 150), sparse_cluster
    )
    targets = make_random_points(17, dense_cluster, sparse_cluster)
    probe = Probe(layer(either_way, points), "id")
    index = NearestNeighbourIndex(
        layer(either_way, targets, "target"), "target", 30_000
    )
    pairs_in_range = set(zip(*points.pairs(30_000, targets)[:2]))
    nearest = nearest_by_brute_force(points, targets, 1, geometry.geodesic)
    expected = [
        (point, target)
        for point, _, target in nearest
        if (point, target) in pairs_in_range
    ]
    assert_same_rows(
        collect_rows(
            probe.best(index, index.order, "inner").rows.select("id", "target")
        ),
        expected,
    )
    assert_same_rows(
        collect_rows(probe.matched(index).rows.select("id")),
        [(point,) for point, _ in expected],
    )

    refined_index = index.suited_to(probe.rows, any_match=False)
    assert (
        refined_index.table.rows.groupBy("cell").count().agg(F.max("count")).first()[0]
        <= 256
    )
    rekeyed_df = refined_index.keyed(probe.rows, "id").where(
        F.col("cell") != index.grid.cell("geom")
    )
    assert (
        150
        <= rekeyed_df.count()
        == rekeyed_df.where("geom.x < 24.5 AND geom.y < -28.5").count()
    )
    assert index.suited_to(probe.rows, any_match=True).layout == index.grid.name


def test_nearest_join_is_exact_for_globally_distributed_points(spark):
    points = make_random_points(18, (-90, 0, 89, 700), (90, 0, 89, 700))
    targets = make_random_points(19, (0, 0, 89, 150), (170, 20, 0.3, 300))
    actual_df = nearest_join(
        layer(spark, points), "id", layer(spark, targets, "target"), "target", 2
    )
    expected = nearest_by_brute_force(points, targets, 2, geometry.geodesic)
    assert_same_rows(collect_rows(actual_df.select("id", "rank", "target")), expected)


def test_pairs_in_a_skewed_cell_are_spread_across_partitions(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "24"})
    points_df = layer(session, make_random_points(20, (24.015, -28.995, 0.004, 4000)))
    pairs_df = neighbours._pair_downsampled_points(points_df, 2000, cell_m=20_000)
    partition_counts = collect_rows(
        pairs_df.groupBy(F.spark_partition_id(), "cell").agg(
            F.count("*").alias("pairs")
        )
    )
    assert len({row.cell for row in partition_counts}) == 1
    assert (
        max(row.pairs for row in partition_counts)
        < sum(row.pairs for row in partition_counts) / 3
        == 4000**2 / 3
    )
