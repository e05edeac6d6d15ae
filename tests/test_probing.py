"""Test the results, physical plans and skew handling of each cell index join type, using synthetic layers."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sitesieve.functions.geometry import point
from sitesieve.functions.grids import SHARED_GRID
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.probing import Probe
from sitesieve.plans.screen import SiteScreener
from sitesieve.sources.layers import point_layer, polygon_layer
from tests.support import geometry
from tests.support.geometry import box, polygon_wkt
from tests.support.world import (
    JOBS,
    assert_same_rows,
    collect_rows,
    get_executed_plan,
    clone_session,
    write_table,
    write_tables,
)


def make_polygon_layer(spark, rings, id_col="gid"):
    rows = [(row_id, polygon_wkt(ring)) for row_id, ring in enumerate(rings, 1)]
    return polygon_layer(spark.createDataFrame(rows, f"{id_col} long, wkt string"))


def points(spark, coordinates, id_col="site_id"):
    rows = [(row_id, *lon_lat) for row_id, lon_lat in enumerate(coordinates, 1)]
    return point_layer(
        spark.createDataFrame(rows, f"{id_col} long, lon double, lat double")
    )


def make_screen(spark):
    substations = points(spark, [(0.5, 0.5)], "substation_id")
    return SiteScreener(
        substations,
        make_polygon_layer(spark, [box(0, 0, 0.2, 0.2)], "zone_id"),
        make_polygon_layer(spark, [box(0, 0, 1, 1)]),
    )


def test_each_join_type_returns_expected_rows(either_way):
    index = PolygonIndex(
        make_polygon_layer(
            either_way, [box(0, 0, 2, 2), box(1, 1, 3, 3), box(1, 1, 3, 3)]
        )
    )
    probe = Probe(
        points(either_way, [(0.5, 0.5), (1.5, 1.5), (3.0, 2.0), (None, 1.0)]), "site_id"
    )

    def assert_join_result(joined, columns, expected):
        assert_same_rows(
            collect_rows(joined.rows.select("site_id", *columns)), expected
        )

    matched_rows = [(1, 1), (2, 1), (2, 2), (2, 3)]
    unmatched_rows = [(3, None), (4, None)]
    assert_join_result(probe.join(index), ["gid"], matched_rows)
    assert_join_result(
        probe.join(index, "left"), ["gid"], matched_rows + unmatched_rows
    )
    assert_join_result(
        probe.best(index, ["gid"]), ["gid"], [(1, 1), (2, 1), *unmatched_rows]
    )
    assert_join_result(
        probe.best(index, ["gid"], "inner", highest=True), ["gid"], [(1, 1), (2, 3)]
    )
    assert_join_result(
        probe.flag("held", index),
        ["held"],
        [(1, True), (2, True), (3, False), (4, False)],
    )
    assert_join_result(probe.matched(index), [], [(1,), (2,)])
    assert_join_result(probe.unmatched(index), [], [(3,), (4,)])
    assert probe.flag("held", index).best(index, ["gid"]).rows.columns == [
        "site_id",
        "geom",
        "held",
        "gid",
    ]


def test_small_layers_are_broadcast_without_shuffling_sites(spark):
    plan = get_executed_plan(
        make_screen(spark).placed_verdicts(points(spark, [(0.1, 0.1)]))
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in plan


def test_sites_are_shuffled_once_for_all_large_layers(shuffling):
    plan = get_executed_plan(
        make_screen(shuffling).placed_verdicts(points(shuffling, [(0.1, 0.1)]))
    )
    assert plan.count("SortMergeJoin") == 4
    assert plan.count("Exchange hashpartitioning(_join") == 1


@pytest.mark.parametrize(
    "job", ["grid_pairs", "top1_per_row", "distance_three_ways", "site_slope"]
)
def test_join_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys, job):
    write_tables(tmp_path, substations=[(1, None, 24.0, -29.0)])
    # With one file per core the sites are not repartitioned, so the scan and joins share one generated method.
    for site_id in range(spark.sparkContext.defaultParallelism):
        file_path = tmp_path / "candidate_sites.parquet" / f"{site_id}.parquet"
        write_table(file_path, "candidate_sites", [(site_id, None, None, 24.1, -29.0)])
    JOBS[job](
        clone_session(spark, {"spark.sql.adaptive.enabled": "false"}), str(tmp_path)
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_colocated_and_null_geometry_sites_are_spread_across_partitions(shuffling):
    session = clone_session(
        shuffling,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "6"},
    )
    verdicts_df = make_screen(session).verdicts(
        points(session, [(0.4, 0.4), (None, None), (0.9, 0.9)] * 600)
    )
    partition_counts = Counter(
        collect_rows(
            verdicts_df.select(
                "geom.x", "verdict", F.spark_partition_id().alias("task")
            )
        )
    )
    assert partition_counts.total() == 1800
    assert max(partition_counts.values()) < 200


def test_rejects_points_with_mismatched_srid(spark):
    utm_sites_df = spark.range(1).select(
        F.col("id").alias("site_id"),
        point(F.lit(5e5), F.col("id"), 32734).alias("geom"),
    )
    with pytest.raises(SparkRuntimeException, match="found 32734"):
        make_screen(spark).verdicts(utm_sites_df).collect()


@pytest.mark.parametrize(("radius", "refinement"), [(0.0005, 1), (0.3, 0), (80, -1)])
def test_grid_resolution_adapts_to_detailed_polygons_with_exact_results(
    spark, radius, refinement
):
    rng = np.random.default_rng(1)
    vertices = (
        radius * rng.uniform(0.6, 1, 900) * np.exp(2j * np.pi * np.arange(900) / 900)
    )
    ring = np.column_stack([vertices.real, vertices.imag])[[*range(900), 0]]
    points_at_vertex_latitudes = ring * [0.8, 1]
    coordinates = np.vstack(
        [rng.uniform(-radius, radius, (1500, 2)), ring, points_at_vertex_latitudes]
    )

    index = PolygonIndex(make_polygon_layer(spark, [ring.tolist()]))
    assert (
        np.sign(index.grid.cells_per_degree - SHARED_GRID.cells_per_degree)
        == refinement
    )
    actual = collect_rows(
        index.containing(points(spark, coordinates.tolist()), "site_id").select(
            "site_id"
        )
    )
    is_inside = geometry.points_in_polygon(
        geometry.extract_edges(polygon_wkt(ring.tolist())), *coordinates.T
    )
    assert (
        sorted(site_id for (site_id,) in actual)
        == (np.flatnonzero(is_inside) + 1).tolist()
    )
