"""Rebuild polygons from their edges.

Edges are noded (split wherever they cross or touch), so that each segment has a single owner on either side. A job
then assigns those owners, and the segments that separate different owners are chained into new rings. Only that
last step collects all edges of a feature into one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import planar, rings
from sitesieve.functions.batches import apply_in_slices
from sitesieve.functions.geometry import PARTS_TYPE, point, shape
from sitesieve.functions.planar import ENDPOINT_COLUMNS
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.crossings import find_candidate_edge_pairs
from sitesieve.operators.ordering import get_first_rows, with_unique_id
from sitesieve.operators.outlines import edges, to_undirected_edges
from sitesieve.runtime import checkpoint

# In degrees: the tolerance within which a vertex lies on an edge, and the side offset at which ownership is sampled.
_SNAP_TOLERANCE = 2.0**-39
_SIDE_OFFSET = 2.0**-35

# Most candidate pairs share an endpoint. Such edges can split each other only if they are collinear and not identical.
_MAY_SPLIT_SQL = f"""
    CASE int(a.x1 = b.x1 AND a.y1 = b.y1) + int(a.x1 = b.x2 AND a.y1 = b.y2)
       + int(a.x2 = b.x1 AND a.y2 = b.y1) + int(a.x2 = b.x2 AND a.y2 = b.y2)
        WHEN 0 THEN true
        WHEN 1 THEN abs((a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1)) <= {1000 * _SNAP_TOLERANCE}
    END
"""


def _xy_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _endpoints(line: Column) -> tuple[Column, Column]:
    return _xy_struct(line["x1"], line["y1"]), _xy_struct(line["x2"], line["y2"])


def _find_split_points(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the points where an edge is crossed by another edge or touched by its endpoint."""
    a, b = (
        planar.segment(
            F.least(*_endpoints(F.col(name))), F.greatest(*_endpoints(F.col(name)))
        )
        for name in "ab"
    )
    # Both edges must be split at exactly the same point, so compute it from the pair in canonical order.
    ordered = checkpoint(
        pairs.select(*group_cols, F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    )
    a, b, line, split_point = F.col("a"), F.col("b"), F.col("line"), F.col("cut")
    start_side = planar.side_of_line(b, a["x1"], a["y1"])
    end_side = planar.side_of_line(b, a["x2"], a["y2"])
    intersection = (
        a[f"{axis}1"]
        + start_side / (start_side - end_side) * (a[f"{axis}2"] - a[f"{axis}1"])
        for axis in "xy"
    )
    snapped = _xy_struct(
        *(F.rint(coord / _SNAP_TOLERANCE) * _SNAP_TOLERANCE for coord in intersection)
    )
    crossings = with_pushdown_barrier(
        ordered.where(planar.segments_cross(a, b)), "cut", snapped
    )
    crossed = crossings.select(
        *group_cols, F.explode(F.array(a, b)).alias("line"), "cut"
    )
    touch_candidates = [
        F.struct(edge.alias("line"), end.alias("cut"))
        for edge, other in ((a, b), (b, a))
        for end in _endpoints(other)
    ]
    offsets = (line[name] - split_point[name[0]] for name in ENDPOINT_COLUMNS)
    touched = ordered.select(*group_cols, F.inline(F.array(*touch_candidates))).where(
        planar.distance_from_origin(*offsets) <= _SNAP_TOLERANCE
    )
    start, end = _endpoints(line)
    return (
        crossed.union(touched)
        .where((split_point != start) & (split_point != end))
        .select(*group_cols, "line.*", "cut")
    )


def build_noded_edges(polygons: DataFrame, key: str, within_shape: bool) -> DataFrame:
    """Split all edges into distinct segments that meet only at their endpoints.

    With ``within_shape``, each polygon is noded independently and the segments keep its ``key``.
    """
    group_cols = [key] if within_shape else []
    pairs = find_candidate_edge_pairs(polygons, key, within_shape).withColumnRenamed(
        "key_a", key
    )
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    projection = (F.col("cut.x") - x1) * (x2 - x1) + (F.col("cut.y") - y1) * (y2 - y1)
    sorted_splits = F.sort_array(F.collect_set(F.struct(projection, "cut")))["cut"]
    splits = (
        _find_split_points(pairs.where(_MAY_SPLIT_SQL), group_cols)
        .groupBy(*group_cols, *ENDPOINT_COLUMNS)
        .agg(sorted_splits.alias("cuts"))
    )
    unsplit_edges = to_undirected_edges(edges(polygons.select(key, "geom"))).select(
        *group_cols, *ENDPOINT_COLUMNS
    )
    path = F.concat(
        F.array(_xy_struct(x1, y1)),
        F.coalesce("cuts", F.array()),
        F.array(_xy_struct(x2, y2)),
    )
    paths = unsplit_edges.join(splits, [*group_cols, *ENDPOINT_COLUMNS], "left").select(
        *group_cols, path.alias("path")
    )
    return to_undirected_edges(
        paths.select(*group_cols, F.inline(planar.segments(F.col("path"))))
    ).distinct()


def point_left_of_edge() -> Column:
    """Return a point offset slightly to the left of an edge's midpoint."""
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    scale = F.try_divide(F.lit(_SIDE_OFFSET), F.sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2))
    return point((x1 + x2) / 2 - (y2 - y1) * scale, (y1 + y2) / 2 + (x2 - x1) * scale)


def extract_borders(noded_edges: DataFrame, index: PolygonIndex, key: str) -> DataFrame:
    """Return the edges between different owners, in both directions, with ``owner`` (left) and ``neighbour`` (right).

    A location's owner is the lowest ``key`` among the indexed polygons that contain it, or null if there is none.
    """
    is_reverse = F.col("is_reverse")
    both_directions = F.explode(F.array(F.lit(False), F.lit(True)))
    oriented_endpoints = planar.reverse_edges_where(is_reverse)
    probes = (
        noded_edges.withColumn("is_reverse", both_directions)
        .withColumns(oriented_endpoints)
        .withColumn("geom", point_left_of_edge())
    )
    borders = (
        index.containing(probes.withColumns(oriented_endpoints), "x1")
        .groupBy(*noded_edges.columns)
        .agg(
            F.min(F.when(~is_reverse, F.col(key))).alias("left"),
            F.min(F.when(is_reverse, F.col(key))).alias("right"),
        )
        .where(~F.col("left").eqNullSafe(F.col("right")))
    )
    return (
        borders.withColumn("is_reverse", both_directions)
        .withColumns(oriented_endpoints)
        .select(
            *ENDPOINT_COLUMNS,
            F.when(is_reverse, F.col("right")).otherwise(F.col("left")).alias("owner"),
            F.when(is_reverse, F.col("left"))
            .otherwise(F.col("right"))
            .alias("neighbour"),
        )
    )


def with_face_id(directed_edges: DataFrame) -> DataFrame:
    """Add the id of the ``face`` that each directed edge bounds, traced by always taking the sharpest left turn."""
    edges_with_id = with_unique_id(directed_edges, "edge")
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    direction = _xy_struct(x2 - x1, y2 - y1)
    incoming = edges_with_id.select(
        F.col("edge").alias("a"),
        _xy_struct(x2, y2).alias("vertex"),
        direction.alias("into"),
    )
    outgoing = edges_with_id.select(
        F.col("edge").alias("b"),
        _xy_struct(x1, y1).alias("vertex"),
        direction.alias("out"),
    )
    in_dir, out_dir = F.col("into"), F.col("out")
    turn_angle = F.atan2(
        in_dir["x"] * out_dir["y"] - in_dir["y"] * out_dir["x"],
        in_dir["x"] * out_dir["x"] + in_dir["y"] * out_dir["y"],
    )
    is_reverse_edge = (in_dir["x"] == -out_dir["x"]) & (in_dir["y"] == -out_dir["y"])
    successors = get_first_rows(
        incoming.join(outgoing, "vertex").where(~is_reverse_edge),
        ["a"],
        [turn_angle.desc()],
    )
    return with_component(
        edges_with_id, "edge", connected_components(successors), "face"
    ).drop("edge")


def with_loop_id(edge_rows: DataFrame, key: str) -> DataFrame:
    """Add a ``loop`` id for each connected component of edges that share vertices within the same ``key``."""
    edges_with_id = with_unique_id(edge_rows, "edge")
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    endpoints = edges_with_id.select(
        key,
        F.col("edge").alias("a"),
        F.inline(F.array(_xy_struct(x1, y1), _xy_struct(x2, y2))),
    )
    min_edge_per_vertex = endpoints.groupBy(key, "x", "y").agg(F.min("a").alias("b"))
    labels = connected_components(endpoints.join(min_edge_per_vertex, [key, "x", "y"]))
    return with_component(edges_with_id, "edge", labels, "loop").drop("edge")


def enclosed_area() -> Column:
    """Aggregate closed rings of directed edges into the signed area on their left, in square degrees."""
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    return F.sum((x1 - x2) * (y1 + y2) / 2)


def _iter_edge_lists(features: pa.Array) -> Iterator[list[list[float]]]:
    """Yield the edges of one feature at a time, because Python objects use six times as much memory."""
    return (
        feature.values.flatten().to_numpy().reshape(-1, 4).tolist()
        for feature in features
    )


def _build_polygon_array(features: pa.Array) -> pa.Array:
    geometries = []
    for feature_edges in _iter_edge_lists(features):
        traced_rings = rings.trace(feature_edges, directed=True) or []
        polygons = rings.nest(
            traced_rings, [rings.signed_area(ring) < 0 for ring in traced_rings]
        )
        geometries.append(
            [[traced_rings[index] for index in polygon] for polygon in polygons]
        )
    return rings.parts_array(geometries)


def _build_outline_array(loops: pa.Array) -> pa.Array:
    return rings.parts_array(
        [
            [[ring] for ring in rings.trace(loop, directed=False)]
            for loop in _iter_edge_lists(loops)
        ]
    )


def _trace_polygons(features: pa.Array) -> pa.Array:
    return apply_in_slices(_build_polygon_array, features, by=features)


def _trace_outlines(loops: pa.Array) -> pa.Array:
    return apply_in_slices(_build_outline_array, loops, by=loops)


def _assemble_geometries(
    edge_rows: DataFrame, keys: Sequence[str], parts: Column
) -> DataFrame:
    grouped_edges = edge_rows.groupBy(*keys).agg(
        F.collect_list(F.array(*ENDPOINT_COLUMNS)).alias("edges")
    )
    geom = F.when(F.size("parts") > 0, shape(F.col("parts")))
    return grouped_edges.withColumn("parts", parts).select(*keys, geom.alias("geom"))


def polygonize_edges(directed_edges: DataFrame, *keys: str) -> DataFrame:
    """Build valid polygons from edges with the interior on their left; ``geom`` is null if the rings do not close."""
    return _assemble_geometries(
        directed_edges, keys, F.arrow_udf(_trace_polygons, PARTS_TYPE)("edges")
    )


def build_outlines(edge_rows: DataFrame, *keys: str) -> DataFrame:
    """Build a layer of closed rings from undirected edges. Every vertex must have even degree."""
    return _assemble_geometries(
        edge_rows, keys, F.arrow_udf(_trace_outlines, PARTS_TYPE)("edges")
    )
