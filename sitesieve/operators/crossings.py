"""Edge intersection joins: find where shape boundaries cross or touch each other or other segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import planar
from sitesieve.functions.geometry import BBOX_COLUMNS, attributes, point
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.operators.boxes import BoxIndex
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.outlines import rings, runs
from sitesieve.runtime import run_in_parallel

# Bounding boxes are padded by this many degrees so that edges separated only by rounding error are still paired.
_MARGIN = 1e-10

# Quarter-degree cells, so that a segment tens of kilometres long spans only a few of them.
_SEGMENT_LEVEL = 1


def find_candidate_edge_pairs(
    shapes: DataFrame, key: str, within_shape: bool
) -> DataFrame:
    """Return a superset of the intersecting edge pairs, as segments ``a`` and ``b`` with ``key_a`` and ``key_b``.

    Each pair appears once. With ``within_shape``, only edges of the same shape are paired.
    """
    padded_bbox = {
        name: F.col(name) + (_MARGIN if name.endswith("max") else -_MARGIN)
        for name in BBOX_COLUMNS
    }
    run_key = [key, "part_no", "ring_no", "run_no"]
    index = BoxIndex(
        runs(shapes.select(key, "geom")).withColumns(padded_bbox),
        by=[key] if within_shape else [],
    )
    left_run = F.col("probe")
    right_run = F.col("found")
    a_box, b_box = (
        F.struct(*planar.segment_bbox(F.col(name), _MARGIN)) for name in "ab"
    )
    is_same_run = F.struct(*(left_run[name] for name in run_key)) == F.struct(
        *(right_run[name] for name in run_key)
    )
    left_edges = index.pairs(run_key).select(
        left_run[key].alias("key_a"),
        is_same_run.alias("is_same_run"),
        "found",
        F.posexplode(left_run["edges"]).alias("a_no", "a"),
    )
    edge_pairs = left_edges.where(planar.boxes_intersect(a_box, right_run)).select(
        "*",
        right_run[key].alias("key_b"),
        F.posexplode(right_run["edges"]).alias("b_no", "b"),
    )
    candidates = edge_pairs.where("NOT is_same_run OR a_no < b_no").where(
        planar.boxes_intersect(a_box, b_box)
    )
    return with_pushdown_barrier(
        candidates.select("key_a", "a", "key_b", "b"), "b", F.col("b")
    )


def join_intersecting_outlines(
    lines: DataFrame, key: str, shapes: DataFrame
) -> DataFrame:
    """Join each row to the shapes whose rings its ``segment`` crosses or touches, once per shape."""
    line, run = F.col("probe.segment"), F.col("found")
    index = BoxIndex(runs(shapes), finest=_SEGMENT_LEVEL)
    candidates = index.meeting(
        lines.select("*", *planar.segment_bbox(F.col("segment"))), key
    )
    edges = candidates.where(planar.line_intersects_box(line, run)).withColumn(
        "edge", F.explode(run["edges"])
    )
    output_cols = [f"probe.{name}" for name in lines.columns if name != "segment"]
    output_cols += [f"found.{name}" for name in attributes(shapes)]
    return (
        edges.where(planar.segments_intersect(line, F.col("edge")))
        .select(*output_cols)
        .distinct()
    )


def build_connectivity_links(polygons: DataFrame, key: str) -> DataFrame:
    """Build links ``a``, ``b`` that connect exactly those polygons which overlap, touch or contain one another.

    Duplicate geometries would all be paired with each other, so pass the output of ``deduplicate_shapes``.
    """
    shapes = polygons.select(key, "geom")
    edge_pairs, index = run_in_parallel(
        polygons.sparkSession,
        lambda: find_candidate_edge_pairs(shapes, key, within_shape=False),
        lambda: PolygonIndex(shapes),
    )
    touching = edge_pairs.where(
        (F.col("key_a") != F.col("key_b"))
        & planar.segments_intersect(F.col("a"), F.col("b"))
    )
    # A ring that intersects no ring of another polygon is entirely inside or outside it, so one vertex is enough.
    vertex = F.col("ring")[0]
    first_vertices = rings(shapes).select(
        F.col(key).alias("held"), point(vertex["x"], vertex["y"]).alias("geom")
    )
    contained = index.containing(first_vertices, "held").select(key, "held")
    return touching.select("key_a", "key_b").union(contained).toDF("a", "b")
