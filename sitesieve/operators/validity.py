"""Detect and repair geometry faults in successfully parsed polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped, point, shape
from sitesieve.functions.planar import segments_cross
from sitesieve.operators import topology
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.crossings import find_candidate_edge_pairs
from sitesieve.operators.outlines import edges, rings
from sitesieve.runtime import run_in_parallel

FAULT_TYPES = ("doubled_vertices", "crossings", "stray_holes")


def _find_holes_outside_shell(polygons: DataFrame, key: str) -> DataFrame:
    """Return one row per hole that has no vertex strictly inside its own shell."""
    part_key = [key, "polygon_no"]
    has_holes = F.size(F.flatten("geom.parts")) > F.size("geom.parts")
    ring_rows = rings(polygons.where(has_holes)).withColumnRenamed(
        "part_no", "polygon_no"
    )
    shells = ring_rows.where(F.col("ring_no") == 0).select(
        *part_key, shape(F.array(F.array("ring"))).alias("geom")
    )
    holes = ring_rows.where(F.col("ring_no") > 0)
    hole_vertices = holes.select(*part_key, "ring_no", F.inline("ring")).withColumn(
        "geom", point(F.col("x"), F.col("y"))
    )
    contained_vertices = PolygonIndex(shells, by=part_key).containing(
        hole_vertices, "x"
    )
    return holes.join(
        contained_vertices.select(*part_key, "ring_no").distinct(),
        [*part_key, "ring_no"],
        "left_anti",
    )


def count_outline_faults(polygons: DataFrame, key: str) -> DataFrame:
    """Count each of the ``FAULT_TYPES`` per polygon, and flag polygons without faults as ``is_clean``.

    The faults are zero-length edges, edge pairs that cross away from their endpoints, and holes outside their shell.
    """
    edge_pairs, holes_outside_shell = run_in_parallel(
        polygons.sparkSession,
        lambda: find_candidate_edge_pairs(polygons, key, within_shape=True),
        lambda: _find_holes_outside_shell(polygons, key),
    )
    zero_length_edges = edges(polygons).where(
        (F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))
    )
    self_intersections = edge_pairs.where(
        segments_cross(F.col("a"), F.col("b"))
    ).withColumnRenamed("key_a", key)
    faults = mapped(polygons).select(key, F.lit(None).cast("string").alias("fault"))
    for fault_type, fault_rows in zip(
        FAULT_TYPES, (zero_length_edges, self_intersections, holes_outside_shell)
    ):
        faults = faults.union(fault_rows.select(key, F.lit(fault_type)))
    counts = [
        F.count_if(F.col("fault") == fault_type).alias(fault_type)
        for fault_type in FAULT_TYPES
    ]
    return faults.groupBy(key).agg(*counts, (F.count("fault") == 0).alias("is_clean"))


def make_valid(polygons: DataFrame, key: str) -> DataFrame:
    """Rebuild the same regions as valid polygons with no crossings or repeated vertices. Empty regions are dropped."""
    noded_edges, index = run_in_parallel(
        polygons.sparkSession,
        lambda: topology.build_noded_edges(polygons, key, within_shape=True),
        lambda: PolygonIndex(polygons, by=[key]),
    )
    borders = topology.extract_borders(noded_edges, index, key).dropna(subset="owner")
    return topology.polygonize_edges(borders.withColumnRenamed("owner", key), key)
