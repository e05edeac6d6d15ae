"""Explode shapes into tables of rings, edges and short runs of edges, so that joins never copy a whole shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import with_geodesic_distance
from sitesieve.functions.geometry import attributes, bounds, mapped, point
from sitesieve.functions.planar import reverse_edges_where, segments
from sitesieve.operators.lookup import LookupTable

EDGES_PER_RUN = 12


def deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Return one row per distinct geometry, with its number of ``copies`` and the minimum of each attribute."""
    # Adding a hash to the grouping key lets Spark distinguish most shapes without comparing their vertices.
    grouped = mapped(shapes).groupBy(F.xxhash64("geom").alias("_hash"), "geom")
    min_attributes = [F.min(name).alias(name) for name in attributes(shapes)]
    return grouped.agg(*min_attributes, F.count("*").alias("copies")).drop("_hash")


def map_to_canonical_keys(
    shapes: DataFrame, key: str, canonical_shapes: DataFrame
) -> DataFrame:
    """Map each shape's ``key`` to its canonical key, ``original``, in the output of ``deduplicate_shapes``."""
    geom_hash = F.xxhash64("geom").alias("_hash")
    lookup = LookupTable(
        canonical_shapes.select(
            geom_hash, F.col(key).alias("original"), F.col("geom").alias("_same")
        ),
        ["_hash"],
    )
    candidates = lookup.join(mapped(shapes).select(key, "geom", geom_hash), [key])
    # An equality predicate would become a join key, making Spark hash and sort whole shapes.
    return candidates.where(F.array_contains(F.array("_same"), F.col("geom"))).select(
        key, "original"
    )


def rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ``ring``, with the shape's attributes and a 0-based ``part_no`` and ``ring_no``."""
    passthrough_columns = attributes(shapes)
    parts = mapped(shapes).select(
        *passthrough_columns, F.posexplode("geom.parts").alias("part_no", "part")
    )
    return parts.select(
        *passthrough_columns, "part_no", F.posexplode("part").alias("ring_no", "ring")
    )


def edges(shapes: DataFrame) -> DataFrame:
    """Return one row per edge: ``part_no``, ``ring_no``, ``edge_no`` and endpoints ``x1``, ``y1``, ``x2``, ``y2``."""
    passthrough_columns = [*attributes(shapes), "part_no", "ring_no"]
    exploded = rings(shapes).select(
        *passthrough_columns,
        F.posexplode(segments(F.col("ring"))).alias("edge_no", "edge"),
    )
    return exploded.select(*passthrough_columns, "edge_no", "edge.*")


def to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    """Drop zero-length edges and put the smaller endpoint first, so both sides of a border yield the same edge."""
    x1 = F.col("x1")
    y1 = F.col("y1")
    x2 = F.col("x2")
    y2 = F.col("y2")
    is_reversed = (x1 > x2) | ((x1 == x2) & (y1 > y2))
    return edges_df.where((x1 != x2) | (y1 != y2)).withColumns(
        reverse_edges_where(is_reversed)
    )


def with_edge_length(edges_df: DataFrame) -> DataFrame:
    """Add the geodesic distance between the endpoints of each edge as ``length_m``."""
    endpoints = {
        f"_end{suffix}": point(F.col(f"x{suffix}"), F.col(f"y{suffix}"))
        for suffix in "12"
    }
    return with_geodesic_distance(
        edges_df.withColumns(endpoints), *endpoints, "length_m"
    ).drop(*endpoints)


def runs(shapes: DataFrame) -> DataFrame:
    """Split each ring into runs of up to ``EDGES_PER_RUN`` consecutive ``edges``, with bounding box and ``run_no``."""
    passthrough_columns = [*attributes(shapes), "part_no", "ring_no"]
    paths = F.expr(
        f"transform(sequence(1, size(ring) - 1, {EDGES_PER_RUN}), at -> slice(ring, at, {EDGES_PER_RUN + 1}))"
    )
    exploded = rings(shapes).select(
        *passthrough_columns, F.posexplode(paths).alias("run_no", "path")
    )
    return exploded.select(
        *passthrough_columns,
        "run_no",
        segments(F.col("path")).alias("edges"),
        *bounds(F.col("path")),
    )
