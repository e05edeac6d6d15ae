"""Douglas-Peucker simplification that keeps shared boundaries identical between adjacent polygons.

Spark finds the vertices where boundaries branch or rings start. Every ring is split into arcs at these vertices, so
adjacent polygons simplify the same arcs, and the result for each arc is independent of its direction.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.batches import apply_in_slices
from sitesieve.functions.geometry import shape
from sitesieve.functions.planar import ENDPOINT_COLUMNS, segments
from sitesieve.operators.outlines import rings, to_undirected_edges
from sitesieve.runtime import checkpoint


def _distance_to_chord(vertex: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return vertex-to-segment distances for complex coordinates. Endpoints are put in canonical order first."""
    start = np.minimum(a, b)
    end = np.maximum(a, b)
    chord, offset = end - start, vertex - start
    dot_product = offset.real * chord.real + offset.imag * chord.imag
    line_distance = np.abs(
        offset.imag * chord.real - offset.real * chord.imag
    ) / np.maximum(np.abs(chord), 1e-300)
    return np.select(
        [dot_product <= 0, dot_product >= np.abs(chord) ** 2],
        [np.abs(offset), np.abs(vertex - end)],
        line_distance,
    )


def _simplify_ring_batch(
    xs: pa.Array, ys: pa.Array, pinned: pa.Array, tolerance: float
) -> pa.Array:
    """Return the retained vertex indices for a batch of rings. Ring endpoints are pinned, so no arc spans two rings."""
    ring_offsets = np.cumsum([0, *xs.value_lengths().to_pylist()])
    vertices = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
    is_retained = np.zeros(len(vertices), bool)
    is_retained[
        np.repeat(ring_offsets[:-1], pinned.value_lengths().to_numpy())
        + pinned.flatten().to_numpy()
    ] = True
    pending = np.flatnonzero(~is_retained)
    while len(pending):
        retained = np.flatnonzero(is_retained)
        arc_ids = np.searchsorted(retained, pending)
        pending_vertices = vertices[pending]
        distance = _distance_to_chord(
            pending_vertices,
            vertices[retained[arc_ids - 1]],
            vertices[retained[arc_ids]],
        )
        order = np.lexsort(
            (pending_vertices.imag, pending_vertices.real, -distance, arc_ids)
        )
        farthest = order[np.diff(arc_ids[order], prepend=-1) > 0]
        farthest = farthest[distance[farthest] > tolerance]
        is_retained[pending[farthest]] = True
        pending = pending[np.isin(arc_ids, arc_ids[farthest]) & ~is_retained[pending]]
    retained = np.flatnonzero(is_retained)
    offsets = np.searchsorted(retained, ring_offsets)
    return pa.ListArray.from_arrays(
        offsets,
        (retained - np.repeat(ring_offsets[:-1], np.diff(offsets))).astype(np.int32),
    )


def _compute_retained_indices(
    xs: pa.Array, ys: pa.Array, pinned: pa.Array, tolerance: pa.Array
) -> pa.Array:
    return apply_in_slices(
        partial(_simplify_ring_batch, tolerance=tolerance[0].as_py()),
        xs,
        ys,
        pinned,
        by=xs,
    )


def _find_pinned_vertices(ring_rows: DataFrame) -> DataFrame:
    """Return the vertices that start a ring or have more than two distinct neighbours."""
    endpoints = F.array(
        *(
            F.struct(F.col(f"x{end}").alias("x"), F.col(f"y{end}").alias("y"))
            for end in "12"
        )
    )
    distinct_edges = (
        to_undirected_edges(ring_rows.select(F.inline(segments(F.col("ring")))))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    junctions = (
        distinct_edges.select(F.inline(endpoints))
        .groupBy("x", "y")
        .count()
        .where(F.col("count") > 2)
    )
    ring_starts = ring_rows.select(F.col("ring")[0].alias("start")).select("start.*")
    return junctions.drop("count").union(ring_starts).distinct()


def simplify_rings(polygons: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return one row per ring, with each retained ``vertex`` and its original zero-based ``vertex_no`` in ``kept``."""
    ring_key = [key, "part_no", "ring_no"]
    ring_rows = checkpoint(rings(polygons.select(key, "geom")))
    vertices = ring_rows.select(*ring_key, F.posexplode("ring")).select(
        *ring_key, "pos", "col.*"
    )
    pinned_by_ring = vertices.join(
        _find_pinned_vertices(ring_rows), ["x", "y"], "left_semi"
    ).groupBy(*ring_key)
    with_pinned = ring_rows.join(
        pinned_by_ring.agg(F.collect_list("pos").alias("pinned")), ring_key
    )
    retained_indices = F.arrow_udf(_compute_retained_indices, "array<int>")(
        "ring.x", "ring.y", "pinned", F.lit(tolerance)
    )
    simplified = with_pinned.withColumn("kept", retained_indices)
    retained_vertices = F.transform(
        "kept",
        lambda i: F.struct(i.alias("vertex_no"), F.col("ring")[i].alias("vertex")),
    )
    return simplified.select(*ring_key, retained_vertices.alias("kept"))


def assemble_simplified_layer(simplified_rings: DataFrame, key: str) -> DataFrame:
    """Build a layer from ``simplify_rings`` output, dropping collapsed holes and polygons whose shell collapsed."""
    valid_rings = simplified_rings.where(F.size("kept") >= 4).withColumn(
        "ring", F.col("kept.vertex")
    )
    polygons = valid_rings.groupBy(key, "part_no").agg(
        F.sort_array(F.collect_list(F.struct("ring_no", "ring")))["ring"].alias("part"),
        F.min("ring_no").alias("first"),
    )
    parts = F.sort_array(F.collect_list(F.struct("part_no", "part")))["part"]
    features = (
        polygons.where(F.col("first") == 0).groupBy(key).agg(parts.alias("parts"))
    )
    return features.select(key, shape(F.col("parts")).alias("geom"))
