"""Planar areas of polygons and their intersections, using the even-odd rule.

Polygons are split into latitude bands, which are joined where their bounding boxes intersect. A large polygon is
therefore distributed across many tasks and never copied whole. Within a band, the area is a sum of trapezoids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitesieve.functions.batches import apply_in_slices
from sitesieve.functions.grids import spanned
from sitesieve.functions.planar import ENDPOINT_COLUMNS, reverse_edges_where
from sitesieve.functions.trapezoids import intersection_trapezoids
from sitesieve.operators.boxes import BoxIndex
from sitesieve.operators.outlines import edges
from sitesieve.runtime import checkpoint, spread

BANDS_PER_DEGREE = 8

# Intersections up to this area, about 10 square metres, do not count as overlaps.
SLIVER_SQ_DEGREES = 1e-9

# Quarter-degree cells, so that each band is indexed in a single row of cells.
_BAND_LEVEL = 1


def _sum_trapezoid_areas(
    south: pa.Array, north: pa.Array, *polygons: pa.Array
) -> pa.Array:
    trapezoids = intersection_trapezoids(south.to_numpy(), north.to_numpy(), *polygons)
    return pa.array(
        np.bincount(trapezoids.row, trapezoids.areas, len(south)), pa.float64()
    )


@F.arrow_udf(DoubleType())
def _compute_intersection_area(
    south: pa.Array, north: pa.Array, *polygons: pa.Array
) -> pa.Array:
    return apply_in_slices(
        _sum_trapezoid_areas, south, north, *polygons, by=polygons[0]
    )


def split_into_bands(polygons: DataFrame, key: str) -> DataFrame:
    """Return one row per polygon and ``band`` it spans, with its bounding box and flattened ``edges`` in that band."""
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    south = F.col("band") / BANDS_PER_DEGREE
    north = (F.col("band") + 1) / BANDS_PER_DEGREE
    bands = (
        edges(polygons.select(key, "geom"))
        .withColumns(reverse_edges_where(y1 > y2))
        .withColumn("band", spanned(y1, y2, BANDS_PER_DEGREE))
        .where(y2 > F.greatest(y1, south))
        .groupBy(key, "band")
        .agg(
            F.flatten(F.collect_list(F.array(*ENDPOINT_COLUMNS))).alias("edges"),
            F.min(F.least(x1, x2)).alias("xmin"),
            F.greatest(F.min(y1), south).alias("ymin"),
            F.max(F.greatest(x1, x2)).alias("xmax"),
            F.least(F.max(y2), north).alias("ymax"),
        )
    )
    return spread(checkpoint(bands), key, "band")


def areas(bands: DataFrame, key: str, output_column: str = "area") -> DataFrame:
    """Return the area of each polygon in square degrees, given the output of ``split_into_bands``."""
    return bands.groupBy(key).agg(
        F.sum(_compute_intersection_area("ymin", "ymax", "edges")).alias(output_column)
    )


def _aggregate_intersection_areas(
    pairs: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    south = F.greatest("probe.ymin", "found.ymin")
    north = F.least("probe.ymax", "found.ymax")
    intersection_area = _compute_intersection_area(
        south, north, "probe.edges", "found.edges"
    )
    same_band_pairs = pairs.where(F.col("probe.band") == F.col("found.band"))
    total_areas = same_band_pairs.groupBy(left_key, right_key).agg(
        F.sum(intersection_area).alias("common_area")
    )
    return total_areas.where(F.col("common_area") > SLIVER_SQ_DEGREES)


def compute_intersections(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return the ``common_area`` of polygons from two ``split_into_bands`` outputs, omitting slivers and touches."""
    pairs = BoxIndex(right, finest=_BAND_LEVEL).meeting(left, left_key)
    return _aggregate_intersection_areas(
        pairs.select("*", f"probe.{left_key}", f"found.{right_key}"),
        left_key,
        right_key,
    )


def compute_self_intersections(bands: DataFrame, key: str) -> DataFrame:
    """Like ``compute_intersections`` within one layer, returning each polygon pair once with ``key_a`` < ``key_b``."""
    a, b = F.col("probe")[key], F.col("found")[key]
    pairs = BoxIndex(bands).pairs([key, "band"]).where(a != b)
    return _aggregate_intersection_areas(
        pairs.withColumns({"key_a": F.least(a, b), "key_b": F.greatest(a, b)}),
        "key_a",
        "key_b",
    )
