"""Estimate the fraction of each polygon's area covered by other features, counting overlaps once.

A polygon is sampled with several hundred west-east *transects*, each weighted by the area it represents and
holding 64 evenly spaced sample points (*probes*). A feature's coverage of a transect is a 64-bit mask, so the union
of any number of features is a ``bit_or`` that Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import (
    geodesic_to_chord,
    position_columns,
    position_column_names,
)
from sitesieve.functions.geometry import point
from sitesieve.functions.planar import ENDPOINT_COLUMNS
from sitesieve.operators.boxes import BoxIndex, with_radius_boxes
from sitesieve.operators.ordering import with_unique_id
from sitesieve.operators.outlines import runs
from sitesieve.operators.overlay import split_into_bands, intersection_trapezoids
from sitesieve.runtime import checkpoint, spread

NUM_PROBES = 64

# Each sampled latitude represents at most about this fraction of its polygon, bounding the error at horizontal edges.
_TRANSECT_SPACING_FRACTION = 1 / 400
_GOLDEN_RATIO = 0.6180339887498949
_TRAPEZOID_FIELDS = ("south", "north", "west0", "west1", "east0", "east1", "slab_area")

# Quarter-degree cells, so that each transect spans only a few of them.
_TRANSECT_LEVEL = 1


def _compute_trapezoids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompose each band into trapezoids. ``slab_area`` is the total area of those in the same horizontal slab."""
    for batch in batches:
        pieces = intersection_trapezoids(
            batch["ymin"].to_numpy(), batch["ymax"].to_numpy(), batch["edges"]
        )
        slab = np.unique(pieces.row + 1j * pieces.south, return_inverse=True)[1]
        values = (
            pieces.south,
            pieces.north,
            *pieces.west.T,
            *pieces.east.T,
            np.bincount(slab, pieces.areas)[slab],
        )
        columns = {
            name: pa.array(column, pa.float64())
            for name, column in zip(_TRAPEZOID_FIELDS, values)
        }
        yield pa.record_batch(
            {"owner": batch["owner"].take(pieces.row), **columns}
        ).filter(pieces.areas > 0)


def build_transects(polygons: DataFrame, key: str) -> DataFrame:
    """Build the transects of every polygon with a non-zero area.

    Each row has ``key``, a ``transect`` id, a bounding box and a ``weight``. Weights sum to 1 per polygon.
    """
    schema = ", ".join(
        ["owner long", *(f"{name} double" for name in _TRAPEZOID_FIELDS)]
    )
    bands = split_into_bands(polygons, key).select(
        F.col(key).alias("owner"), "ymin", "ymax", "edges"
    )
    trapezoids = checkpoint(bands.mapInArrow(_compute_trapezoids, schema))
    south, north, west0, west1, east0, east1, slab_area = map(F.col, _TRAPEZOID_FIELDS)
    areas = trapezoids.groupBy("owner").agg(
        F.sum((east0 + east1 - west0 - west1) / 2 * (north - south)).alias("area")
    )
    steps = F.col("steps")
    height_fraction = (F.col("step") - 0.5) / F.col("steps")
    lat = south + height_fraction * (north - south)
    west = west0 + height_fraction * (west1 - west0)
    east = east0 + height_fraction * (east1 - east0)
    transects = (
        trapezoids.join(areas.where(F.col("area") > 0), "owner")
        .withColumn(
            "steps",
            F.greatest(
                F.ceil(slab_area / F.col("area") / _TRANSECT_SPACING_FRACTION), F.lit(1)
            ),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), steps)))
        .select(
            F.col("owner").alias(key),
            west.alias("xmin"),
            lat.alias("ymin"),
            east.alias("xmax"),
            lat.alias("ymax"),
            ((east - west) * (north - south) / steps / F.col("area")).alias("weight"),
            (
                (F.pmod(F.xxhash64(south), F.lit(2**20)) + F.col("step"))
                * _GOLDEN_RATIO
                % 1
            ).alias("stagger"),
        )
    )
    return spread(
        with_unique_id(transects.where("xmax > xmin"), "transect"), "transect"
    )


def _mask_west_of(x: Column) -> Column:
    """Return the bitmask of a transect's probes west of longitude ``x``. Probes are staggered to avoid aliasing."""
    count = F.floor(
        (x - F.col("xmin")) / (F.col("xmax") - F.col("xmin")) * NUM_PROBES
        + F.col("stagger")
    )
    partial_mask = F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("long"), count.cast("int"))
    )
    return F.when(count <= 0, 0).when(count >= NUM_PROBES, -1).otherwise(partial_mask)


def compute_polygon_masks(
    transects: DataFrame, polygons: DataFrame, key: str
) -> DataFrame:
    """For each ``transect`` near a polygon, compute the ``mask`` of its probes that are inside any polygon."""
    # Rays are cast east from the probes, so extend each edge run's bounding box to the polygon's western bound.
    edge_runs = runs(
        polygons.select(key, F.col("geom.xmin").alias("west"), "geom")
    ).withColumn("xmin", F.col("west"))
    candidates = BoxIndex(edge_runs, finest=_TRANSECT_LEVEL).meeting(
        transects, "transect"
    )
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    lat = F.col("ymin")
    edges = candidates.select(
        "probe.*", F.col(f"found.{key}").alias("cover"), F.inline("found.edges")
    )
    crossings = edges.where((y1 > lat) != (y2 > lat)).withColumn(
        "x", x1 + (lat - y1) / (y2 - y1) * (x2 - x1)
    )
    polygon_masks = crossings.groupBy("transect", "cover").agg(
        F.bit_xor(_mask_west_of(F.col("x"))).alias("mask")
    )
    return polygon_masks.groupBy("transect").agg(F.bit_or("mask").alias("mask"))


def compute_circle_masks(
    transects: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """For each ``transect`` near a centre, compute the ``mask`` of probes within a geodesic radius of any centre."""
    lon = F.col("centre_lon")
    circles = with_radius_boxes(
        centres.select("geom").distinct(), radius_m
    ).withColumns(position_columns("geom", "centre"))
    circles = circles.withColumn("centre_lon", lon + F.col("wrap")).drop("geom", "wrap")
    positioned = transects.withColumn(
        "geom", point(F.col("xmin"), F.col("ymin"))
    ).withColumns(position_columns("geom", "line"))
    candidates = BoxIndex(circles, cells_across=4, finest=_TRANSECT_LEVEL).meeting(
        positioned, "transect"
    )
    candidates = candidates.select(
        "probe.*", *(f"found.{name}" for name in position_column_names("centre"))
    )
    # Solve the chord formula for the difference in longitude at which the transect leaves the circle.
    residual_sq = geodesic_to_chord(radius_m) ** 2 - F.expr(
        "pow(line_r - centre_r, 2) + pow(line_z - centre_z, 2)"
    )
    sine = F.sqrt(F.least(residual_sq / F.expr("4 * line_r * centre_r"), F.lit(1.0)))
    half_width = F.degrees(2 * F.asin(sine))
    intersections = candidates.where(residual_sq > 0).withColumn(
        "half_width", half_width
    )
    mask = _mask_west_of(lon + F.col("half_width")).bitwiseXOR(
        _mask_west_of(lon - F.col("half_width"))
    )
    return intersections.groupBy("transect").agg(F.bit_or(mask).alias("mask"))


def share(mask: Column) -> Column:
    """Aggregate a polygon's transects into the fraction of its area where ``mask`` is set."""
    return F.least(
        F.sum(F.col("weight") * F.bit_count(mask) / NUM_PROBES) / F.sum("weight"),
        F.lit(1.0),
    )
