"""Geometry types, constructors and validation.

A *layer* is a DataFrame with a key, optional attributes and a ``geom`` column, which is null for rows
without a valid geometry. Geometries are plain structs, so their fields are visible to Parquet statistics and Catalyst:

* point: ``struct<x, y, srid>``, where x is the longitude in lon/lat;
* shape: ``struct<srid, xmin, ymin, xmax, ymax, parts>``, where ``parts`` is nested by polygon, ring and vertex.
  A polygon's first ring is its shell. A line is a shape with a single part containing one open path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONLAT_SRID = 4326
BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
RING_TYPE = "array<struct<x:double,y:double>>"
PARTS_TYPE = f"array<array<{RING_TYPE}>>"
POINT_TYPE = "struct<x:double,y:double,srid:int>"
SHAPE_TYPE = f"struct<srid:int,xmin:double,ymin:double,xmax:double,ymax:double,parts:{PARTS_TYPE}>"


def is_valid_lonlat(lon: Column, lat: Column) -> Column:
    """Check whether lon/lat coordinates are in range. Returns false, never null, for null or NaN input."""
    return F.coalesce((F.abs(lon) <= 180) & (F.abs(lat) <= 90), F.lit(False))


def point(x: Column, y: Column, srid: Column | int = LONLAT_SRID) -> Column:
    """Build a point from coordinates that are known to be valid."""
    return F.struct(
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
        F.lit(srid).alias("srid"),
    )


def make_lonlat_point(lon: Column, lat: Column) -> Column:
    """Build a lon/lat point, or null if the coordinates are missing or out of range. Coordinates are not wrapped."""
    return F.when(is_valid_lonlat(lon, lat), point(lon, lat))


def with_srid(geom: Column, srid: Column | int) -> Column:
    """Set a geometry's SRID without reprojecting its coordinates."""
    return geom.withField("srid", F.lit(srid))


def vertices(parts: Column) -> Column:
    """Return all vertices of a shape, including the closing vertex of each ring."""
    return F.flatten(F.flatten(parts))


def bounds(path: Column) -> list[Column]:
    """Return the four bounding box columns for an array of vertices."""
    xs, ys = path["x"], path["y"]
    bbox = (F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))
    return [bound.alias(name) for bound, name in zip(bbox, BBOX_COLUMNS)]


def shape(parts: Column, srid: Column | int = LONLAT_SRID) -> Column:
    """Build a shape with its bounding box; null if ``parts`` is null."""
    shape_struct = F.struct(
        F.lit(srid).alias("srid"), *bounds(vertices(parts)), parts.alias("parts")
    )
    return F.when(parts.isNotNull(), shape_struct)


def _is_null_or_shorter(items: Column, length: int) -> Column:
    return items.isNull() | (F.size(items) < length)


def _has_invalid_vertex(parts: Column) -> Column:
    return F.exists(
        vertices(parts), lambda vertex: ~is_valid_lonlat(vertex["x"], vertex["y"])
    )


def polygon_status(parts: Column) -> Column:
    """Validate polygon rings, returning 'ok' or the error code of the first failed check."""
    rings = F.flatten(parts)
    return (
        F.when(
            _is_null_or_shorter(parts, 1)
            | F.exists(parts, lambda part: _is_null_or_shorter(part, 1)),
            "not_polygon",
        )
        .when(F.exists(rings, lambda ring: _is_null_or_shorter(ring, 4)), "short_ring")
        .when(
            F.exists(rings, lambda ring: ring[0] != F.element_at(ring, -1)), "open_ring"
        )
        .when(_has_invalid_vertex(parts), "out_of_range")
        .otherwise("ok")
    )


def line_status(parts: Column) -> Column:
    """Validate a line, returning 'ok' or the error code of the first failed check."""
    return (
        F.when(parts.isNull(), "not_line")
        .when(F.size(vertices(parts)) < 2, "short_line")
        .when(_has_invalid_vertex(parts), "out_of_range")
        .otherwise("ok")
    )


def attributes(layer: DataFrame) -> list[str]:
    """Return the names of a layer's non-geometry columns."""
    return [name for name in layer.columns if name != "geom"]


def is_shape_layer(layer: DataFrame) -> bool:
    """Check whether a layer contains polygons or lines rather than points."""
    return "parts" in layer.schema["geom"].dataType.names


def _require_lonlat(layer: DataFrame, keep_null: bool) -> DataFrame:
    error_expr = f"raise_error(format_string('expected geometry in SRID {LONLAT_SRID}, found %s', geom.srid))"
    return layer.where(
        f"if(geom IS NULL, {keep_null}, if(geom.srid = {LONLAT_SRID}, true, {error_expr}))"
    )


def validate_lonlat(layer: DataFrame) -> DataFrame:
    """Return all rows of a layer, failing the job if any geometry is not in lon/lat."""
    return _require_lonlat(layer, keep_null=True)


def mapped(layer: DataFrame) -> DataFrame:
    """Return the rows with a non-null geometry, failing the job if any geometry is not in lon/lat."""
    return _require_lonlat(layer, keep_null=False)
