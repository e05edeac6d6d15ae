"""Read and write layers as newline-delimited GeoJSON (RFC 7946), which GIS tools can read and Spark can split."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geometry import attributes, validate_lonlat

# Nesting depth of the coordinates array for each geometry type.
_NESTING_DEPTHS = {"Point": 1, "Polygon": 3, "MultiPolygon": 4}


def twice_signed_area(ring: Column) -> Column:
    """Return twice the signed area of a closed ring (shoelace formula), positive if it is anticlockwise.

    Coordinates are taken relative to the first vertex to preserve precision for small rings.
    """
    x0, y0 = ring[0]["x"], ring[0]["y"]
    next_vertices = F.slice(ring, 2, F.size(ring))
    cross_products = F.zip_with(
        ring,
        next_vertices,
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.aggregate(
        F.array_compact(cross_products), F.lit(0.0), lambda acc, x: acc + x
    )


def _transform_rings(parts: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.transform(parts, lambda rings: F.transform(rings, func))


def _position(vertex: Column) -> Column:
    return F.array(vertex["x"], vertex["y"])


def _to_vertex(position: Column) -> Column:
    return F.struct(position[0].alias("x"), position[1].alias("y"))


def _orient_ring(ring: Column, number: Column) -> Column:
    """Return the ring's positions in GeoJSON winding order: anticlockwise for a shell, clockwise for a hole."""
    needs_reversal = twice_signed_area(ring) * F.when(number == 0, 1).otherwise(-1) < 0
    return F.transform(
        F.when(needs_reversal, F.reverse(ring)).otherwise(ring), _position
    )


def write_features(layer: DataFrame, key: str, kind: str, folder: str) -> None:
    """Write a layer of geometry type ``kind`` to a new directory, with all attributes (including nulls) as properties."""
    geom = F.col("geom")
    polygons = _transform_rings(geom["parts"], _orient_ring)
    coordinates = {
        "Point": _position(geom),
        "Polygon": polygons[0],
        "MultiPolygon": polygons,
    }[kind]
    geometry = F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col(key).alias("id"),
        F.when(geom.isNotNull(), geometry).alias("geometry"),
        F.struct(*attributes(layer)).alias("properties"),
    )
    validate_lonlat(layer).select(
        F.to_json(feature, {"ignoreNullFields": "false"})
    ).write.text(folder, lineSep="\n")


def read_features(
    spark: SparkSession, folder: str, kind: str, properties_schema: str
) -> DataFrame:
    """Read each feature's ``id``, the properties in ``properties_schema``, ``geometry_type`` and vertices (``parts``)."""
    coordinates_type = (
        "array<" * _NESTING_DEPTHS[kind] + "double" + ">" * _NESTING_DEPTHS[kind]
    )
    schema = f"id long, properties struct<{properties_schema}>, geometry struct<type: string, coordinates: {coordinates_type}>"
    coordinates = F.col("geometry.coordinates")
    for _ in range(_NESTING_DEPTHS["MultiPolygon"] - _NESTING_DEPTHS[kind]):
        coordinates = F.array(coordinates)
    parts = _transform_rings(coordinates, lambda ring, _: F.transform(ring, _to_vertex))
    return spark.read.json(folder, schema, mode="FAILFAST").select(
        "id",
        "properties.*",
        F.col("geometry.type").alias("geometry_type"),
        F.when(F.isnotnull("geometry"), parts).alias("parts"),
    )
