"""Parse and format well-known text (WKT) points, lines and polygons using Spark's string functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitesieve.functions.geometry import point

# All quantifiers are possessive, so a ring of any length is matched without backtracking or deep recursion.
SPACE = r"[ \t\r\n]"
NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
VERTEX = rf"{SPACE}*+{NUMBER}{SPACE}++{NUMBER}{SPACE}*+"
_PATH = rf"{SPACE}*+\({VERTEX}(?:,{VERTEX})*+\){SPACE}*+"


def _build_wkt_pattern(geometry_type: str, body: str) -> str:
    return rf"(?i)\A{SPACE}*+{geometry_type}{SPACE}*+\({body}\){SPACE}*+\z"


_POINT = _build_wkt_pattern("POINT", VERTEX)
_LINESTRING = _build_wkt_pattern("LINESTRING", rf"{VERTEX}(?:,{VERTEX})*+")
_POLYGON = _build_wkt_pattern("POLYGON", rf"{_PATH}(?:,{_PATH})*+")


def starts_with_geometry_type(text: Column, *geometry_types: str) -> Column:
    """Return whether the text starts with one of the given geometry types, ignoring case and leading whitespace."""
    return text.rlike(rf"(?i)\A{SPACE}*+(?:{'|'.join(geometry_types)})")


def _parse_coordinates(vertex: Column) -> tuple[Column, Column]:
    trimmed = F.trim(vertex)
    return (
        F.substring_index(trimmed, " ", 1).try_cast("double").alias("x"),
        F.substring_index(trimmed, " ", -1).try_cast("double").alias("y"),
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"[\t\r\n]", " ")


def parse_paths(text: Column, pattern: str = r"\(([^()]*+)\)") -> Column:
    """Parse each comma-separated vertex list captured by ``pattern`` into an array of vertices."""
    paths = F.regexp_extract_all(_normalize_whitespace(text), F.lit(pattern), 1)
    return F.transform(
        paths,
        lambda path: F.transform(
            F.split(path, ","), lambda vertex: F.struct(*_parse_coordinates(vertex))
        ),
    )


def parse_point(text: Column) -> Column:
    """Parse a POINT into a point with SRID 0 (unspecified), or return null if it is malformed."""
    vertex = F.regexp_extract(_normalize_whitespace(text), r"\((.*)\)", 1)
    return F.when(text.rlike(_POINT), point(*_parse_coordinates(vertex), srid=0))


def parse_line(text: Column) -> Column:
    """Parse a LINESTRING into geometry parts, or return null if it is malformed."""
    return F.when(text.rlike(_LINESTRING), F.array(parse_paths(text)))


def parse_polygon(text: Column) -> Column:
    """Parse a POLYGON into geometry parts, or return null if it is malformed."""
    return F.when(text.rlike(_POLYGON), F.array(parse_paths(text)))


def _format_wkt_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return F.concat(
        F.lit("("), F.array_join(F.transform(items, format_item), ", "), F.lit(")")
    )


def to_polygon_wkt(parts: Column) -> Column:
    """Format geometry parts as a POLYGON, or as a MULTIPOLYGON if there is more than one."""

    def format_ring(vertices: Column) -> Column:
        return _format_wkt_list(
            vertices, lambda vertex: F.concat_ws(" ", vertex["x"], vertex["y"])
        )

    def format_polygon(rings: Column) -> Column:
        return _format_wkt_list(rings, format_ring)

    polygon_wkt = F.concat(F.lit("POLYGON"), format_polygon(parts[0]))
    return F.when(F.size(parts) == 1, polygon_wkt).otherwise(
        F.concat(F.lit("MULTIPOLYGON"), _format_wkt_list(parts, format_polygon))
    )
