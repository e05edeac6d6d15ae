"""Planar geometry on points and *segments*, which are structs with ``x1``, ``y1``, ``x2`` and ``y2``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitesieve.functions.geometry import BBOX_COLUMNS

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def planar_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, in the units of their coordinate system."""
    return F.sqrt((a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2)


def segment(a: Column, b: Column) -> Column:
    """Build the segment from point ``a`` to point ``b``."""
    return F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
    )


def segments(path: Column) -> Column:
    """Return the segments between consecutive vertices of an array."""
    xs = path["x"]
    ys = path["y"]
    segment_count = F.size(path) - 1
    starts = F.slice(xs, 1, segment_count).alias("x1"), F.slice(
        ys, 1, segment_count
    ).alias("y1")
    ends = F.slice(xs, 2, segment_count).alias("x2"), F.slice(
        ys, 2, segment_count
    ).alias("y2")
    return F.arrays_zip(*starts, *ends)


def reverse_edges_where(condition: Column) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that swaps each edge's endpoints where ``condition`` is true."""
    swapped = ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2]
    return {
        name: F.when(condition, F.col(other)).otherwise(F.col(name))
        for name, other in zip(ENDPOINT_COLUMNS, swapped)
    }


def segment_bbox(line: Column, margin: float = 0.0) -> list[Column]:
    """Return the four bounding box columns for a segment, with ``margin`` added to ``xmax`` and ``ymax``."""
    xs = (line["x1"], line["x2"])
    ys = (line["y1"], line["y2"])
    bbox = (
        F.least(*xs),
        F.least(*ys),
        F.greatest(*xs) + margin,
        F.greatest(*ys) + margin,
    )
    return [bound.alias(name) for bound, name in zip(bbox, BBOX_COLUMNS)]


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two structs with bounding box fields overlap or touch."""
    return (
        (a["xmin"] <= b["xmax"])
        & (b["xmin"] <= a["xmax"])
        & (a["ymin"] <= b["ymax"])
        & (b["ymin"] <= a["ymax"])
    )


def side_of_line(line: Column, x: Column, y: Column) -> Column:
    """Return the orientation of a point to a segment's line: positive if left, negative if right and 0 if collinear."""
    return (line["x2"] - line["x1"]) * (y - line["y1"]) - (line["y2"] - line["y1"]) * (
        x - line["x1"]
    )


def line_intersects_box(line: Column, bbox: Column) -> Column:
    """Check whether a segment's line intersects a bounding box. May give false positives, but no false negatives."""
    height_term = F.abs(line["x2"] - line["x1"]) * (bbox["ymax"] - bbox["ymin"] + 1e-9)
    width_term = F.abs(line["y2"] - line["y1"]) * (bbox["xmax"] - bbox["xmin"] + 1e-9)
    centre = (bbox["xmin"] + bbox["xmax"]) / 2, (bbox["ymin"] + bbox["ymax"]) / 2
    return 2 * F.abs(side_of_line(line, *centre)) <= height_term + width_term


def _endpoint_side_product(line: Column, other: Column) -> Column:
    return F.signum(side_of_line(line, other["x1"], other["y1"])) * F.signum(
        side_of_line(line, other["x2"], other["y2"])
    )


def segments_cross(a: Column, b: Column) -> Column:
    """Check whether two segments intersect at exactly one point that is not an endpoint of either."""
    return (_endpoint_side_product(a, b) < 0) & (_endpoint_side_product(b, a) < 0)


def segments_intersect(a: Column, b: Column) -> Column:
    """Check whether two segments share any point, including endpoints. Either segment may have zero length."""
    bboxes_overlap = boxes_intersect(
        F.struct(*segment_bbox(a)), F.struct(*segment_bbox(b))
    )
    return (
        bboxes_overlap
        & (_endpoint_side_product(a, b) <= 0)
        & (_endpoint_side_product(b, a) <= 0)
    )


def distance_from_origin(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the distance from (0, 0) to the nearest point on a segment."""
    dx, dy = x2 - x1, y2 - y1
    fraction = F.least(
        F.greatest(-(x1 * dx + y1 * dy) / (dx**2 + dy**2 + 1e-300), F.lit(0.0)),
        F.lit(1.0),
    )
    return F.sqrt((x1 + fraction * dx) ** 2 + (y1 + fraction * dy) ** 2)
