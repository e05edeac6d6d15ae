"""Spatial joins on lon/lat bounding boxes of widely varying sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import levels
from sitesieve.functions.geodesy import max_degree_offsets
from sitesieve.functions.geometry import mapped
from sitesieve.functions.grids import spanned
from sitesieve.functions.levels import (
    cells_per_degree,
    level_for_cell_size,
    square_cell_at,
    square_cell_key,
    with_square_cells,
)
from sitesieve.functions.planar import boxes_intersect
from sitesieve.operators.lookup import CellLookupTable


def with_radius_boxes(points: DataFrame, radius_m: Column | float) -> DataFrame:
    """Add the bounding box of each point's geodesic circle.

    A circle that crosses the antimeridian yields one row per side; ``wrap`` is the offset added to its longitude.
    """
    lon = F.col("geom.x") + F.col("wrap")
    lat = F.col("geom.y")
    lon_offset, lat_offset = max_degree_offsets(lat, radius_m)
    bounds = {
        "xmin": F.greatest(lon - lon_offset, F.lit(-180.0)),
        "ymin": lat - lat_offset,
        "xmax": F.least(lon + lon_offset, F.lit(180.0)),
        "ymax": lat + lat_offset,
    }
    return (
        mapped(points)
        .withColumn("wrap", F.explode(F.lit([-360, 0, 360])))
        .withColumns(bounds)
        .where("xmin <= xmax")
    )


def _with_cells(df: DataFrame, box: Column, level: Column) -> DataFrame:
    scale = cells_per_degree(level)
    return (
        df.withColumn("_column", spanned(box["xmin"], box["xmax"], scale))
        .withColumn("_row", spanned(box["ymin"], box["ymax"], scale))
        .withColumn("cell", square_cell_key(level, F.col("_column"), F.col("_row")))
        .drop("_column", "_row")
    )


class BoxIndex:
    """Grid index over rows with ``xmin``, ``ymin``, ``xmax`` and ``ymax``. Joins return matches as the struct ``found``.

    Each box is indexed at the grid level where it is at most ``cells_across`` cells wide, but no finer than level
    ``finest``, so a large box produces no more rows than a small one. The columns in ``by`` are additional
    equi-join keys.
    """

    def __init__(
        self,
        boxes: DataFrame,
        cells_across: int = 2,
        finest: int = levels.FINEST_LEVEL,
        by: Sequence[str] = (),
    ) -> None:
        extent = F.greatest(
            F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
        )
        level = level_for_cell_size(extent / cells_across, finest)
        box_structs = boxes.select(
            *by, F.struct("*").alias("found"), level.alias("_level")
        )
        box_cells = _with_cells(box_structs, F.col("found"), F.col("_level"))
        self._by = list(by)
        self._cells = CellLookupTable(box_cells, by)

    def holding(self, points: DataFrame, key: str) -> DataFrame:
        """Join each point to the boxes that contain it, boundaries included. ``key`` identifies a point."""
        candidates = self._cells.join(
            with_square_cells(mapped(points), self._cells.levels), [key]
        )
        box = F.col("found")
        contains_point = F.col("geom.x").between(box["xmin"], box["xmax"]) & F.col(
            "geom.y"
        ).between(box["ymin"], box["ymax"])
        return candidates.where(contains_point).drop("cell", "_level")

    def meeting(self, boxes: DataFrame, key: str) -> DataFrame:
        """Join each input box, returned as the struct ``probe``, to the indexed boxes that it overlaps or touches.

        Each input box is exploded into all its cells at every indexed level, so choose ``finest`` to suit its size.
        """
        probes = boxes.select(
            *self._by, F.struct("*").alias("probe"), self._each_level()
        )
        return self._matches(probes, [key]).select("probe", "found")

    def pairs(self, keys: Sequence[str]) -> DataFrame:
        """Return each pair of overlapping or touching indexed boxes once, as ``probe`` and ``found``, with self-pairs.

        The smaller box probes for the larger one at the larger box's level. ``keys`` identify a box.
        """
        found = F.col("found")
        unique_boxes = self._cells.rows.where(
            F.col("cell")
            == square_cell_at(F.col("_level"), found["xmin"], found["ymin"])
        )
        probes = unique_boxes.select(
            *self._by,
            found.alias("probe"),
            F.col("_level").alias("_own"),
            self._each_level(),
        )
        matches = self._matches(probes.where(F.col("_sought") <= F.col("_own")), keys)
        probe_key, found_key = (
            F.struct(*(F.col(side)[name] for name in keys))
            for side in ("probe", "found")
        )
        return matches.where(
            (F.col("_level") < F.col("_own")) | (probe_key <= found_key)
        ).select("probe", "found")

    def _each_level(self) -> Column:
        return F.explode(F.lit(self._cells.levels).cast("array<int>")).alias("_sought")

    def _matches(self, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
        probe, found = F.col("probe"), F.col("found")
        probe_cells = _with_cells(probes, probe, F.col("_sought"))
        candidates = self._cells.join(probe_cells, [f"probe.{name}" for name in keys])
        # Two boxes may share several cells. Deduplicate by keeping the cell with their intersection's south-west corner.
        corner = F.greatest(probe["xmin"], found["xmin"]), F.greatest(
            probe["ymin"], found["ymin"]
        )
        is_reference_cell = F.col("cell") == square_cell_at(F.col("_level"), *corner)
        return candidates.where(boxes_intersect(probe, found) & is_reference_cell)
