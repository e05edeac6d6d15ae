"""Spatial grids that turn proximity joins into equi-joins on cell keys."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import (
    MAX_METRES_PER_DEGREE,
    longitude_difference,
    max_degree_offsets,
)
from sitesieve.functions.geometry import point
from sitesieve.functions.values import coalesce_for_join

# Sentinel cell key for null points. It never matches an index entry.
NO_CELL = 2**62


def spanned(low: Column, high: Column, scale: Column | float) -> Column:
    """Explode an interval into the indices of the grid columns or rows that it intersects."""
    return F.explode(F.sequence(F.floor(low * scale), F.floor(high * scale)))


def z_order(lon: Column, lat: Column) -> Column:
    """Return the Z-order (Morton) code of a position. Sorting by it preserves spatial locality."""
    # Parsing a byte's binary digits in base 4 inserts a zero between adjacent bits, ready for interleaving.
    spread_table = F.from_json(
        F.lit(str([int(f"{byte:b}", 4) for byte in range(256)])), "array<long>"
    )

    def spread_bits(degrees: Column) -> Column:
        quantized = ((degrees + 256) * 2**21).cast("int")
        return sum(
            F.get(spread_table, F.shiftright(quantized, bit).bitwiseAND(255)) * 4**bit
            for bit in (0, 8, 16, 24)
        )

    return spread_bits(lon) * 2 + spread_bits(lat)


class Grid(Protocol):
    """A global grid that maps every position to exactly one cell."""

    @property
    def name(self) -> str:
        """The identifier for this grid in column names."""

    def cell(self, geom: str) -> Column:
        """Return the cell key for a point column."""


@dataclass(frozen=True)
class KeyColumn:
    """A grid whose cell keys are precomputed in the column ``name``."""

    name: str

    def cell(self, geom: str) -> Column:
        """Return the precomputed cell key column."""
        return F.col(self.name)


@dataclass(frozen=True)
class SquareGrid:
    """A grid of cells that are square in degrees. ``cells_per_degree`` is a power of two, so boundaries are exact."""

    cells_per_degree: float

    @property
    def name(self) -> str:
        """The identifier for this grid in column names."""
        return f"square{round(self.cells_per_degree * 360)}"

    def key(self, column: Column, row: Column) -> Column:
        """Pack a grid column and row into a 64-bit cell key."""
        return row.cast("long") * 2**32 + column + 2**31

    @cache
    def cell(self, geom: str) -> Column:
        """Return the cell key for a point column."""
        column, row = (
            F.floor(F.col(f"{geom}.{axis}") * self.cells_per_degree) for axis in "xy"
        )
        return coalesce_for_join(self.key(column, row), NO_CELL)

    @cache
    def centre(self, cell_col: str) -> Column:
        """Return the centre point of the cell in ``cell_col``."""
        row = F.shiftright(cell_col, 32)
        column = F.pmod(cell_col, F.lit(2**32)) - 2**31
        return point(
            (column + 0.5) / self.cells_per_degree,
            F.least((row + 0.5) / self.cells_per_degree, F.lit(90.0)),
        )

    def parts(self, cell_col: str, factor: int) -> Column:
        """Return the keys of a cell's child cells in a grid with ``factor`` times the resolution."""
        base_key = self.key(
            (F.pmod(cell_col, F.lit(2**32)) - 2**31) * factor,
            F.shiftright(cell_col, 32) * factor,
        )
        offsets = [
            row * 2**32 + column for row in range(factor) for column in range(factor)
        ]
        return F.transform(
            F.from_json(F.lit(str(offsets)), "array<long>"),
            lambda offset: base_key + offset,
        )

    def cover(self, points_df: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point into one row per ``cell`` its geodesic circle may touch. Cells must be at most 4 degrees."""
        lon = F.col("geom.x")
        lat = F.col("geom.y")
        scale = self.cells_per_degree
        dlon, dlat = max_degree_offsets(lat, radius_m)
        # Longitude 180 has its own grid column, which must be included when a circle wraps across the antimeridian.
        max_column = int(180 * scale)
        first = F.floor((lon - dlon) * scale) - (lon - dlon <= -180).cast("int")
        last = F.floor((lon + dlon) * scale) + (lon + dlon >= 180).cast("int")
        column = (
            F.pmod(F.col("_column") + max_column, F.lit(2 * max_column + 1))
            - max_column
        )
        rows = spanned(
            F.greatest(lat - dlat, F.lit(-90.0)),
            F.least(lat + dlat, F.lit(90.0)),
            scale,
        )
        return (
            points_df.withColumn("_row", rows)
            .withColumn(
                "_column",
                F.explode(F.sequence(first, F.least(last, first + 2 * max_column))),
            )
            .select(*points_df.columns, self.key(column, F.col("_row")).alias("cell"))
        )


# Indexes use this grid where suitable, so they can all reuse a single shuffle of the points.
SHARED_GRID = SquareGrid(16.0)

# An index's cell budget is the larger of the base budget and the per-item budget times its item count.
_BASE_CELL_BUDGET = 50_000
_CELLS_PER_ITEM = 4


def choose_grid_within_budget(
    target_cells_per_degree: float, item_count: int | None, bbox_area: float | None
) -> SquareGrid:
    """Return the target grid, coarsened if the total ``bbox_area`` in square degrees would exceed the cell budget."""
    cell_budget = max(_BASE_CELL_BUDGET, _CELLS_PER_ITEM * (item_count or 0))
    max_resolution = min(
        target_cells_per_degree,
        math.sqrt(cell_budget / bbox_area) if bbox_area else math.inf,
    )
    return SquareGrid(2.0 ** math.floor(math.log2(max_resolution)))


@dataclass(frozen=True)
class SurfaceGrid:
    """A global grid of cells at most ``size_m`` per side, in latitude rows with fewer columns towards the poles."""

    size_m: float

    @property
    def name(self) -> str:
        """The identifier for this grid in column names."""
        return "surface" + re.sub(r"\W", "_", repr(self.size_m))

    @property
    def _row_degrees(self) -> float:
        return self.size_m / MAX_METRES_PER_DEGREE

    def _columns(self, row: Column) -> Column:
        min_abs_lat = F.least(F.abs(row), F.abs(row + 1)) * self._row_degrees
        return (
            F.floor(F.abs(F.cos(F.radians(min_abs_lat))) * (360 / self._row_degrees))
            + 1
        )

    def _column(self, lon: Column, row: Column) -> Column:
        return F.floor((lon + 180) / 360 * self._columns(row))

    def _row(self, lat: Column) -> Column:
        return F.floor(lat / self._row_degrees)

    def _key(self, column: Column, row: Column) -> Column:
        return row * 2**32 + F.pmod(column, self._columns(row))

    @cache
    def cell(self, geom: str) -> Column:
        """Return the cell key for a point column."""
        row = self._row(F.col(f"{geom}.y"))
        return coalesce_for_join(
            self._key(self._column(F.col(f"{geom}.x"), row), row), NO_CELL
        )

    @cache
    def centre(self, cell_col: str) -> Column:
        """Return the centre point of the cell in ``cell_col``."""
        row = F.shiftright(cell_col, 32)
        column = F.pmod(cell_col, F.lit(2**32))
        lat = F.greatest(
            F.least((row + 0.5) * self._row_degrees, F.lit(90.0)), F.lit(-90.0)
        )
        return point((column + 0.5) / self._columns(row) * 360 - 180, lat)

    def is_near(self, geom: Column, cell_col: str, distance_m: float) -> Column:
        """Check whether a point is guaranteed to be within ``distance_m`` of some part of a cell."""
        centre = self.centre(cell_col)
        half_width = 180 / self._columns(F.shiftright(cell_col, 32))
        dlon = F.greatest(
            longitude_difference(geom["x"], centre["x"]) - half_width, F.lit(0.0)
        )
        dlat = F.greatest(
            F.abs(geom["y"] - centre["y"]) - self._row_degrees / 2, F.lit(0.0)
        )
        return (
            dlon * F.cos(F.radians(geom["y"])) + dlat
        ) * MAX_METRES_PER_DEGREE <= distance_m

    @cache
    def _cover_steps(self, radius_m: float) -> tuple[Column, Column, Column]:
        lon = F.col("geom.x")
        lat = F.col("geom.y")
        row = F.col("_row")
        dlon, dlat = max_degree_offsets(lat, radius_m)
        min_lat = F.greatest(lat - dlat, F.lit(-90.0))
        max_lat = F.least(lat + dlat, F.lit(90.0))
        first = self._column(lon - dlon, row)
        last = self._column(lon + dlon, row)
        return (
            F.explode(F.sequence(self._row(min_lat), self._row(max_lat))),
            F.explode(F.sequence(first, F.least(last, first + self._columns(row) - 1))),
            self._key(F.col("_column"), row),
        )

    def cover(self, points_df: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point into one row per ``cell`` that may be within ``radius_m`` of it.

        The cover wraps at the antimeridian and includes entire grid rows around a pole.
        """
        rows, columns, key = self._cover_steps(radius_m)
        return (
            points_df.withColumn("_row", rows)
            .withColumn("_column", columns)
            .select(*points_df.columns, key.alias("cell"))
        )
