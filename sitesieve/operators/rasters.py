"""Elevation rasters stored as tiles of 16 by 16 cells, at 128 cells per degree."""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import metres_per_degree
from sitesieve.functions.geometry import make_lonlat_point
from sitesieve.functions.grids import SquareGrid
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_latest_rows
from sitesieve.operators.probing import CellIndex
from sitesieve.runtime import get_shuffle_partitions

CELLS_PER_DEGREE = 128
TILE_SIDE = 16
NODATA = -9999
TILE_KEY = ["tile_x", "tile_y"]

_TILE_GRID = SquareGrid(CELLS_PER_DEGREE / TILE_SIDE)
# Tiles are re-keyed to another grid only if its cells are at most this many tiles wide.
_MAX_TILES_ACROSS = 4

# Cell numbers are encoded as column * stride + row, so they sort west to east, then south to north.
CELL_COLUMN_STRIDE = 2**16


def get_latest_tiles(tiles: DataFrame) -> DataFrame:
    """Return the latest tile, by ``id``, at each position."""
    return get_latest_rows(tiles, TILE_KEY, ["id"])


def entry_to_cell_coords(entry_index: Column) -> list[Column]:
    """Convert a zero-based index into a tile's ``heights`` to ``cell_x`` and ``cell_y``."""
    return [
        (F.col("tile_x").cast("long") * TILE_SIDE + entry_index % TILE_SIDE).alias(
            "cell_x"
        ),
        (
            F.col("tile_y").cast("long") * TILE_SIDE + F.floor(entry_index / TILE_SIDE)
        ).alias("cell_y"),
    ]


def get_valid_cell_centres(tiles: DataFrame) -> DataFrame:
    """Return a point layer with ``cell_x``, ``cell_y`` and ``height`` for every cell, excluding NODATA cells."""
    repartitioned = get_latest_tiles(tiles).repartition(
        get_shuffle_partitions(tiles.sparkSession), "id"
    )
    entries = repartitioned.select(
        *TILE_KEY, F.posexplode("heights").alias("entry", "height")
    )
    valid_entries = entries.where(
        (F.col("height") != NODATA) & (F.col("entry") < TILE_SIDE**2)
    )
    return valid_entries.select(
        *entry_to_cell_coords(F.col("entry")), F.col("height").cast("int")
    ).withColumn("geom", _cell_centre())


def _cell_centre() -> Column:
    return make_lonlat_point(
        *((F.col(f"cell_{axis}") + 0.5) / CELLS_PER_DEGREE for axis in "xy")
    )


def get_all_cell_centres(tiles: DataFrame) -> DataFrame:
    """Return a point layer with the ``cell_no`` and centre of every cell in the tiles, including NODATA cells."""
    positions = (
        tiles.select(TILE_KEY)
        .repartition(get_shuffle_partitions(tiles.sparkSession), *TILE_KEY)
        .distinct()
    )
    entries = positions.withColumn(
        "entry", F.explode(F.sequence(F.lit(0), F.lit(TILE_SIDE**2 - 1)))
    )
    cells = entries.select(entry_to_cell_coords(F.col("entry")))
    return cells.select(
        (F.col("cell_x") * CELL_COLUMN_STRIDE + F.col("cell_y")).alias("cell_no"),
        _cell_centre().alias("geom"),
    )


def decode_cell_number(cell_no: str, prefix: str) -> list[Column]:
    """Decode a cell number into its column and row, aliased as ``<prefix>_x`` and ``<prefix>_y``."""
    column = F.floor((F.col(cell_no) + CELL_COLUMN_STRIDE // 2) / CELL_COLUMN_STRIDE)
    row = F.col(cell_no) - column * CELL_COLUMN_STRIDE
    return [
        column.cast("int").alias(f"{prefix}_x"),
        row.cast("int").alias(f"{prefix}_y"),
    ]


def _with_halo(tiles: DataFrame) -> DataFrame:
    """Return one row per tile position with its ``_own`` heights and a one-cell halo from its four neighbours."""
    last_index = TILE_SIDE - 1

    def slice_heights(start: int, stride: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(last_index)),
            lambda i: F.get("heights", start + i * stride),
        )

    # Output column -> (x offset of the destination tile, y offset, heights sent to it). Offsets are in tiles.
    halo_specs = {
        "_own": (0, 0, F.col("heights")),
        "_west": (1, 0, slice_heights(last_index, TILE_SIDE)),
        "_east": (-1, 0, slice_heights(0, TILE_SIDE)),
        "_south": (0, 1, slice_heights(last_index * TILE_SIDE, 1)),
        "_north": (0, -1, slice_heights(0, 1)),
    }
    x, y = (F.col(name).cast("long") for name in TILE_KEY)
    contributions = [
        F.struct(
            _TILE_GRID.key(x + dx, y + dy).alias("cell"),
            F.lit(role).alias("role"),
            heights.alias("heights"),
        )
        for role, (dx, dy, heights) in halo_specs.items()
    ]
    aggregations = [
        F.first(F.when(F.col("role") == role, F.col("heights")), True).alias(role)
        for role in halo_specs
    ]
    in_bounds_tiles = get_latest_tiles(tiles).where(
        F.greatest(F.abs(x), F.abs(y)) <= 181 * _TILE_GRID.cells_per_degree
    )
    return (
        in_bounds_tiles.select(F.inline(F.array(*contributions)))
        .groupBy("cell")
        .agg(*aggregations)
    )


class TerrainIndex(CellIndex):
    """Index of terrain tiles for sampling ``elevation_m`` and ``slope_pct`` at points; NODATA cells yield null.

    The slope is computed from the four neighbours of a point's cell. A point has at most one match.
    """

    def __init__(self, tiles: DataFrame) -> None:
        x = F.col("_x")
        y = F.col("_y")
        last_index = TILE_SIDE - 1
        cell_x, cell_y = (
            F.floor(F.col(f"geom.{axis}") * CELLS_PER_DEGREE).cast("int")
            for axis in "xy"
        )

        def get_height(heights_col: str, index: Column) -> Column:
            return F.nullif(F.get(heights_col, index).cast("int"), F.lit(NODATA))

        def get_neighbour_height(
            offset: int, is_in_halo: Column, halo_col: str, halo_index: Column
        ) -> Column:
            return F.when(is_in_halo, get_height(halo_col, halo_index)).otherwise(
                get_height("_own", y * TILE_SIDE + x + offset)
            )

        east_m, north_m = metres_per_degree((cell_y + 0.5) / CELLS_PER_DEGREE)
        grad_x = (
            get_neighbour_height(1, x == last_index, "_east", y)
            - get_neighbour_height(-1, x == 0, "_west", y)
        ) / east_m
        grad_y = (
            get_neighbour_height(TILE_SIDE, y == last_index, "_north", x)
            - get_neighbour_height(-TILE_SIDE, y == 0, "_south", x)
        ) / north_m
        slope = 100 * F.sqrt(grad_x**2 + grad_y**2) * (CELLS_PER_DEGREE / 2)
        super().__init__(
            _TILE_GRID,
            LookupTable(_with_halo(tiles), ["cell"]),
            matches=F.lit(True),
            found={
                "elevation_m": get_height("_own", y * TILE_SIDE + x),
                "slope_pct": slope,
            },
            prepared={
                "_x": F.pmod(cell_x, F.lit(TILE_SIDE)),
                "_y": F.pmod(cell_y, F.lit(TILE_SIDE)),
            },
        )

    def beside(self, other: CellIndex) -> CellIndex:
        """Re-key this index to the square grid of ``other`` if that lets both joins share one shuffle of the points."""
        tiles_across = _TILE_GRID.cells_per_degree / other.grid.cells_per_degree
        if (
            self.table.is_small
            or other.table.is_small
            or not 1 < tiles_across <= _MAX_TILES_ACROSS
        ):
            return self
        table = copy.copy(self.table)
        tiles = table.rows.withColumnRenamed("cell", "_tile")
        column = F.pmod("_tile", F.lit(2**32)) - 2**31
        row = F.shiftright("_tile", 32)
        table.rows = tiles.withColumn(
            "cell",
            other.grid.key(F.floor(column / tiles_across), F.floor(row / tiles_across)),
        )
        # Compare with XOR: a plain equality would become a join key, and Spark would shuffle the points again.
        join_condition = F.col("_tile").bitwiseXOR(F.col("_own_tile")) == 0
        return CellIndex(
            other.grid,
            table,
            join_condition,
            self.found,
            self.prepared | {"_own_tile": _TILE_GRID.cell("geom")},
        )
