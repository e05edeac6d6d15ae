"""A hierarchical square lon/lat grid, for joins between geometries of very different sizes.

Level n has 4 ** n cells per degree, and a single 64-bit key identifies a cell at any level. Scaling by a power of two
is exact, so a position on a cell boundary always maps to the same cell, wherever it is computed.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COARSEST_LEVEL = -4
FINEST_LEVEL = 10


def cells_per_degree(level: Column | int) -> Column | float:
    """Return the grid resolution at the given level."""
    return 4.0**level


def level_for_cell_size(cell_degrees: Column, max_level: int = FINEST_LEVEL) -> Column:
    """Return the finest level whose cells are at least ``cell_degrees`` wide, clamped to the allowed range."""
    target_level = F.floor(-F.log2(F.greatest(cell_degrees, F.lit(1e-12))) / 2)
    return F.greatest(
        F.least(target_level, F.lit(max_level)), F.lit(COARSEST_LEVEL)
    ).cast("int")


def square_cell_key(level: Column | int, column: Column, row: Column) -> Column:
    """Pack a level, grid column and row into a 64-bit cell key."""
    return F.lit(level).cast("long") * 2**58 + column * 2**29 + row


def square_cell_at(level: Column | int, x: Column, y: Column) -> Column:
    """Return the key of the cell that contains a position at the given level."""
    scale = cells_per_degree(level)
    return square_cell_key(level, F.floor(x * scale), F.floor(y * scale))


def level_of_cell(cell_col: str) -> Column:
    """Extract the level from a cell key column."""
    return F.expr(f"shiftright({cell_col} + {2**57}, 58)")


@cache
def _point_cell(level: int) -> Column:
    return square_cell_at(level, F.col("geom.x"), F.col("geom.y"))


def with_square_cells(points_df: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each point into one row per level, with its ``cell`` key at that level."""
    return points_df.withColumn(
        "cell", F.explode(F.array(*map(_point_cell, levels)).cast("array<long>"))
    )
