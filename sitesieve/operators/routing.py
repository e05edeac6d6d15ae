"""Raster shortest paths from points to the nearest target, avoiding obstacles.

Routes longer than the limit are discarded, so each one-degree tile can be solved independently given a halo of
that width. Spark rasterises the obstacles and passes each tile and its halo to a task as bitmasks. Task size is
therefore bounded by the raster, regardless of the number of points, targets or obstacles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import geodesic_lengths, max_degree_offsets
from sitesieve.functions.geometry import make_lonlat_point, mapped
from sitesieve.functions.grids import spanned
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.lookup import LookupTable
from sitesieve.runtime import checkpoint, get_shuffle_partitions

CELLS_PER_DEGREE = 128

# A patch is 8 by 8 cells, stored as a 64-bit mask with one bit per cell.
_PATCH_SIDE = 8
_PATCHES_PER_DEGREE = CELLS_PER_DEGREE // _PATCH_SIDE
_PATCH_KEY = ["patch_x", "patch_y"]
_ROLES = ("start", "target", "blocked")
_CONVERGENCE_TOLERANCE_M = 1e-7


def _sweep_row(cost: np.ndarray, blocked: np.ndarray, step: float) -> np.ndarray:
    """Propagate costs one way along a row. Complex numbers sort by real part first, so the scan resets at obstacles."""
    cumulative_distance = np.arange(len(cost)) * step
    scan_keys = (-np.cumsum(blocked)).astype(complex)
    scan_keys.imag = cost - cumulative_distance
    return np.minimum(cost, np.minimum.accumulate(scan_keys).imag + cumulative_distance)


def _compute_cost_surface(
    targets: np.ndarray, blocked: np.ndarray, first_row: int, limit_m: float
) -> np.ndarray:
    """Return the shortest route length from each cell of a window to a target, or infinity beyond the limit."""
    lat = np.minimum(
        (first_row + np.arange(len(blocked)) + 0.5) / CELLS_PER_DEGREE, 90.0
    )
    cell_width = np.full(len(lat), 1 / CELLS_PER_DEGREE)
    horizontal_m = geodesic_lengths(cell_width, lat, lat)
    vertical_m, diagonal_m = (
        geodesic_lengths(cell_width[1:] * dx, lat[:-1], lat[1:]) for dx in (0, 1)
    )
    cost = np.where(targets & ~blocked, 0.0, np.inf)
    is_dirty = np.isfinite(cost).any(axis=1)
    sweep_order = range(len(lat))
    while is_dirty.any():
        for row in filter(is_dirty.__getitem__, sweep_order):
            is_dirty[row] = False
            row_cost = _sweep_row(cost[row], blocked[row], horizontal_m[row])
            row_cost = cost[row] = _sweep_row(
                row_cost[::-1], blocked[row, ::-1], horizontal_m[row]
            )[::-1]
            neighbour_cost = np.minimum(
                np.append(row_cost[1:], np.inf), np.append(np.inf, row_cost[:-1])
            )
            for next_row in {max(row - 1, 0), min(row + 1, len(lat) - 1)} - {row}:
                new_cost = np.minimum(
                    row_cost + vertical_m[min(row, next_row)],
                    neighbour_cost + diagonal_m[min(row, next_row)],
                )
                is_improved = (
                    (new_cost < cost[next_row] - _CONVERGENCE_TOLERANCE_M)
                    & (new_cost <= limit_m)
                    & ~blocked[next_row]
                )
                cost[next_row, is_improved] = new_cost[is_improved]
                is_dirty[next_row] |= is_improved.any()
        sweep_order = sweep_order[::-1]
    return np.where(cost <= limit_m, cost, np.inf)


def _route_in_tile(patches: pd.DataFrame, limit_m: float) -> pd.DataFrame:
    origin = patches[_PATCH_KEY].min().to_numpy()
    column, row = (patches[_PATCH_KEY].to_numpy() - origin).T

    def unpack_mask(role: str) -> np.ndarray:
        cells = np.zeros(
            (row.max() + 1, _PATCH_SIDE, column.max() + 1, _PATCH_SIDE), bool
        )
        cells[row, :, column, :] = (
            patches[role].to_numpy()[:, None] >> np.arange(64) & 1
        ).reshape(-1, _PATCH_SIDE, _PATCH_SIDE)
        return cells.reshape(len(cells) * _PATCH_SIDE, -1)

    cost = _compute_cost_surface(
        unpack_mask("target"), unpack_mask("blocked"), origin[1] * _PATCH_SIDE, limit_m
    )
    y, x = np.nonzero(unpack_mask("start") & np.isfinite(cost))
    return pd.DataFrame(
        {
            "cell_x": x + origin[0] * _PATCH_SIDE,
            "cell_y": y + origin[1] * _PATCH_SIDE,
            "route_m": cost[y, x],
        }
    )


def _with_cell_coords(points: DataFrame) -> DataFrame:
    cell_coords = {
        f"cell_{axis}": F.floor(F.col(f"geom.{axis}") * CELLS_PER_DEGREE)
        for axis in "xy"
    }
    return mapped(points).withColumns(cell_coords)


def _build_patch_masks(cells: DataFrame, role: str) -> DataFrame:
    bit_index = (
        F.pmod("cell_y", F.lit(_PATCH_SIDE)) * _PATCH_SIDE
        + F.pmod("cell_x", F.lit(_PATCH_SIDE))
    ).cast("int")
    patch_coords = [
        F.floor(F.col(f"cell_{axis}") / _PATCH_SIDE).alias(f"patch_{axis}")
        for axis in "xy"
    ]
    return cells.groupBy(*patch_coords).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            role
        )
    )


def _get_reachable_patches(start_patches: DataFrame, limit_m: float) -> DataFrame:
    """Return the patches that a route may reach from each ``tile`` that contains a start point."""
    x = F.col("patch_x") / _PATCHES_PER_DEGREE
    y = F.col("patch_y") / _PATCHES_PER_DEGREE
    patch_size = 1 / _PATCHES_PER_DEGREE
    lon_margin, lat_margin = max_degree_offsets(
        F.greatest(-F.min(y), F.max(y) + patch_size), limit_m
    )
    windows = start_patches.groupBy("tile").agg(
        F.greatest(F.min(x) - lon_margin, F.lit(-180.0)).alias("xmin"),
        F.greatest(F.min(y) - lat_margin, F.lit(-90.0)).alias("ymin"),
        F.least(F.max(x) + patch_size + lon_margin, F.lit(180.0)).alias("xmax"),
        F.least(F.max(y) + patch_size + lat_margin, F.lit(90.0)).alias("ymax"),
    )
    for axis in "xy":
        patch_index = spanned(
            F.col(f"{axis}min"), F.col(f"{axis}max"), _PATCHES_PER_DEGREE
        )
        windows = windows.withColumn(f"patch_{axis}", patch_index)
    return windows.select("tile", *_PATCH_KEY)


def _find_blocked_cells(patches: DataFrame, obstacles: PolygonIndex) -> DataFrame:
    cells = patches.repartition(
        get_shuffle_partitions(patches.sparkSession), *_PATCH_KEY
    ).distinct()
    for axis in "xy":
        first_cell = F.col(f"patch_{axis}") * _PATCH_SIDE
        cells = cells.withColumn(
            f"cell_{axis}",
            F.explode(F.sequence(first_cell, first_cell + _PATCH_SIDE - 1)),
        )
    centre = make_lonlat_point(
        *((F.col(f"cell_{axis}") + 0.5) / CELLS_PER_DEGREE for axis in "xy")
    )
    return obstacles.containing(
        cells.select("cell_x", "cell_y", centre.alias("geom")), "cell_x"
    )


def compute_route_lengths(
    points: DataFrame,
    key: str,
    targets: DataFrame,
    obstacles: PolygonIndex,
    limit_m: float,
) -> DataFrame:
    """Return ``route_m``, the shortest route length from each located point to a target, or null beyond ``limit_m``.

    Routes connect the centres of 8-connected cells and do not wrap at the antimeridian. A cell whose centre is
    inside an obstacle is impassable, even as the start or end of a route.
    """
    point_cells = checkpoint(_with_cell_coords(points).select(key, "cell_x", "cell_y"))
    tile_x, tile_y = (F.floor(F.col(name) / _PATCHES_PER_DEGREE) for name in _PATCH_KEY)
    start_patches = checkpoint(
        _build_patch_masks(point_cells, "start").withColumn(
            "tile", tile_x * 1000 + tile_y
        )
    )
    reachable_patches = _get_reachable_patches(start_patches, limit_m)
    patches = (
        reachable_patches.join(
            _build_patch_masks(_with_cell_coords(targets), "target"), _PATCH_KEY, "left"
        )
        .join(
            _build_patch_masks(
                _find_blocked_cells(reachable_patches.drop("tile"), obstacles),
                "blocked",
            ),
            _PATCH_KEY,
            "left",
        )
        .join(start_patches, ["tile", *_PATCH_KEY], "left")
        .fillna(0, list(_ROLES))
    )
    by_tile = patches.repartition(
        get_shuffle_partitions(points.sparkSession), "tile"
    ).groupBy("tile")
    routes = by_tile.applyInPandas(
        lambda tile: _route_in_tile(tile, limit_m),
        "cell_x long, cell_y long, route_m double",
    )
    return (
        LookupTable(routes, ["cell_x", "cell_y"])
        .join(point_cells, [key], "left")
        .select(key, "route_m")
    )
