"""Greedy selection of points in key order, subject to a minimum spacing.

The rule is sequential, but each decision depends only on nearby points with lower keys. In each iteration, a tile
receives the lowest-keyed undecided points from its own cells and a surrounding halo. It selects those that cannot
be affected by points it did not receive, and all points in range of a selected point are eliminated. The first few
points of a dense area cover all of it, so dense and sparse areas converge in a similar number of iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import geodesic_to_chord, earth_centred
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.grids import SurfaceGrid
from sitesieve.operators.ordering import top_rows
from sitesieve.operators.probing import Probe
from sitesieve.operators.proximity import RadiusIndex
from sitesieve.runtime import checkpoint, checkpoint_with_count, get_shuffle_partitions

# Sizes are multiples of the spacing. Together with the per-cell limit, they bound the number of rows per tile.
_TILE_SIDE = 64
_MARGIN = 6
_MAX_POINTS_PER_CELL = 24


def _select_in_tile(tile: pa.Table, spacing_m: float) -> pa.Table:
    """Select points in id order. Selected points block their neighbours; uncertain points make theirs uncertain."""
    longest_axis = max("xyz", key=lambda axis: np.ptp(tile[axis].to_numpy()))
    tile = tile.sort_by(longest_axis)
    xyz = np.column_stack([tile[axis] for axis in "xyz"])
    axis_coords = tile[longest_axis].to_numpy()
    # The last point of a truncated cell is a proxy for the omitted points, which lie up to one spacing from it.
    is_proxy = tile["rank"].to_numpy() > _MAX_POINTS_PER_CELL
    radii = np.where(is_proxy, 2 * spacing_m, geodesic_to_chord(spacing_m))
    windows = list(
        map(
            slice,
            *np.searchsorted(
                axis_coords, [axis_coords - radii - 1, axis_coords + radii + 1]
            ).tolist(),
        )
    )

    is_uncertain = is_proxy | ~tile["is_surrounded"].to_numpy()
    is_blocked, is_selected = np.zeros((2, len(tile)), bool)
    for i in np.argsort(tile["id"].to_numpy()).tolist():
        if is_proxy[i] or not is_blocked[i]:
            offsets = xyz[windows[i]] - xyz[i]
            is_selected[i] = not is_uncertain[i]
            mask_to_update = is_blocked if is_selected[i] else is_uncertain
            mask_to_update[windows[i]] |= np.vecdot(offsets, offsets) <= radii[i] ** 2
    return tile.select(["id", "lon", "lat"]).filter(is_selected)


def _find_confirmed_selections(undecided: DataFrame, spacing_m: float) -> DataFrame:
    cell_grid = SurfaceGrid(spacing_m / math.sqrt(2))
    tile_grid = SurfaceGrid(_TILE_SIDE * spacing_m)
    geom = F.col("geom")
    candidates = top_rows(
        undecided, [cell_grid.cell("geom")], ["id"], _MAX_POINTS_PER_CELL + 1
    )
    tile_candidates = tile_grid.cover(candidates, _MARGIN * spacing_m).select(
        "cell",
        "id",
        "rank",
        geom["x"].alias("lon"),
        geom["y"].alias("lat"),
        *earth_centred("geom"),
        tile_grid.is_near(geom, "cell", (_MARGIN - 2) * spacing_m).alias(
            "is_surrounded"
        ),
    )
    by_tile = tile_candidates.repartition(
        get_shuffle_partitions(undecided.sparkSession), "cell"
    ).groupBy("cell")
    selected = by_tile.applyInArrow(
        lambda tile: _select_in_tile(tile, spacing_m), "id long, lon double, lat double"
    )
    position = point(F.col("lon"), F.col("lat"))
    return checkpoint(
        selected.distinct().select(F.col("id").alias("chosen"), position.alias("geom"))
    )


def _build_blocker_index(selected: DataFrame, spacing_m: float) -> RadiusIndex:
    """Index the selected points. Their spacing keeps matches per point low; a selected point matches itself."""
    return RadiusIndex(selected, spacing_m, cells_per_radius=1 / 6)


def select_spaced_points(points: DataFrame, key: str, spacing_m: float) -> DataFrame:
    """Return whether each located point is ``selected`` and, if not, the lowest selected key it is ``blocked_by``.

    A point is selected if and only if no selected point with a lower key lies within ``spacing_m``.
    """
    all_points, undecided_count = checkpoint_with_count(
        mapped(points).select(F.col(key).alias("id"), "geom")
    )
    undecided = all_points
    selected = all_points.limit(0).withColumnRenamed("id", "chosen")
    while undecided_count:
        newly_selected = _find_confirmed_selections(undecided, spacing_m)
        selected = selected.union(newly_selected)
        undecided, undecided_count = checkpoint_with_count(
            Probe(undecided, "id")
            .unmatched(_build_blocker_index(newly_selected, spacing_m))
            .rows
        )
    first_matches = (
        Probe(all_points, "id")
        .best(_build_blocker_index(selected, spacing_m), ["chosen"], "inner")
        .rows
    )
    is_selected = F.col("chosen") == F.col("id")
    return first_matches.select(
        F.col("id").alias(key),
        is_selected.alias("selected"),
        F.when(~is_selected, F.col("chosen")).alias("blocked_by"),
    )
