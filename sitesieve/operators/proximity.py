"""Join points to the targets within a geodesic radius.

Each target is replicated to every cell its search radius may overlap. Points join on their own cell only, so they are
never replicated and pairs are unique. A match has the target's attributes, its ``target_geom`` and ``distance_m``.
"""

from __future__ import annotations

import copy
import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import geodesy
from sitesieve.functions.geodesy import position_columns
from sitesieve.functions.geometry import attributes, mapped
from sitesieve.functions.grids import KeyColumn, SquareGrid, SurfaceGrid
from sitesieve.functions.metrics import GEODESIC
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.ordering import top_rows
from sitesieve.operators.probing import CellIndex, Probe
from sitesieve.operators.shortlists import (
    limit_colocated_targets,
    prune_dominated_targets,
)
from sitesieve.runtime import get_shuffle_partitions

# Cells with more candidates than this are recursively subdivided 8 by 8, down to cells of a few metres.
_DENSE_TARGET_THRESHOLD = 256
_SUBDIVISION_FACTOR = 8
_MAX_CELLS_PER_DEGREE = 2**16


def _validate_radius(radius_m: float) -> None:
    if not radius_m >= 0:
        raise ValueError(f"the radius must be zero or more, not {radius_m}")


def _listed(
    targets: DataFrame, grid: SquareGrid | SurfaceGrid, radius_m: float
) -> DataFrame:
    with_positions = mapped(targets).withColumns(position_columns("geom", "_target"))
    repartitioned = with_positions.repartition(
        get_shuffle_partitions(targets.sparkSession), F.xxhash64(*targets.columns)
    )
    return grid.cover(repartitioned, radius_m).withColumnRenamed("geom", "target_geom")


def _match_columns(targets: DataFrame, distance_m: Column) -> dict[str, Column]:
    return {name: F.col(name) for name in [*attributes(targets), "target_geom"]} | {
        "distance_m": distance_m
    }


class RadiusIndex(CellIndex):
    """Spatial index for finding all target points within ``radius_m`` of a point, inclusive.

    A higher ``cells_per_radius`` replicates each target more but yields fewer false positives. Beyond
    ``SHORT_RANGE_M``, distances are computed in a Python UDF, which Spark allows only in inner join conditions.
    """

    def __init__(
        self, targets: DataFrame, radius_m: float, cells_per_radius: float = 2
    ) -> None:
        _validate_radius(radius_m)
        grid = SurfaceGrid(max(radius_m / cells_per_radius, 1.0))
        if radius_m <= geodesy.SHORT_RANGE_M:
            distance = geodesy.short_geodesic("_point", "_target")
            join_condition = geodesy.is_within("_point", "_target", radius_m)
        else:
            distance = geodesy.geodesic_distance(F.col("geom"), F.col("target_geom"))
            join_condition = distance <= radius_m
        table = LookupTable(_listed(targets, grid, radius_m), ["cell"])
        super().__init__(
            grid,
            table,
            join_condition,
            _match_columns(targets, distance),
            position_columns("geom", "_point"),
        )

    def pairs(self, points: DataFrame, key: str) -> DataFrame:
        """Return one row per point and target in range; see ``Probe.join``."""
        return Probe(points, key).join(self).rows


def _build_candidate_lookup(
    cell_targets: DataFrame, grid: SquareGrid, radius_m: float, count: int
) -> LookupTable:
    """Build a lookup of the targets that can be among the ``count`` nearest in range of a point in each ``cell``."""
    cell_size = F.lit(1 / grid.cells_per_degree)
    centre_distance = F.col("_gap")
    min_abs_lat = F.greatest(F.abs("_middle.y") - cell_size / 2, F.lit(0.0))
    with_distances = (
        cell_targets.withColumn("_middle", grid.centre("cell"))
        .withColumns(position_columns("_middle", "_middle"))
        .select(
            *cell_targets.columns,
            GEODESIC.gap("_middle", "_target").alias("_gap"),
            GEODESIC.half_diagonal(cell_size, cell_size, min_abs_lat).alias("_radius"),
        )
    )
    in_range = with_pushdown_barrier(with_distances, "_gap", centre_distance).where(
        centre_distance <= radius_m + F.col("_radius")
    )
    candidates = prune_dominated_targets(
        in_range, count, GEODESIC
    ).sortWithinPartitions("cell", F.xxhash64("_gap"))
    return LookupTable(candidates, ["cell"], crowded=F.count_if(_is_crowded()))


def _is_crowded() -> Column:
    return F.col("_length") > _DENSE_TARGET_THRESHOLD


def _cell_key_at_depth(cell: Column, depth: int) -> Column:
    """Return a cell key that is unique across subdivision depths."""
    return cell + (depth << 58)


class NearestNeighbourIndex(CellIndex):
    """Spatial index for existence checks and ``count``-nearest-neighbour queries within ``radius_m`` of a point.

    A point matches its nearest targets and possibly a few others in range, regardless of target density. Candidate
    lists are never truncated. An existence check needs only one target if it is in range of the whole cell, and
    nearest-neighbour queries subdivide only the dense cells. Distances beyond ``SHORT_RANGE_M`` cannot be computed in
    the join condition, so for larger radii the nearest targets are precomputed for each distinct position.
    """

    def __init__(
        self, targets: DataFrame, key: str, radius_m: float, count: int = 1
    ) -> None:
        _validate_radius(radius_m)
        self.radius_m = radius_m
        self._targets = targets
        self._key = key
        self._count = count
        cell_size_m = min(max(radius_m, 2000.0), geodesy.SHORT_RANGE_M) / 4
        grid = SquareGrid(
            2.0 ** round(math.log2(geodesy.MAX_METRES_PER_DEGREE / cell_size_m))
        )
        is_short_range = radius_m <= geodesy.SHORT_RANGE_M
        cell_targets = _listed(
            (
                limit_colocated_targets(targets, key, count)
                if is_short_range
                else targets.limit(0)
            ),
            grid,
            radius_m,
        )
        self._listed_columns = cell_targets.columns
        self._divided: list[tuple[LookupTable, SquareGrid]] = []
        super().__init__(
            grid,
            _build_candidate_lookup(cell_targets, grid, radius_m, count),
            matches=geodesy.is_within(
                "_point", "_target", min(radius_m, geodesy.SHORT_RANGE_M)
            ),
            found=_match_columns(targets, geodesy.short_geodesic("_point", "_target")),
            prepared=position_columns("geom", "_point"),
        )

    def suited_to(self, points: DataFrame, any_match: bool) -> CellIndex:
        """Return an index specialised for an existence check (``any_match``) or a nearest-neighbour query."""
        if self.radius_m > geodesy.SHORT_RANGE_M:
            return self._per_position(points)
        index = copy.copy(self)
        if any_match:
            is_cell_covered = (
                GEODESIC.longest_arc(F.col("_least_gap") + F.col("_radius"))
                <= self.radius_m
            )
            index.table = self.table.where(
                ~is_cell_covered | (F.col("_gap") == F.col("_least_gap"))
            )
        elif self.table.measures["crowded"]:
            index._divided, index.table = self._refinement
        return index

    @property
    def layout(self) -> str:
        """The grid's name, or a name unique to this index if any cells are subdivided."""
        return f"divided{id(self.table)}" if self._divided else super().layout

    def keyed(self, points: DataFrame, key: str) -> DataFrame:
        """Add the ``cell`` join key: the leaf cell that contains each point."""
        keyed_points = super().keyed(points, key)
        for depth, (subdivided_cells, child_grid) in enumerate(self._divided, 1):
            cell = F.when(
                F.col("_is_divided"), _cell_key_at_depth(child_grid.cell("geom"), depth)
            ).otherwise(F.col("cell"))
            keyed_points = (
                subdivided_cells.join(keyed_points, [key], "left")
                .withColumn("cell", cell)
                .drop("_is_divided")
            )
        return keyed_points

    @cached_property
    def _refinement(self) -> tuple[list[tuple[LookupTable, SquareGrid]], LookupTable]:
        """The subdivided cells and their child grid at each depth, and the candidate lookup for all leaf cells."""
        grid = self.grid
        lookup = self.table
        levels = []
        leaf_dfs = []
        while True:
            candidates = lookup.rows.withColumn(
                "cell", _cell_key_at_depth(F.col("cell"), len(levels))
            )
            child_grid = SquareGrid(grid.cells_per_degree * _SUBDIVISION_FACTOR)
            if (
                not lookup.measures["crowded"]
                or child_grid.cells_per_degree > _MAX_CELLS_PER_DEGREE
            ):
                return levels, LookupTable(
                    reduce(DataFrame.union, leaf_dfs, candidates), ["cell"]
                )
            leaf_dfs.append(candidates.where(~_is_crowded()))
            dense_cells = (
                candidates.where(_is_crowded())
                .select("cell", F.lit(True).alias("_is_divided"))
                .distinct()
            )
            levels.append((LookupTable(dense_cells, ["cell"]), child_grid))
            parent_targets = lookup.rows.where(_is_crowded()).select(
                self._listed_columns
            )
            child_targets = parent_targets.withColumn(
                "cell", F.explode(grid.parts("cell", _SUBDIVISION_FACTOR))
            )
            grid = child_grid
            lookup = _build_candidate_lookup(
                child_targets, child_grid, self.radius_m, self._count
            )

    def _per_position(self, points: DataFrame) -> CellIndex:
        positions = mapped(points).select("geom").distinct()
        nearest = nearest_join(
            positions, "geom", self._targets, self._key, self._count
        ).drop("rank")
        table = LookupTable(
            nearest.where(F.col("distance_m") <= self.radius_m).withColumnRenamed(
                "geom", "cell"
            ),
            ["cell"],
        )
        output_columns = dict(
            zip(self.found, _match_columns(self._targets, F.col("distance_m")).values())
        )
        return CellIndex(
            KeyColumn("geom"), table, F.lit(True), output_columns, prepared={}
        )

    @property
    def order(self) -> list[str]:
        """The sort columns for a point's matches: nearest first, with ties broken by the lowest key."""
        return ["distance_m", self._key]

    def nearest(self, points: Probe) -> DataFrame:
        """Return each point's ``count`` nearest targets in range with their ``rank``. Point keys must be unique."""
        return top_rows(points.join(self).rows, [points.key], self.order, self._count)
