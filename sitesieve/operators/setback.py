"""Distances from points to the outlines of polygons and lines.

Outlines are split into short runs of edges, and each run is indexed by the cells in range of its bounding box. The box
gives a lower bound on a point's distance and one vertex gives an upper bound, so most runs need no per-edge check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import (
    MAX_METRES_PER_DEGREE,
    metres_per_degree,
    max_degree_offsets,
)
from sitesieve.functions.geometry import BBOX_COLUMNS, attributes
from sitesieve.functions.grids import (
    SHARED_GRID,
    SquareGrid,
    choose_grid_within_budget,
    spanned,
)
from sitesieve.functions.planar import distance_from_origin, segment_bbox
from sitesieve.functions.values import with_pushdown_barrier, round_half_away
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_first_rows
from sitesieve.operators.outlines import runs
from sitesieve.operators.probing import CellIndex, Probe
from sitesieve.runtime import checkpoint_with_metrics

# Distances are rounded to this precision before comparison, so every search radius is padded by the same amount.
_STEP_M = 0.1


def _local_offset_m(x: Column, y: Column) -> tuple[Column, Column]:
    """Return the east and north offsets, in metres, from the query point to ``(x, y)``."""
    return (x - F.col("_x")) * F.col("_east_m"), (y - F.col("_y")) * F.col("_north_m")


def _distance_to_position(x: Column, y: Column) -> Column:
    east, north = _local_offset_m(x, y)
    return F.sqrt(east**2 + north**2)


def _distance_to_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return _distance_to_position(
        F.greatest(xmin, F.least(xmax, "_x")), F.greatest(ymin, F.least(ymax, "_y"))
    )


def _distance_to_edge(edge: Column) -> Column:
    return distance_from_origin(
        *_local_offset_m(edge["x1"], edge["y1"]),
        *_local_offset_m(edge["x2"], edge["y2"]),
    )


def _is_in_range(edge: Column, radius_m: float) -> Column:
    is_bbox_in_range = _distance_to_box(*segment_bbox(edge)) <= radius_m + _STEP_M
    return is_bbox_in_range & (round_half_away(_distance_to_edge(edge), 1) <= radius_m)


def _index_runs_by_cell(
    shapes: DataFrame, search_radius_m: float
) -> tuple[SquareGrid, DataFrame]:
    """Return a grid with cells about as wide as the search radius, and one row per run and ``cell`` in range of it."""
    xmin, ymin, xmax, ymax = (F.col(f"_{name}") for name in BBOX_COLUMNS)
    lon_margin, lat_margin = max_degree_offsets(
        F.greatest(-ymin, ymax), search_radius_m
    )
    edge_runs = runs(shapes).select(
        *attributes(shapes),
        *(F.col(name).alias(f"_{name}") for name in ("edges", *BBOX_COLUMNS)),
    )
    checkpointed, metrics = checkpoint_with_metrics(
        edge_runs, runs=F.count("*"), box_area=F.sum((xmax - xmin) * (ymax - ymin))
    )
    preferred_resolution = min(
        SHARED_GRID.cells_per_degree, 1.5 * MAX_METRES_PER_DEGREE / search_radius_m
    )
    grid = choose_grid_within_budget(
        preferred_resolution, metrics["runs"], metrics["box_area"]
    )
    min_lon = F.greatest(xmin - lon_margin, F.lit(-180.0))
    max_lon = F.least(xmax + lon_margin, F.lit(180.0))
    return grid, (
        checkpointed.withColumn(
            "_row", spanned(ymin - lat_margin, ymax + lat_margin, grid.cells_per_degree)
        )
        .withColumn("_column", spanned(min_lon, max_lon, grid.cells_per_degree))
        .select(
            grid.key(F.col("_column"), F.col("_row")).alias("cell"),
            *checkpointed.columns,
        )
    )


class OutlineIndex(CellIndex):
    """Spatial index for finding shapes whose outline passes within ``radius_m`` of a point, inclusive.

    Distance is measured in the point's local plane, without wrapping at the antimeridian, and rounded to 0.1 m.
    As a ``CellIndex`` it checks whether any outline is in range; ``within`` and ``nearest`` return the matching shapes.
    """

    def __init__(self, shapes: DataFrame, key: str, radius_m: float) -> None:
        self._key = key
        self._carried = attributes(shapes)
        self._radius_m = radius_m
        middle_edge = F.expr("_edges[shiftright(size(_edges), 1)]")
        self._at_most = _distance_to_position(middle_edge["x1"], middle_edge["y1"])
        self._at_least = _distance_to_box(*(F.col(f"_{name}") for name in BBOX_COLUMNS))
        has_edge_in_range = F.exists(
            "_edges", lambda edge: _is_in_range(edge, radius_m)
        )
        join_condition = (self._at_least <= radius_m + _STEP_M) & (
            (self._at_most <= radius_m - _STEP_M) | has_edge_in_range
        )
        east_m, north_m = metres_per_degree(F.col("geom.y"))
        point_columns = {
            "_x": F.col("geom.x"),
            "_y": F.col("geom.y"),
            "_east_m": east_m,
            "_north_m": north_m,
        }
        grid, cell_runs = _index_runs_by_cell(shapes, radius_m + _STEP_M)
        super().__init__(
            grid, LookupTable(cell_runs, ["cell"]), join_condition, {}, point_columns
        )

    def within(self, points: Probe) -> DataFrame:
        """Return one row per point key and shape in range, with the shape's attributes and ``distance_m``."""
        edges_in_range = self._edges_within(
            points.with_column("_reach", F.lit(self._radius_m))
        )
        return edges_in_range.groupBy(points.key, *self._carried).agg(
            F.min("distance_m").alias("distance_m")
        )

    def nearest(self, points: Probe) -> DataFrame:
        """Return each point key with its nearest match from ``within``, or nulls. The lowest shape key breaks ties.

        An upper bound is first computed from one vertex per run, so only the closest runs are exploded into edges.
        """
        is_bbox_in_range = self._at_least <= self._radius_m + _STEP_M
        upper_bound_index = CellIndex(
            self.grid,
            self.table,
            is_bbox_in_range,
            {"_bound": self._at_most},
            self.prepared,
        )
        search_radius = F.least(F.min("_bound"), F.lit(self._radius_m)).alias("_reach")
        bounded_points = (
            points.join(upper_bound_index, "left")
            .rows.groupBy(points.key, "geom")
            .agg(search_radius)
        )
        candidates = self._edges_within(Probe(bounded_points, points.key))
        with_nulls = candidates.unionByName(
            bounded_points.select(points.key), allowMissingColumns=True
        )
        return get_first_rows(
            with_nulls, [points.key], [F.asc_nulls_last("distance_m"), self._key]
        )

    def _edges_within(self, points: Probe) -> DataFrame:
        """Return one row per point and edge in range, limited to the point's ``_reach`` plus the rounding tolerance."""
        search_radius = F.col("_reach") + _STEP_M
        output_columns = {
            name: F.col(name) for name in (*self._carried, "_edges", *self.prepared)
        }
        nearby_runs = points.join(
            CellIndex(
                self.grid,
                self.table,
                self._at_least <= search_radius,
                output_columns,
                self.prepared,
            )
        ).rows
        edges = nearby_runs.withColumn("_edge", F.explode("_edges"))
        distances = with_pushdown_barrier(
            edges, "distance_m", round_half_away(_distance_to_edge(F.col("_edge")), 1)
        )
        in_range = distances.where(
            F.col("distance_m") <= F.least(search_radius, F.lit(self._radius_m))
        )
        return in_range.select(points.key, *self._carried, "distance_m")
