"""Exact k-nearest-neighbour join at any distance, with neither side assumed to be small.

Points are grouped into successively finer cells, and each cell inherits its candidate targets from its parent cell.
If k targets lie within d of the centre of a cell of radius r, no target beyond d + 2r can be among the k nearest of
any point in it. Targets are also aggregated by cell, so pruning first compares cells with cells, whose number is
bounded by the global grid, before expanding to individual targets. The points themselves are joined once, at the end.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import with_geodesic_distance
from sitesieve.functions.geometry import BBOX_COLUMNS, attributes, mapped, point
from sitesieve.functions.grids import KeyColumn
from sitesieve.functions.levels import (
    COARSEST_LEVEL,
    FINEST_LEVEL,
    square_cell_at,
    with_square_cells,
)
from sitesieve.functions.metrics import GEODESIC, Metric
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import top_rows
from sitesieve.operators.probing import CellIndex, Probe
from sitesieve.operators.shortlists import (
    limit_colocated_targets,
    pruning_threshold,
    prune_dominated_targets,
)
from sitesieve.runtime import (
    checkpoint,
    run_in_parallel,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Each step subdivides a cell 16 by 16. One-degree cells are compared first, via a coarser level if there are many.
# All cells are then refined to 1/16 degree, and dense cells further.
_LEVEL_STEP = 2
_DEGREE_LEVEL = 0
_DEFAULT_LEVEL = 2
_SMALL_CELL_COUNT = 1024
_DENSE_TARGET_THRESHOLD = 64
_DENSE_POINT_THRESHOLD = 512
# Spark sizes a task by its input points, but ranking sorts all their candidates, which take far more space.
_RANKED_POINTS_PER_TASK = 100_000


@cache
def _bbox_cell(level: int) -> Column:
    return square_cell_at(level, F.col("xmin"), F.col("ymin"))


def _points_to_bboxes(points: DataFrame) -> DataFrame:
    return (
        mapped(points)
        .select("geom.x", "geom.y", "geom.x", "geom.y", F.lit(1))
        .toDF(*BBOX_COLUMNS, "_points")
    )


def _aggregate_by_cell(bboxes: DataFrame, level: int) -> DataFrame:
    """Return the bounding box and point count of each non-empty cell at the given level."""
    return bboxes.groupBy(_bbox_cell(level).alias("cell")).agg(
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
        F.sum("_points").alias("_points"),
    )


@cache
def _bounding_circle(metric: Metric) -> dict[str, Column]:
    xmin, ymin, xmax, ymax = map(F.col, BBOX_COLUMNS)
    radius = metric.half_diagonal(
        xmax - xmin, ymax - ymin, F.expr("greatest(ymin, -ymax, 0)")
    )
    return {"_middle": point((xmin + xmax) / 2, (ymin + ymax) / 2), "_radius": radius}


class _KnnSearch:
    """Builds the list of candidate targets for each cell that contains points.

    Each candidate is a ``_group``: the ``_targets`` of one cell, all within ``_spread`` of the position ``_target``.
    """

    def __init__(
        self, targets: DataFrame, target_key: str, count: int, metric: Metric
    ) -> None:
        self._targets = targets
        self._target_key = target_key
        self._count = count
        self._metric = metric
        self._gap = metric.gap("_middle", "_target")
        # Candidates are hashed into buckets. The nearest candidates of different buckets share no targets, so
        # aggregating over the buckets gives a distance that covers ``count`` targets without sorting them.
        self._lots = 4 * count - 3
        self.point_count = 0

    def shortlists(self, points: DataFrame) -> tuple[LookupTable, list[int]]:
        """Return the candidate targets keyed by ``cell``, and the cell levels. Each point is in exactly one cell."""
        bboxes = _points_to_bboxes(points)
        levels = [_DEFAULT_LEVEL]
        finalised = []
        candidates = self._pruned(self._usual_shortlists(bboxes))
        while candidates.measures["crowded"] and levels[-1] < FINEST_LEVEL:
            level = levels[-1]
            dense_candidates = candidates.rows.where("_is_crowded")
            finalised.append(candidates.rows.where("NOT _is_crowded"))
            dense_cells = LookupTable(
                dense_candidates.select("cell").distinct(), ["cell"]
            )
            bboxes = dense_cells.join(
                bboxes.withColumn("cell", _bbox_cell(level)), BBOX_COLUMNS, "left_semi"
            )
            levels.append(level + _LEVEL_STEP)
            singleton_columns = {
                "_group": F.xxhash64(self._target_key),
                "_spread": F.lit(0.0),
                "_targets": F.lit(1),
            }
            inherited = dense_candidates.withColumns(singleton_columns).drop(
                "_is_crowded", "_is_far"
            )
            candidates = self._pruned(
                self._narrowed(
                    inherited,
                    self._cells(_aggregate_by_cell(bboxes, levels[-1]), level),
                )
            )
        if finalised:
            candidates = LookupTable(
                reduce(DataFrame.union, finalised, candidates.rows),
                ["cell"],
                far=F.count_if("_is_far"),
            )
        return candidates, levels

    def _usual_shortlists(self, bboxes: DataFrame) -> DataFrame:
        """Return the candidate targets per default-level cell, starting from all groups in each global quadrant."""
        spark = bboxes.sparkSession
        # The collected set is bounded: there are only 361 by 181 one-degree cells.
        count_exprs = {
            "cells": F.count("*"),
            "degree_cells": F.size(F.collect_set(_bbox_cell(_DEGREE_LEVEL))),
        }
        # Co-locate neighbouring groups so that each task sees few cells and aggregates most pairs before the shuffle.
        target_cells = _aggregate_by_cell(
            _points_to_bboxes(self._targets), _DEFAULT_LEVEL
        )
        (point_cells, point_stats), groups = run_in_parallel(
            spark,
            lambda: checkpoint_with_metrics(
                _aggregate_by_cell(bboxes, _DEFAULT_LEVEL),
                points=F.sum("_points"),
                **count_exprs,
            ),
            lambda: checkpoint(
                target_cells.repartition(
                    get_shuffle_partitions(spark), _bbox_cell(_DEGREE_LEVEL)
                )
            ),
        )
        self.point_count = point_stats["points"] or 0
        coarse_groups = self._groups(_aggregate_by_cell(groups, _DEGREE_LEVEL))
        quadrants = coarse_groups.selectExpr(
            "*", "stack(4, -1, -1, -1, 1, 1, -1, 1, 1) AS (xmin, ymin)"
        )
        candidates = quadrants.select(
            *coarse_groups.columns, _bbox_cell(COARSEST_LEVEL).alias("cell")
        )
        levels = [COARSEST_LEVEL, _DEGREE_LEVEL - _LEVEL_STEP, _DEGREE_LEVEL]
        for parent_level, level in pairwise(
            levels if point_stats["degree_cells"] > _SMALL_CELL_COUNT else levels[::2]
        ):
            candidates = self._narrowed(
                candidates,
                self._cells(_aggregate_by_cell(point_cells, level), parent_level),
                point_stats["degree_cells"],
            )

        by_coarse_group = LookupTable(
            candidates.select("cell", F.col("_group").alias("_wide_group")),
            ["_wide_group"],
        )
        candidates = by_coarse_group.join(self._groups(groups), ["_group"])
        candidates = self._narrowed(
            candidates, self._cells(point_cells, _DEGREE_LEVEL), point_stats["cells"]
        )

        by_group = LookupTable(
            candidates.select("_group", *self._cell_columns(), "_limit"), ["_group"]
        )
        targets = limit_colocated_targets(self._targets, self._target_key, self._count)
        target_group = square_cell_at(_DEFAULT_LEVEL, F.col("geom.x"), F.col("geom.y"))
        position_columns = self._metric.place("geom", "_target")
        keyed_targets = targets.withColumns(
            {"_group": target_group, "_spread": F.lit(0.0), **position_columns}
        )
        return self._within_limit(
            by_group.join(
                keyed_targets.withColumnRenamed("geom", "target_geom"),
                [self._target_key],
            )
        )

    def _groups(self, cell_stats: DataFrame) -> DataFrame:
        position_columns = self._metric.place("_middle", "_target")
        return cell_stats.withColumns(_bounding_circle(self._metric)).select(
            F.col("cell").alias("_group"),
            _bbox_cell(_DEGREE_LEVEL).alias("_wide_group"),
            *(value.alias(name) for name, value in position_columns.items()),
            F.col("_radius").alias("_spread"),
            F.col("_points").alias("_targets"),
        )

    def _cell_columns(self) -> list[str]:
        return ["cell", *self._metric.place("_middle", "_middle"), "_radius", "_points"]

    def _cells(self, cell_stats: DataFrame, parent_level: int) -> DataFrame:
        """Return each non-empty cell with its ``_parent`` and the centre, radius and count of its points."""
        circles = cell_stats.withColumns(_bounding_circle(self._metric))
        with_positions = circles.withColumns(self._metric.place("_middle", "_middle"))
        return with_positions.select(
            _bbox_cell(parent_level).alias("_parent"), *self._cell_columns()
        )

    def _narrowed(
        self, candidates: DataFrame, cells: DataFrame, cell_count: int | None = None
    ) -> DataFrame:
        """Propagate candidates to the child ``cells`` and prune them. Pairs are built twice to avoid shuffling them."""
        inherited = candidates.withColumn("_parent", F.col("cell")).drop(
            *self._cell_columns(), "_limit", "_gap"
        )

        def join_candidates(child_cells: DataFrame) -> DataFrame:
            return LookupTable(child_cells, ["_parent"], cell_count).join(
                inherited, ["_group"]
            )

        def min_upper_bound(condition: Column) -> Column:
            return F.min(
                F.when(condition, self._gap + F.col("_spread")).otherwise(math.inf)
            )

        kth_distance_bound = min_upper_bound(F.col("_targets") >= self._count)
        if self._count > 1:
            bucket = F.pmod(F.xxhash64("_group"), F.lit(self._lots))
            bucket_bounds = F.sort_array(
                F.array(*(min_upper_bound(bucket == i) for i in range(self._lots)))
            )
            kth_distance_bound = F.least(
                kth_distance_bound, bucket_bounds[self._count - 1]
            )
        cell_limits = (
            join_candidates(cells)
            .groupBy(*cells.columns)
            .agg(kth_distance_bound.alias("_limit"))
        )
        return self._within_limit(
            join_candidates(
                cell_limits.withColumn(
                    "_limit", pruning_threshold(F.col("_limit"), self._metric)
                )
            )
        )

    def _within_limit(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("_gap", self._gap).where("_gap - _spread <= _limit")

    def _pruned(self, candidates: DataFrame) -> LookupTable:
        """Drop dominated targets, randomise the order of the rest within each cell, and flag far and dense cells."""
        radius = F.col("_radius")
        is_dense = (
            (F.col("_length") > _DENSE_TARGET_THRESHOLD)
            & (F.col("_points") > _DENSE_POINT_THRESHOLD)
            & (radius > 0)
        )
        pruned = prune_dominated_targets(candidates, self._count, self._metric).select(
            "cell",
            *attributes(self._targets),
            "target_geom",
            *self._metric.place("geom", "_target"),
            (F.col("_limit") + radius > self._metric.exact_range).alias("_is_far"),
            is_dense.alias("_is_crowded"),
        )
        randomised = pruned.sortWithinPartitions("cell", F.xxhash64(self._target_key))
        return LookupTable(
            randomised,
            ["cell"],
            far=F.count_if("_is_far"),
            crowded=F.count_if("_is_crowded"),
        )


def nearest_join(
    points: DataFrame,
    key: str,
    targets: DataFrame,
    target_key: str,
    count: int = 1,
    metric: Metric = GEODESIC,
) -> DataFrame:
    """Join each point to its ``count`` nearest targets, breaking ties by the lowest target key.

    Points and targets without a location are ignored. The result has the columns of both layers, the target's
    geometry as ``target_geom``, the distance in ``metric.column`` and a 1-based ``rank``.
    """
    search = _KnnSearch(targets, target_key, count, metric)
    candidates, levels = search.shortlists(points)
    probe = Probe(
        with_square_cells(mapped(points), levels).withColumnRenamed("cell", "_cell"),
        key,
    )
    target_columns = {
        name: F.col(name) for name in [*attributes(targets), "target_geom"]
    }
    order_by = [metric.column, target_key]

    def build_index(table: LookupTable, output_columns: dict[str, Column]) -> CellIndex:
        return CellIndex(
            KeyColumn("_cell"),
            table,
            F.lit(True),
            output_columns,
            metric.place("geom", "_point"),
        )

    near_index = build_index(
        candidates.where("NOT _is_far"),
        target_columns | {metric.column: metric.distance("_point", "_target")},
    )
    if count == 1:
        ranked = probe.best(near_index, order_by, "inner").rows.withColumn(
            "rank", F.lit(1)
        )
    else:
        num_partitions = max(
            get_shuffle_partitions(points.sparkSession),
            math.ceil(search.point_count / _RANKED_POINTS_PER_TASK),
        )
        ranked = top_rows(
            probe.dealt(near_index, num_partitions).join(near_index).rows,
            [key],
            order_by,
            count,
        )
    if candidates.measures["far"]:
        far_candidates = LookupTable(
            candidates.rows.where("_is_far"),
            ["cell"],
            max_rows=candidates.measures["far"],
        )
        far_pairs = with_geodesic_distance(
            probe.join(build_index(far_candidates, target_columns)).rows,
            "geom",
            "target_geom",
        )
        ranked = ranked.unionByName(top_rows(far_pairs, [key], order_by, count))
    return ranked.drop("_cell")
