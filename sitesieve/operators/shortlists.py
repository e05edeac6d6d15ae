"""Prune the nearest-neighbour candidates of each grid cell.

A candidate list has one row per ``cell`` and target, with the target's position ``_target``, its distance ``_gap`` to
the cell centre and the cell's ``_radius``. The targets nearest to the centre are the cell's *anchors*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped
from sitesieve.functions.metrics import Metric
from sitesieve.operators.ordering import top_rows


def limit_colocated_targets(targets: DataFrame, key: str, count: int) -> DataFrame:
    """Keep the ``count`` lowest-keyed located targets at each position, since the rest would always be outranked."""
    return top_rows(mapped(targets), ["geom.x", "geom.y"], [key], count, "_rank").drop(
        "_rank"
    )


def pruning_threshold(kth_distance: Column, metric: Metric) -> Column:
    """Return the distance from the cell centre beyond which to prune, given enough targets within ``kth_distance``."""
    radius = F.col("_radius")
    return metric.widened(kth_distance + radius) + radius


def prune_dominated_targets(
    candidates: DataFrame, count: int, metric: Metric
) -> DataFrame:
    """Drop each target dominated by ``count`` anchors, and add each cell's remaining candidate count as ``_length``.

    An anchor dominates a target if the whole cell lies on the anchor's side of their bisector. This prunes well even
    for a distant cluster, whose targets all have similar distances. ``_least_gap`` is the first anchor's ``_gap``.
    """
    distance_window = Window.partitionBy("cell").orderBy("_gap")
    running_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_columns = [*metric.place("target_geom", "_target"), "_gap"]
    distance, radius = F.col("_gap"), F.col("_radius")
    anchor_columns = {}
    is_dominated = F.lit(True)
    for rank in range(1, count + 1):
        anchor = f"_anchor{rank}"
        names = [*metric.place("target_geom", anchor), f"{anchor}_gap"]
        anchor_columns |= {
            name: F.nth_value(source, rank).over(running_window)
            for name, source in zip(names, target_columns)
        }
        anchor_distance = F.col(f"{anchor}_gap")
        min_squared_margin = (
            distance**2
            - anchor_distance**2
            - 2 * radius * metric.gap("_target", anchor)
        )
        is_dominated &= (
            min_squared_margin
            > metric.widened(anchor_distance + radius) ** 2
            - (anchor_distance + radius) ** 2
        )
    return (
        candidates.withColumns(anchor_columns)
        .where(~is_dominated.eqNullSafe(True))
        .select(*candidates.columns, F.col("_anchor1_gap").alias("_least_gap"))
        .withColumn("_length", F.count("*").over(full_window))
    )
