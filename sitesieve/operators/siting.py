"""Greedy maximum coverage: select the grid cells that cover the most points.

A cell's marginal gain can only decrease as other cells are selected. One pass over all points therefore yields a
shortlist, and the greedy selection only processes the points near it. If a pick ranks below the initial gain of the
last shortlisted cell, the search is retried with a longer shortlist, so the result matches the plain greedy algorithm.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sitesieve.functions.geometry import make_lonlat_point, mapped, point
from sitesieve.operators.proximity import RadiusIndex
from sitesieve.runtime import checkpoint, checkpoint_with_count

_CANDIDATES_PER_PICK = 100
_PICK_TYPE = pa.struct(
    {
        "pick_no": pa.int32(),
        "cell_x": pa.int32(),
        "cell_y": pa.int32(),
        "sites_gained": pa.int64(),
        "sites_left": pa.int64(),
    }
)

# A candidate cell is encoded as one integer that sorts by column, then row: column * _STRIDE + row + _STRIDE / 2.
_STRIDE = 2**32


def _build_candidate_cells(
    located_points: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Return a point layer with the centre of every non-empty grid cell."""
    x, y = F.col("x"), F.col("y")
    cells = located_points.select(
        *(
            F.floor(F.col(f"geom.{axis}") * cells_per_degree).alias(axis)
            for axis in "xy"
        )
    )
    return cells.distinct().select(
        (x * _STRIDE + y + _STRIDE // 2).alias("candidate"),
        make_lonlat_point(
            (x + 0.5) / cells_per_degree, (y + 0.5) / cells_per_degree
        ).alias("geom"),
    )


def _sort_by_gain(gains: DataFrame) -> DataFrame:
    return gains.orderBy(F.desc("gain"), "candidate")


def _select_greedy_picks(pairs: DataFrame, key: str, picks: int) -> list[Row]:
    """Return the ``candidate`` and ``gain`` of each greedy pick, given (point, covering candidate) pairs."""
    # The grid bounds the number of candidates per point. Points covered by the same candidates are aggregated.
    coverage = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list("candidate")).alias("reached_by")
    )
    uncovered_groups = checkpoint(coverage.groupBy("reached_by").count())
    selected = []
    while len(selected) < picks:
        candidate_counts = uncovered_groups.select(
            F.explode("reached_by").alias("candidate"), "count"
        )
        best = _sort_by_gain(
            candidate_counts.groupBy("candidate").agg(F.sum("count").alias("gain"))
        ).first()
        if best is None:
            break
        selected.append(best)
        uncovered_groups = uncovered_groups.where(
            ~F.array_contains("reached_by", best.candidate)
        )
    return selected


def _select_exact_picks(
    located_points: DataFrame,
    key: str,
    candidates: DataFrame,
    radius_m: float,
    picks: int,
) -> list[Row]:
    pairs = RadiusIndex(candidates, radius_m).pairs(located_points, key)
    per_candidate = pairs.groupBy("candidate", "target_geom.x", "target_geom.y").agg(
        F.count("*").alias("gain")
    )
    gains, candidate_count = checkpoint_with_count(per_candidate)
    shortlist_size = _CANDIDATES_PER_PICK * max(picks, 1)
    while True:
        shortlist = checkpoint(_sort_by_gain(gains).limit(shortlist_size))
        cutoff = shortlist.orderBy("gain", F.desc("candidate")).first()
        centres = shortlist.select(
            "candidate", point(F.col("x"), F.col("y")).alias("geom")
        )
        selected = _select_greedy_picks(
            RadiusIndex(centres, radius_m).pairs(located_points, key), key, picks
        )
        confirmed = [
            pick
            for pick in selected
            if (-pick.gain, pick.candidate) <= (-cutoff.gain, cutoff.candidate)
        ]
        if len(confirmed) == picks or shortlist_size >= candidate_count:
            return selected
        shortlist_size *= 8


def select_max_coverage_cells(
    points: DataFrame, key: str, radius_m: float, picks: int, cells_per_degree: int
) -> DataFrame:
    """Select up to ``picks`` non-empty cells, each covering the most points not covered by an earlier pick.

    A cell covers the points within ``radius_m`` of its centre. Ties are broken by lowest column, then lowest row.
    """
    located_points, uncovered_count = checkpoint_with_count(
        mapped(points).select(key, "geom")
    )
    records = []
    for pick in _select_exact_picks(
        located_points,
        key,
        _build_candidate_cells(located_points, cells_per_degree),
        radius_m,
        picks,
    ):
        uncovered_count -= pick.gain
        column, row = divmod(pick.candidate, _STRIDE)
        records.append(
            (len(records) + 1, column, row - _STRIDE // 2, pick.gain, uncovered_count)
        )
    return points.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(records, _PICK_TYPE))
    )
