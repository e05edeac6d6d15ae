"""Greedy allocation of points to capacity-limited targets, shortest links first.

Processing all links in order yields the unique stable matching, so deferred acceptance (Gale and Shapley 1962)
reaches the same result in parallel. Each block of neighbouring targets processes its own shortest links.
A point keeps its best grant across blocks and permanently drops its longer links, which frees capacity for
the next iteration. The block grid shifts between iterations, so block boundaries do not stall convergence.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import top_rows
from sitesieve.runtime import checkpoint, checkpoint_with_count, get_shuffle_partitions

# Approximate limits on targets per task and links per target, regardless of input size.
_TARGETS_PER_BLOCK = 1000
_LINKS_PER_TARGET = 1000
# Targets with more links than this are trimmed in a separate shuffle, to avoid skewing their block's task.
_HOT_TARGET_LINK_THRESHOLD = 4000
_GOLDEN_RATIO = 0.6180339887498949
_LINK_SORT_COLUMNS = ["distance_m", "point", "target"]


def _allocate_in_block(links: pa.Table, capacity: int, shown: int) -> pa.Table:
    """Return one block's granted links, plus an ungranted row per unfilled target with more than ``shown`` links."""
    links = links.sort_by([(name, "ascending") for name in _LINK_SORT_COLUMNS])
    point_ids, target_ids = (
        links[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in _LINK_SORT_COLUMNS[1:]
    )
    is_eligible = links["rank"].to_numpy() <= shown
    is_assigned = np.zeros(len(links), bool)
    remaining_capacity = np.full(len(links), capacity)
    selected_indices = []
    for chunk in np.array_split(np.arange(len(links)), math.isqrt(len(links))):
        # Most links are ruled out by earlier ones, so skip them with a vectorized filter.
        for idx in chunk[
            (remaining_capacity[target_ids[chunk]] > 0)
            & ~(is_assigned[point_ids[chunk]] & is_eligible[chunk])
        ].tolist():
            if remaining_capacity[target_ids[idx]] > 0 and not (
                is_assigned[point_ids[idx]] and is_eligible[idx]
            ):
                selected_indices.append(idx)
                is_assigned[point_ids[idx]] |= is_eligible[idx]
                remaining_capacity[target_ids[idx]] -= is_eligible[idx]
    result = links.select(_LINK_SORT_COLUMNS).append_column(
        "is_granted", pa.array(is_eligible)
    )
    return result.take(pa.array(selected_indices, pa.int64()))


def _assign_blocks(targets: DataFrame, tile_degrees: float, shift: float) -> DataFrame:
    tile = F.xxhash64(
        *(F.floor(F.col(f"geom.{axis}") / tile_degrees + shift) for axis in "xy")
    )
    tiled = targets.select("target", "is_crowded", tile.alias("tile"))
    blocks_per_tile = tiled.groupBy("tile").agg(
        F.ceil(F.count("*") / _TARGETS_PER_BLOCK).alias("shares")
    )
    block = F.xxhash64("tile", F.pmod(F.xxhash64("target"), "shares"))
    return tiled.join(blocks_per_tile, "tile").select(
        "target", "is_crowded", block.alias("block")
    )


def _allocate_per_block(
    links: DataFrame, blocks: DataFrame, capacity: int
) -> DataFrame:
    """Run the greedy allocation independently in each block, over the shortest links of its targets."""
    max_rank = max(_LINKS_PER_TARGET - 1, capacity)
    block_links = LookupTable(blocks, ["target"]).join(links, ["point"])
    trimmed_links = top_rows(
        block_links.where("is_crowded"), ["target"], _LINK_SORT_COLUMNS, max_rank + 1
    ).drop("rank")
    bounded_links = (
        block_links.where("NOT is_crowded").union(trimmed_links).drop("is_crowded")
    )
    partitioned = bounded_links.repartition(
        get_shuffle_partitions(links.sparkSession), "block"
    )
    by_block = top_rows(
        partitioned, ["block", "target"], _LINK_SORT_COLUMNS, max_rank + 1
    ).groupBy("block")
    schema = "distance_m double, point long, target long, is_granted boolean"
    return by_block.applyInArrow(
        lambda block: _allocate_in_block(block, capacity, max_rank), schema
    )


def allocate(
    links: DataFrame,
    key: str,
    targets: DataFrame,
    target_key: str,
    capacity: int,
    tile_degrees: float = 6.0,
) -> DataFrame:
    """Return the granted links, with at most one per point and at most ``capacity`` per target.

    ``links`` holds both keys and ``distance_m``, and is processed by distance, then point key, then target key.
    Target positions are used only for partitioning.
    """
    links = links.select(
        "distance_m", F.col(key).alias("point"), F.col(target_key).alias("target")
    )
    hot_target_flags = links.groupBy("target").agg(
        (F.count("*") > _HOT_TARGET_LINK_THRESHOLD).alias("is_crowded")
    )
    targets = checkpoint(
        mapped(targets)
        .select(F.col(target_key).alias("target"), "geom")
        .join(hot_target_flags, "target")
    )
    sort_key = F.struct("distance_m", "target")
    for iteration in count():
        blocks = _assign_blocks(targets, tile_degrees, iteration * _GOLDEN_RATIO)
        block_results, result_count = checkpoint_with_count(
            _allocate_per_block(links, blocks, capacity)
        )
        grants = block_results.where("is_granted").drop("is_granted")
        best_grants = LookupTable(
            grants.groupBy("point").agg(F.min(sort_key).alias("best")),
            ["point"],
            served=F.count("*"),
        )
        if best_grants.measures["served"] == result_count:
            return grants.withColumnsRenamed({"point": key, "target": target_key})
        remaining_links = best_grants.join(links, ["target"], "left").where(
            F.col("best").isNull() | (sort_key <= F.col("best"))
        )
        links = checkpoint(remaining_links.select(*_LINK_SORT_COLUMNS))
