"""Exact Hamming-radius search over 64-bit fingerprints using sharded BK-trees (Burkhard and Keller 1973).

Two fingerprints that differ in at most r bits must match on at least one of any r + 1 disjoint bit blocks. Fingerprints
are therefore sharded by the value of each block, and oversized shards are split again on their unmasked bits. This
bounds the tree size without missing any pair. Trees are built on the executors, and only for shards with multiple members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.texts import lengths_to_offsets, concat_ranges
from sitesieve.operators.lookup import LookupTable
from sitesieve.runtime import checkpoint

_SHARD_COLUMNS = ["mask", "bits"]
# Nodes are stored in breadth-first order, so each node's children are contiguous. `edge` is the distance to the parent.
_NODE_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "edge": pa.int8(),
        "first_child": pa.int32(),
        "children": pa.int8(),
    }
)
_TREE_TYPE = (
    "array<struct<fingerprint:long, edge:tinyint, first_child:int, children:tinyint>>"
)
_PROBES_PER_CHUNK = 1_000


def build_tree(fingerprints: list[int]) -> list[tuple[int, int, int, int]]:
    """Build a BK-tree over distinct fingerprints, rooted at the first one, and return its nodes."""
    children: list[dict[int, int]] = [{} for _ in fingerprints]
    for new_node in range(1, len(fingerprints)):
        node = 0
        while node != new_node:
            distance = (
                (fingerprints[node] ^ fingerprints[new_node]) % 2**64
            ).bit_count()
            node = children[node].setdefault(distance, new_node)
    queue, nodes = [(0, 0)], []
    for edge, node in queue:
        nodes.append((fingerprints[node], edge, len(queue), len(children[node])))
        queue.extend(children[node].items())
    return nodes


def search_trees(
    probes: np.ndarray, trees: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search ``trees[i]`` for ``probes[i]``, yielding arrays of probes and their matches within the radius at each level.

    By the triangle inequality, a subtree can only match if its edge is within the radius of the probe-to-parent distance.
    """
    fingerprints, edges, first_children, child_counts = (
        field.to_numpy() for field in trees.flatten().flatten()
    )
    roots = lengths_to_offsets(trees.value_lengths())[:-1]
    probe, node = np.arange(len(probes)), roots
    while len(node):
        distance = np.bitwise_count(
            (probes[probe] ^ fingerprints[node]).view(np.uint64)
        ).astype(int)
        yield probes[probe[distance <= radius]], fingerprints[node[distance <= radius]]
        child = concat_ranges(roots[probe] + first_children[node], child_counts[node])
        should_visit = (
            np.abs(edges[child] - np.repeat(distance, child_counts[node])) <= radius
        )
        probe = np.repeat(probe, child_counts[node])[should_visit]
        node = child[should_visit]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into ``radius + 1`` blocks and return the mask extended by each."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def shard(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Assign each distinct ``fingerprint`` to shards keyed by ``mask`` and ``bits``, with at most ``tree_size`` members each."""
    if tree_size < 2**radius:
        raise ValueError(
            f"a radius of {radius} needs trees of {2**radius} fingerprints or more"
        )
    members_df, masks, assigned_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        map_entries = (
            f"{mask}L, array({', '.join(f'{refined}L' for refined in _refine_mask(mask, radius))})"
            for mask in masks
        )
        members_df = members_df.withColumn(
            "mask", F.explode(F.expr(f"map({', '.join(map_entries)})[mask]"))
        )
        if assigned_dfs:
            # Deduplicate, since adding blocks in a different order can produce the same mask.
            members_df = checkpoint(members_df.distinct())
        members_df = members_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = (
            members_df.groupBy(*_SHARD_COLUMNS)
            .count()
            .where(F.col("count") > tree_size)
            .select(*_SHARD_COLUMNS)
        )
        oversized_lookup = LookupTable(
            oversized_df, _SHARD_COLUMNS, masks=F.collect_set("mask")
        )
        assigned_dfs.append(
            oversized_lookup.join(members_df, ["fingerprint"], "left_anti")
        )
        members_df = oversized_lookup.join(
            members_df, ["fingerprint"], "left_semi"
        ).drop("bits")
        masks = oversized_lookup.measures["masks"]
    return reduce(DataFrame.unionByName, assigned_dfs)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = pa.array(
            map(build_tree, batch["members"].to_pylist()), pa.list_(_NODE_TYPE)
        )
        yield batch.select(_SHARD_COLUMNS).append_column("tree", trees)


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PROBES_PER_CHUNK):
            chunk = batch.slice(start, _PROBES_PER_CHUNK)
            for probes, matches in search_trees(
                chunk["fingerprint"].to_numpy(), chunk["tree"], radius
            ):
                yield pa.record_batch(
                    {"a": matches[matches < probes], "b": probes[matches < probes]}
                )


def find_near_pairs(
    fingerprints: DataFrame, radius: int, tree_size: int = 512
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within the radius, once per shard they share.

    The trees are broadcast if their measured size is within the broadcast limit; otherwise a shuffle join is used.
    """
    members_df = shard(fingerprints, radius, tree_size)
    shards_df = members_df.groupBy(*_SHARD_COLUMNS).agg(
        F.sort_array(F.collect_set("fingerprint")).alias("members")
    )
    trees_df = shards_df.where(F.size("members") > 1).mapInArrow(
        _build_trees, f"mask long, bits long, tree {_TREE_TYPE}"
    )
    probes_df = (
        LookupTable(trees_df, _SHARD_COLUMNS)
        .join(members_df, [])
        .select("fingerprint", "tree")
    )
    return probes_df.mapInArrow(partial(_probe_trees, radius=radius), "a long, b long")
