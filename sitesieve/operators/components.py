"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.lookup import LargeLookupTable
from sitesieve.runtime import checkpoint_with_count

# Approximate cap on links per task (16 MB). A task also never gets more than one core's share of the graph.
_MAX_TASK_LINKS = 500_000


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest hash (``draw``) in its partition-local component."""
    arrays = [np.column_stack(batch.columns) for batch in batches]
    links = np.concatenate([np.empty((0, 4), np.int64), *arrays])
    # A seeded xxhash64 of a 64-bit id is a bijection, so each hash uniquely identifies its node.
    hashes, first_index, endpoints = np.unique(
        links[:, 2:], return_index=True, return_inverse=True
    )
    nodes = links[:, :2].ravel()[first_index]
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(hashes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "into": nodes[root], "draw": hashes[root]})


def _deduplicate_links(links: DataFrame) -> tuple[DataFrame, int]:
    ordered = links.select(
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    )
    return checkpoint_with_count(ordered.where(F.col("a") != F.col("b")).distinct())


def _compute_merges(
    links: DataFrame, num_partitions: int, seed: int
) -> LargeLookupTable:
    """Contract each partition, then merge each node into its candidate with the smallest hash across partitions.

    With a new seed in every iteration, this shrinks any graph by a constant factor.
    """
    hashes = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"draw_{endpoint}") for endpoint in "ab"
    )
    partitioned = links.repartitionByRange(num_partitions, "a", "b").select(
        "a", "b", *hashes
    )
    candidates = partitioned.mapInArrow(
        _contract_partition, "node long, into long, draw long"
    )
    return LargeLookupTable(
        candidates.groupBy("node").agg(F.min_by("into", "draw").alias("component")),
        ["node"],
    )


def connected_components(links: DataFrame) -> LargeLookupTable:
    """Return ``node`` and ``component`` for every node connected to another by the links ``a``, ``b`` (64-bit ids).

    Each component is labelled with the id of one of its nodes. The number of iterations is logarithmic in the size
    of the graph, regardless of its diameter, and high-degree nodes are salted like any other hot key.
    """
    links, link_count = _deduplicate_links(links)
    links_per_task = min(
        math.ceil(link_count / links.sparkSession.sparkContext.defaultParallelism),
        _MAX_TASK_LINKS,
    )
    history = []
    while link_count:
        history.append(
            _compute_merges(links, math.ceil(link_count / links_per_task), len(history))
        )
        if link_count <= links_per_task:
            break
        links, link_count = _deduplicate_links(_to_component_links(links, history[-1]))
    labels = (
        history.pop()
        if history
        else LargeLookupTable(links.toDF("node", "component"), ["node"], max_rows=0)
    )
    for merges in reversed(history):
        relabelled = with_component(
            merges.rows.toDF("node", "into"), "into", labels, spread_by=["node"]
        )
        labels = LargeLookupTable(relabelled.select("node", "component"), ["node"])
    return labels


def update_components(labels: LargeLookupTable, links: DataFrame) -> LargeLookupTable:
    """Incrementally update a ``connected_components`` result by merging the components that new links connect."""
    merges = connected_components(_to_component_links(links, labels))
    relabelled = with_component(
        labels.rows.toDF("node", "into"), "into", merges, spread_by=["node"]
    )
    new_labels = labels.join(merges.rows, [], "left_anti")
    return LargeLookupTable(
        relabelled.select("node", "component").unionByName(new_labels), ["node"]
    )


def _to_component_links(links: DataFrame, labels: LargeLookupTable) -> DataFrame:
    return with_endpoint_components(links, labels).select(
        F.col("of_a").alias("a"), F.col("of_b").alias("b")
    )


def with_endpoint_components(links: DataFrame, labels: LargeLookupTable) -> DataFrame:
    """Add the components of each link's endpoints as ``of_a`` and ``of_b``."""
    return with_component(
        with_component(links, "a", labels, "of_a", ["b"]), "b", labels, "of_b", ["a"]
    )


def with_component(
    df: DataFrame,
    node_col: str,
    labels: LargeLookupTable,
    output_col: str = "component",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the component of each row's node. An unlabelled node is its own component.

    If nodes repeat in ``df``, pass columns that distinguish those rows as ``spread_by`` to salt high-degree nodes.
    """
    lookup = labels.renamed({"node": node_col, "component": output_col})
    return lookup.join(df, spread_by, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
