"""Multi-source shortest paths in a weighted graph.

The graph's links are partitioned into blocks of bounded size. Each iteration runs Dijkstra's algorithm in every
block with an updated node, and Spark propagates the improved routes to the other blocks. An iteration therefore
extends a route by a whole block rather than by one link.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.ordering import get_first_rows, with_row_number
from sitesieve.runtime import checkpoint, checkpoint_with_count

# Block size is also capped at one core's share of the links.
MAX_BLOCK_LINKS = 100_000

_ROUTE_COLUMNS = ["length", "source", "hops"]


def _relax_block(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one block and return the routes that are new or improve on ``known``."""
    adjacency = defaultdict(list)
    for a, b, length in links[["a", "b", "length"]].to_numpy().tolist():
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    best_routes = {
        node: tuple(route)
        for node, *route in known[["node", *_ROUTE_COLUMNS]].to_numpy().tolist()
    }
    queue = sorted((route, node) for node, route in best_routes.items())
    improved_nodes = set()
    while queue:
        route, node = heapq.heappop(queue)
        if route != best_routes[node]:
            continue
        for neighbour, length in adjacency[node]:
            candidate = (route[0] + length, route[1], route[2] + 1)
            if neighbour not in best_routes or candidate < best_routes[neighbour]:
                best_routes[neighbour] = candidate
                improved_nodes.add(neighbour)
                heapq.heappush(queue, (candidate, neighbour))
    return pd.DataFrame(
        [(node, *best_routes[node]) for node in improved_nodes],
        columns=["node", *_ROUTE_COLUMNS],
        dtype="int64",
    )


def compute_shortest_paths(
    links: DataFrame, sources: DataFrame, links_per_block: int = MAX_BLOCK_LINKS
) -> DataFrame:
    """Return the best route to each reachable ``node``, minimising ``length``, then ``source``, then ``hops``.

    ``links`` has endpoints ``a`` and ``b``, a positive integer ``length``, and a ``locality`` sort key that clusters
    nearby links. ``locality`` only affects the number of iterations. ``sources`` has a ``node`` column.
    """
    ordered_links = with_row_number(links, "position", ["locality", "a", "b"], start=0)
    links_per_core = (
        ordered_links.count() // links.sparkSession.sparkContext.defaultParallelism + 1
    )
    block_id = F.floor(F.col("position") / min(links_per_core, links_per_block))
    block_links = ordered_links.select("a", "b", "length", block_id.alias("block"))
    block_nodes = checkpoint(
        block_links.select(
            "block", F.explode(F.array("a", "b")).alias("node")
        ).distinct()
    )
    block_nodes = block_nodes.select(F.col("block").alias("home"), "node")
    zero = F.lit(0).cast("long")
    routes = updates = sources.distinct().withColumns(
        {"length": zero, "source": F.col("node"), "hops": zero}
    )
    while True:
        active_blocks = (
            block_nodes.join(updates, "node", "left_semi").select("home").distinct()
        )
        routes_by_block = (
            block_nodes.join(active_blocks, "home", "left_semi")
            .join(routes, "node")
            .groupBy("home")
        )
        links_by_block = block_links.join(
            active_blocks.toDF("block"), "block", "left_semi"
        ).groupBy("block")
        schema = "node long, length long, source long, hops long"
        updates, update_count = checkpoint_with_count(
            links_by_block.cogroup(routes_by_block).applyInPandas(_relax_block, schema)
        )
        if not update_count:
            return routes
        routes = checkpoint(
            get_first_rows(routes.unionByName(updates), ["node"], _ROUTE_COLUMNS)
        )
