"""Approximate maximum inner product search with an LSH Forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of long random-hyperplane hashes, so similar vectors share long prefixes. A query descends
every tree to its longest matching prefix, then ascends all trees synchronously until the subtrees contain enough
candidates. The candidates are scored exactly.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and queries into blocks. Each task
searches one shard for one block. The number of candidates needed (the search effort) depends on the data, so it is
calibrated first against a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.texts import concat_ranges
from sitesieve.operators.ordering import get_first_rows, top_rows
from sitesieve.runtime import checkpoint_with_metrics

HASH_BITS = 48
_QUERIES_PER_CHUNK = 256
_MATCH_COLUMNS = {
    "query_id": np.int64,
    "vec_id": np.int64,
    "score": np.float64,
    "effort": np.int64,
}
_MATCH_SCHEMA = "query_id long, vec_id long, score double, effort long"


class PrefixForest:
    """LSH Forest over one shard, stored as a single sorted array in which each hash is prefixed by its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        # Add a dimension that gives all vectors the same norm, so ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._planes = np.random.default_rng(0).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS)
        )
        hashes = self._strings(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        order = np.argsort(hashes, axis=None)
        self.row_strings = hashes
        self._sorted = hashes.ravel()[order]
        self._rows = order // trees

    def query_strings(self, queries: np.ndarray) -> np.ndarray:
        """Return the hash of each query in each tree."""
        return self._strings(np.column_stack([queries, np.zeros(len(queries))]))

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        bit_weights = 2.0 ** np.arange(HASH_BITS)
        hashes = np.column_stack(
            [(vectors @ planes > 0) @ bit_weights for planes in self._planes]
        )
        return hashes.astype(np.int64) + (np.arange(len(self._planes)) << HASH_BITS)

    @staticmethod
    def common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bits, which is negative for hashes from different trees."""
        return HASH_BITS - np.frexp(left ^ right)[1]

    def subtrees(
        self, hashes: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of the entries that share each hash's first ``depth`` bits."""
        width = np.int64(1) << (HASH_BITS - depth[:, None])
        lower_bounds = hashes & -width
        starts = np.searchsorted(self._sorted, lower_bounds)
        return starts, np.searchsorted(self._sorted, lower_bounds + width) - starts

    def candidates(self, hashes: np.ndarray, effort: int) -> list[np.ndarray]:
        """Return each query's candidate rows from the deepest level whose subtrees total at least ``effort`` entries."""
        positions = np.searchsorted(self._sorted, hashes)
        neighbours = (
            self._sorted.take(indices, mode="clip")
            for indices in (positions - 1, positions)
        )
        depth = np.max(
            [self.common_prefix(hashes, neighbour) for neighbour in neighbours],
            axis=(0, 2),
        )
        starts, sizes = self.subtrees(hashes, depth)
        while len(
            pending := np.flatnonzero((sizes.sum(axis=1) < effort) & (depth > 0))
        ):
            depth[pending] -= 1
            starts[pending], sizes[pending] = self.subtrees(
                hashes[pending], depth[pending]
            )
        return [
            np.flatnonzero(np.bincount(self._rows[concat_ranges(*subtrees)]))
            for subtrees in zip(starts, sizes)
        ]

    def efforts_to_reach(
        self, hashes: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the minimum effort at which each row becomes a candidate for a single query."""
        depth = self.common_prefix(self.row_strings[row_indices], hashes).max(axis=1)
        entries_below = self.subtrees(hashes, np.minimum(depth + 1, HASH_BITS))[1].sum(
            axis=1
        )
        return np.where(depth < HASH_BITS, entries_below + 1, 1)


def _to_embedding_matrix(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded float64 matrix."""
    table = table.sort_by("vec_id")
    vectors = table["embedding"].combine_chunks()
    matrix = np.zeros((len(table), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), matrix


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    dimensions: int,
    count: int,
    trees: int,
    effort: int | None,
) -> pa.Table:
    """Return the top ``count`` matches in the shard for each query in the block.

    If ``effort`` is None, run an exact search and report the effort needed to find each match.
    """
    matches = [[np.zeros(0, dtype) for dtype in _MATCH_COLUMNS.values()]]
    if len(block) and len(shard):
        (query_ids, queries), (ids, vectors) = _to_embedding_matrix(
            block, dimensions
        ), _to_embedding_matrix(shard, dimensions)
        forest = PrefixForest(vectors, trees)
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            hashes = forest.query_strings(queries[start : start + _QUERIES_PER_CHUNK])
            candidates = (
                forest.candidates(hashes, effort)
                if effort
                else [np.arange(len(ids))] * len(hashes)
            )
            for query_id, query, query_hashes, rows in zip(
                query_ids[start:], queries[start:], hashes, candidates
            ):
                rows = rows[ids[rows] != query_id]
                # Unlike matmul, einsum rounds identical vectors the same way at any position, so their scores tie.
                scores = np.einsum("ij,j->i", vectors[rows], query)
                top_k_with_ties = np.flatnonzero(
                    scores >= np.sort(scores)[-count:].min(initial=np.inf)
                )
                top_k = top_k_with_ties[
                    np.argsort(-scores[top_k_with_ties], kind="stable")[:count]
                ]
                efforts = (
                    np.full(len(top_k), effort)
                    if effort
                    else forest.efforts_to_reach(query_hashes, rows[top_k])
                )
                matches.append(
                    [
                        np.full(len(top_k), query_id),
                        ids[rows[top_k]],
                        scores[top_k],
                        efforts,
                    ]
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], list(_MATCH_COLUMNS)
    )


class _EmbeddingTable(NamedTuple):
    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def usable(cls, df: DataFrame) -> _EmbeddingTable:
        is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
        is_nonzero = F.exists("embedding", lambda value: value != 0)
        keyed_df = df.select(F.col("vec_id").cast("long"), "embedding").dropna(
            subset="vec_id"
        )
        valid_df = keyed_df.where(is_finite & is_nonzero)
        return cls.stored(get_first_rows(valid_df, ["vec_id"], ["embedding"]))

    @classmethod
    def stored(cls, df: DataFrame) -> _EmbeddingTable:
        df, metrics = checkpoint_with_metrics(
            df, count=F.count("*"), dimensions=F.max(F.size("embedding"))
        )
        return cls(df, metrics["count"], metrics["dimensions"] or 0)


def _search_all_shards(
    queries: _EmbeddingTable,
    vectors: _EmbeddingTable,
    search_fn: Callable,
    count: int,
    task_rows: int,
) -> DataFrame:
    """Search every shard with every query block and return each query's top ``count`` matches across all shards."""
    parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries.count / task_rows), 1)
    num_shards = max(math.ceil(vectors.count / task_rows), parallelism)

    def assign_tasks(
        table: _EmbeddingTable,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = table.rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        task_id = F.col("block").cast("long") * num_shards + F.col("shard")
        return replicated_df.select(
            task_id.alias("task"),
            F.col("vec_id").alias("vec_id"),
            F.col("embedding").alias("embedding"),
        )

    task_dfs = assign_tasks(
        queries, "block", num_blocks, "shard", num_shards
    ), assign_tasks(vectors, "shard", num_shards, "block", num_blocks)
    # Use more partitions than searches so that few searches hash to the same partition.
    num_partitions = min(4 * num_blocks * num_shards, 64 * parallelism)
    left, right = (
        df.repartition(num_partitions, "task").groupBy("task") for df in task_dfs
    )
    matches_df = left.cogroup(right).applyInArrow(
        lambda block, shard: search_fn(block, shard), _MATCH_SCHEMA
    )
    return top_rows(matches_df, ["query_id"], [F.desc("score"), "vec_id"], count)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    target_recall: float = 0.96,
    trees: int = 64,
    sample_queries: int = 200,
    task_rows: int = 16_384,
) -> DataFrame:
    """Find each query's approximate top ``count`` vectors by inner product, excluding the vector with the same id.

    Both inputs have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (1-based, with ties going to
    the smaller id), ``vec_id``, the exact ``score``, and ``sample_recall``: the recall measured on at most
    ``sample_queries`` queries, which is at least ``target_recall``.

    Rows are dropped if their id is null or their vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
    """
    queries = _EmbeddingTable.usable(queries)
    vectors = _EmbeddingTable.usable(vectors)
    search_fn = partial(
        _search_shard,
        dimensions=max(queries.dimensions, vectors.dimensions),
        count=count,
        trees=trees,
    )
    sample = _EmbeddingTable.stored(
        queries.rows.orderBy(F.xxhash64("vec_id")).limit(sample_queries)
    )
    ground_truth_df = _search_all_shards(
        sample, vectors, partial(search_fn, effort=None), count, task_rows
    )
    required_efforts = np.append(
        ground_truth_df.select("effort").toArrow()["effort"].to_numpy(), 1
    )
    # Each row has one entry per tree, so the second bound guarantees enough candidates after excluding the self-match.
    effort = max(
        int(np.quantile(required_efforts, target_recall, method="higher")),
        trees * (count + 1),
    )
    matches_df = _search_all_shards(
        queries, vectors, partial(search_fn, effort=effort), count, task_rows
    )
    return matches_df.select(
        "query_id",
        "rank",
        "vec_id",
        "score",
        F.lit(np.mean(required_efforts <= effort)).alias("sample_recall"),
    )
