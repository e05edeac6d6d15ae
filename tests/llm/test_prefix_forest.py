"""Tests for nearest-neighbour search with the hash-prefix forest against a brute-force reference."""

import math

import numpy as np
import pytest

from sitesieve.llm import jobs
from sitesieve.llm.prefix_forest import PrefixForest, find_nearest_neighbours
from tests.llm.support import collect_sorted, get_sample_path, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, jobs.SCHEMAS["embeddings"])
    )


def make_clustered_vectors(count, noise, dimensions=24):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((count // 40, dimensions))
    return (
        centroids[np.arange(count) % len(centroids)]
        + noise * rng.standard_normal((count, dimensions))
    ).astype("f4")


def compute_recall(rows, vectors, query_ids, count):
    """Return recall@``count`` for the result rows, asserting that their scores and ranking are exact."""
    dot_products = vectors.astype(float)[query_ids] @ vectors.astype(float).T
    dot_products[np.arange(len(query_ids)), query_ids] = -np.inf
    rows, hits = sorted(rows), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, count + 1)
    ]
    for i, scores in enumerate(dot_products):
        neighbours = rows[i * count : (i + 1) * count]
        expected_scores = sorted(
            scores[[row.vec_id for row in neighbours]], reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            expected_scores, rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-scores)[:count])
        )
    return hits / len(rows)


def test_candidates_are_rows_with_longest_common_prefixes():
    vectors = make_clustered_vectors(2000, 0.3).astype(float)
    forest = PrefixForest(vectors, trees=8)
    query_hashes = forest.query_strings(vectors[:30])
    candidates = forest.candidates(query_hashes, 150)
    for query_hash, row_indices in zip(query_hashes, candidates):
        prefix_lengths = forest.common_prefix(forest.row_strings, query_hash)
        depth = max(
            level for level in range(49) if (prefix_lengths >= level).sum() >= 150
        )
        assert (
            row_indices.tolist()
            == np.flatnonzero(prefix_lengths.max(axis=1) >= depth).tolist()
        )
        assert (
            row_indices.tolist()
            == np.flatnonzero(
                forest.efforts_to_reach(query_hash, np.arange(2000)) <= 150
            ).tolist()
        )
    assert np.mean([len(row_indices) for row_indices in candidates]) < 300


@pytest.mark.parametrize(
    ("noise", "longest"),
    [(0.2, 1), (5.0, 1), (0.5, 8)],
    ids=["clusters", "noise", "lengths"],
)
def test_recall_meets_target_across_multiple_shards_and_blocks(spark, noise, longest):
    vectors = (
        make_clustered_vectors(6000, noise)
        * np.linspace(1, longest, 6000, dtype="f4")[:, None]
    )
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours = find_nearest_neighbours(
        embeddings_df.where("vec_id % 2 = 0"),
        embeddings_df,
        10,
        trees=16,
        task_rows=2000,
    ).collect()
    recall = compute_recall(neighbours, vectors, range(0, 6000, 2), 10)
    assert 0.93 < recall == pytest.approx(neighbours[0].sample_recall, abs=0.03)


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [0.1, 0.7]),
        (1, [0.1, 0.7]),
        (2, [-1.0]),
        (2, [5.0, 5.0]),
        *((vec_id, [0.3, 0.9]) for vec_id in (5, 4, 3)),
    ]
    embeddings_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours = sorted(
        find_nearest_neighbours(
            embeddings_df.where("vec_id IN (1, 4) OR vec_id >= 10"), embeddings_df, 20
        ).collect()
    )
    assert [row[:3] for row in neighbours] == [
        *((1, rank, vec_id) for rank, vec_id in enumerate([3, 4, 5, 2], 1)),
        *((4, rank, vec_id) for rank, vec_id in enumerate([3, 5, 1, 2], 1)),
    ]


def test_identical_vectors_return_smallest_ids(spark):
    embeddings_df = table(spark, [(vec_id, [0.3, -0.1, 0.7]) for vec_id in range(5000)])
    neighbours = sorted(
        find_nearest_neighbours(
            embeddings_df.where("vec_id IN (1, 4000)"), embeddings_df, 3
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 2, 3, 0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(table(spark, rows), table(spark, rows), 5).collect()
        == []
    )


def test_job_queries_every_twentieth_vector(spark):
    rows = collect_sorted(
        jobs.read_corpus_table(spark, get_sample_path("sf0.1"), "embeddings"), "vec_id"
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, get_sample_path("sf0.1")).collect(),
            vectors,
            range(0, 2000, 20),
            20,
        )
        >= 0.95
    )
