"""Tests for SimHash near-duplicate grouping and BK-tree search against an all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sitesieve.llm import bk_trees, jobs
from sitesieve.llm.simhash import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)
from tests.support.geometry import groups
from tests.support.world import get_executed_plan


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def group_by_brute_force(texts):
    """Return each text's fingerprint with the smallest index and the size of its connected component."""
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_by_index = {
        member: (min(group), len(group))
        for group in groups(range(len(texts)), edges)
        for member in group
    }
    return [
        (fingerprint, *component_by_index[i])
        for i, fingerprint in enumerate(fingerprints)
    ]


def make_clustered_fingerprints(seed, count):
    """Return distinct signed fingerprints, each within a few bits of one of two cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64), 0]
    flippable_bits = [1 << bit for bit in (63, *rng.sample(range(63), 24))]
    flip_masks = [
        sum(rng.sample(flippable_bits, rng.randrange(6))) for _ in range(count)
    ]
    return sorted(
        {(centres[i % 2] ^ mask) - 2**63 for i, mask in enumerate(flip_masks)}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 4])
def test_tree_search_finds_all_fingerprints_within_radius(radius):
    members = make_clustered_fingerprints(1, 300)
    probes = make_clustered_fingerprints(1, 400)
    nodes = bk_trees.build_tree(members)
    for parent, _, first_child, child_count in nodes:
        children = nodes[first_child : first_child + child_count]
        assert (
            len(
                {
                    distance
                    for child, distance, *_ in children
                    if distance == hamming_distance(parent, child)
                }
            )
            == child_count
        )
    trees = pa.array(
        [nodes] * len(probes),
        pa.list_(pa.struct({name: pa.int64() for name in "abcd"})),
    )
    pairs = [
        pair
        for level in bk_trees.search_trees(np.array(probes), trees, radius)
        for pair in zip(*level)
    ]
    assert sorted(pairs) == [
        (a, b) for a in probes for b in members if hamming_distance(a, b) <= radius
    ]


def test_splits_oversized_shards_without_losing_pairs(either_way):
    fingerprints = make_clustered_fingerprints(2, 500)
    fingerprints_df = either_way.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    shard_sizes = (
        bk_trees.shard(fingerprints_df, 2, 60).groupBy("mask", "bits").count().collect()
    )
    assert (
        max(row["count"] for row in shard_sizes) <= 60
        and len({row.mask for row in shard_sizes}) > 3
    )
    expected = {
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= 2
    }
    assert set(bk_trees.find_near_pairs(fingerprints_df, 2, 60).collect()) == expected


def test_trees_are_broadcast_only_within_threshold(spark, shuffling):
    plans = [
        get_executed_plan(
            bk_trees.find_near_pairs(session.range(9).toDF("fingerprint"), 2)
        )
        for session in (spark, shuffling)
    ]
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]


def test_groups_exact_duplicates_near_duplicates_and_edge_case_texts(either_way):
    words = prose(1, 900).split()
    variants = [" ".join(words[:step] + words[2 * step :]) for step in range(0, 40, 2)]
    texts = [
        *variants,
        *EDGE_CASE_TEXTS,
        variants[3].upper(),
        "É b c",
        "é b c",
        "a b " * 20_000,
        *[prose(2, 20)] * 30,
    ]
    rows = collect_sorted(near_duplicates(documents(either_way, texts)))
    expected = group_by_brute_force(texts)
    assert [
        (row["fingerprint"] % 2**64, row["component_id"], row["component_size"])
        for row in rows
    ] == expected
    assert any(
        hamming_distance(fingerprint, expected[component_id][0]) > 2
        for fingerprint, component_id, _ in expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = collect_sorted(
        near_duplicates(
            with_duplicate_and_null_id(documents(spark, ["one text", "another"]), 1)
        )
    )
    assert [
        (row["doc_id"], row["component_id"], row["component_size"]) for row in rows
    ] == [
        (0, 0, 1),
        (1, 1, 3),
        (1, 1, 3),
        (None, 1, 3),
    ]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_job_formats_fingerprints_as_hex(spark):
    texts = [
        row["text"]
        for row in collect_sorted(
            jobs.read_corpus_table(spark, get_sample_path("sf0.001"), "documents")
        )
    ]
    rows = collect_sorted(jobs.near_duplicate_groups(spark, get_sample_path("sf0.001")))
    expected = [
        (f"{fingerprint:016x}", *rest)
        for fingerprint, *rest in group_by_brute_force(texts)
    ]
    assert [tuple(row.values())[1:] for row in rows] == expected
