"""Detect near-duplicate documents using SimHash fingerprints (Charikar 2002; Manku et al. 2007)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitesieve.llm.bk_trees import find_near_pairs
from sitesieve.llm.texts import map_texts
from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.lookup import LookupTable
from sitesieve.runtime import checkpoint

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the text's signed 64-bit SimHash, in which a bit is set if over half of the shingle hashes set it."""
    # On bytes, lower() only affects A to Z, and split() only splits on ASCII whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, tree_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its near-duplicate cluster.

    Fingerprints within Hamming distance ``max_bits`` are linked. ``component_id`` is the smallest id in the connected
    component, and ``component_size`` is its row count. Text shorter than a shingle is treated as a single shingle.
    Text that is null or has no words gets fingerprint zero, which is linked like any other. Duplicate rows are
    preserved, and ``component_id`` is null only if every id in the component is null.

    Fingerprints are deduplicated before the search, so large groups of exact duplicates add no search cost.
    """
    fingerprint_col = map_texts(
        lambda texts: pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        ),
        "long",
    )
    fingerprints_df = checkpoint(
        docs.select("doc_id", fingerprint_col.alias("fingerprint"))
    )
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = checkpoint(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    component_labels = connected_components(
        find_near_pairs(distinct_df, max_bits, tree_size)
    )
    clusters_df = (
        with_component(distinct_df, "fingerprint", component_labels)
        .groupBy("component")
        .agg(
            F.min("first_id").alias("component_id"),
            F.sum("rows").alias("component_size"),
        )
        .where("component_size > 1")
    )
    labelled_df = with_component(
        fingerprints_df, "fingerprint", component_labels, spread_by=["doc_id"]
    )
    return (
        LookupTable(clusters_df, ["component"])
        .join(labelled_df, ["doc_id"], "left")
        .select(
            "doc_id",
            "fingerprint",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )
