"""Detect benchmark contamination using greedy string tiling with running Karp-Rabin matching (Wise 1993).

Tiles are shared word sequences that do not overlap in either text, so they cover an item even if its sentences were
reordered, interrupted or partly edited. Every tile contains a seed, an n-gram of the minimum tile length. Documents
and items are joined on their seeds, and a pair is tiled only if the shared seeds could reach the coverage threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.bit_filter import build_bit_filter, might_contain
from sitesieve.llm.texts import RollingHash, Words, iter_text_chunks, mix_bits
from sitesieve.operators.lookup import LookupTable, with_group_aggregates
from sitesieve.operators.ordering import with_unique_id
from sitesieve.runtime import checkpoint, checkpoint_with_count

# A seed shared by more items than this is a common phrase. Joining on it would pair every document that contains it
# with all of those items.
_COMMON_PHRASE_ITEM_THRESHOLD = 8
_TILE_TYPE = pa.struct(
    {"doc_word": pa.int32(), "item_word": pa.int32(), "words": pa.int32()}
)
_TILES_TYPE = "array<struct<doc_word:int, item_word:int, words:int>>"


class _TilingSequence:
    """A token sequence being tiled, with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.is_marked = np.zeros(len(tokens), bool)
        self._running = RollingHash(mix_bits(tokens.astype(np.uint64) + 1))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all n-grams of the given length that contain no marked token."""
        marked_before = np.concatenate([[0], np.cumsum(self.is_marked)])
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._running.of(starts, starts + length)


def _matches(
    doc: _TilingSequence, item: _TilingSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the offsets of matching unmarked n-grams in item order, skipping tokens marked during iteration."""
    (doc_starts, doc_hashes), (item_starts, item_hashes) = doc.free_runs(
        length
    ), item.free_runs(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    starts_by_hash = defaultdict(list)
    for start, ngram_hash in zip(
        doc_starts[is_shared][::-1].tolist(), doc_hashes[is_shared][::-1].tolist()
    ):
        starts_by_hash[ngram_hash].append(start)
    for item_start, ngram_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(item_start, item_start + length)
        starts_desc = starts_by_hash.get(ngram_hash)
        while (
            starts_desc
            and doc.is_marked[starts_desc[-1] : starts_desc[-1] + length].any()
        ):
            starts_desc.pop()
        if starts_desc and not item.is_marked[item_span].any():
            for start in reversed(starts_desc):
                doc_span = slice(start, start + length)
                if not doc.is_marked[doc_span].any() and np.array_equal(
                    doc.tokens[doc_span], item.tokens[item_span]
                ):
                    yield start, item_start
                    break


def greedy_tiles(
    doc_tokens: np.ndarray, item_tokens: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest unmarked match of at least ``min_length`` tokens.

    Returns ``(doc_start, item_start, length)`` for each tile.
    """
    doc = _TilingSequence(doc_tokens)
    item = _TilingSequence(item_tokens)
    tiles = []
    upper_bound = min(len(doc_tokens), len(item_tokens)) + 1
    while any(_matches(doc, item, min_length)):
        length = min_length
        while upper_bound - length > 1:
            mid = (length + upper_bound) // 2
            length, upper_bound = (
                (mid, upper_bound) if any(_matches(doc, item, mid)) else (length, mid)
            )
        for doc_start, item_start in _matches(doc, item, length):
            doc.is_marked[doc_start : doc_start + length] = item.is_marked[
                item_start : item_start + length
            ] = True
            tiles.append((doc_start, item_start, length))
        upper_bound = length
    return tiles


def _hash_seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and signed hash of every ``length``-word n-gram that lies within a single text."""
    ngram_count = len(words.owners) - length + 1
    starts = np.flatnonzero(
        words.owners[: max(ngram_count, 0)] == words.owners[length - 1 :]
    )
    return starts, RollingHash(words.hashes()).of(starts, starts + length).view(
        np.int64
    )


def _extract_item_seeds(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        words = Words(texts)
        starts, seeds = _hash_seeds(words, length)
        row_ids = words.owners[starts]
        yield pa.record_batch(
            {
                "item": rows["item"].take(row_ids),
                "item_words": words.counts[row_ids],
                "start": starts,
                "seed": seeds,
            }
        )


def _extract_doc_seeds(
    batches: Iterator[pa.RecordBatch], length: int, sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        words = Words(texts)
        starts, seeds = _hash_seeds(words, length)
        is_candidate = might_contain(sieve, seeds)
        row_ids, seeds = np.unique(
            [words.owners[starts[is_candidate]], seeds[is_candidate]], axis=1
        )
        yield pa.record_batch({"digest": rows["digest"].take(row_ids), "seed": seeds})


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, length: int, min_coverage: float
) -> DataFrame:
    """Return the (``digest``, ``item``) pairs whose shared seeds span at least ``min_coverage`` of the item.

    Seed coverage is an upper bound on tile coverage.
    """
    schema = "item long, item_words long, start long, seed long"
    span_union = F.array_distinct(F.flatten(F.collect_list("span")))
    seeds, seed_count = checkpoint_with_count(
        items.mapInArrow(partial(_extract_item_seeds, length=length), schema)
        .withColumn("span", F.sequence("start", F.col("start") + length - 1))
        .groupBy("item", "item_words", "seed")
        .agg(span_union.alias("span"))
    )
    # Assume common phrases match and skip their join, unless they alone would make every document a candidate.
    flagged = with_group_aggregates(
        seeds, ["seed"], "item", is_stock=F.count("*") > _COMMON_PHRASE_ITEM_THRESHOLD
    )
    common = (
        flagged.where("is_stock")
        .groupBy("item", "item_words")
        .agg(F.size(span_union).alias("granted"))
    )
    assumed_matches = common.where(
        F.col("granted") / F.col("item_words") < min_coverage
    ).drop("item_words")
    index = (
        flagged.join(assumed_matches, "item", "left")
        .where("NOT is_stock OR granted IS NULL")
        .drop("is_stock")
    )

    extract_seeds = partial(
        _extract_doc_seeds,
        length=length,
        sieve=build_bit_filter(seeds, "seed", seed_count),
    )
    # Duplicate texts share a digest, so they are joined and tiled only once.
    doc_seeds = checkpoint(
        docs.select("digest", "text")
        .mapInArrow(extract_seeds, "digest binary, seed long")
        .distinct()
    )
    shared_seeds = LookupTable(index, ["seed"]).join(doc_seeds, ["digest"])
    overlap = shared_seeds.groupBy("digest", "item", "item_words", "granted").agg(
        F.size(span_union).alias("spanned")
    )
    return overlap.where(
        F.expr("(spanned + coalesce(granted, 0)) / item_words") >= min_coverage
    ).select("digest", "item")


def _tile(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        tilings, coverages = [], []
        for pair in zip(texts, rows["item_text"].to_pylist()):
            words, token_ids = Words(list(pair)), {}
            tokens = np.array(
                [
                    token_ids.setdefault(word, len(token_ids))
                    for word in words.spellings()
                ]
            )
            tilings.append(
                greedy_tiles(*np.split(tokens, words.counts[:1]), min_length)
            )
            coverages.append(
                sum(length for _, _, length in tilings[-1]) / words.counts[1]
            )
        yield pa.record_batch(
            [
                rows["digest"],
                rows["item_id"],
                pa.array(coverages),
                pa.array(tilings, pa.list_(_TILE_TYPE)),
            ],
            ["digest", "item_id", "coverage", "tiles"],
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Check each row of ``docs`` (``doc_id``, ``text``) against every item in ``benchmark`` (``item_id``, ``text``).

    A document is ``contaminated`` if tiles cover at least ``min_coverage`` of any item's words, and ``n_items``
    counts those items. ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by lowest id; for a clean document they are null, 0 and empty. Each tile holds its zero-based word offset
    in both texts and its length.

    Case and punctuation are ignored. Texts that are null or shorter than ``min_tile_words`` never match. Items are
    deduplicated by text, keeping the lowest id. Duplicate documents and those with a null id each get a result row.
    """
    if min_tile_words < 1 or min_coverage <= 0:
        raise ValueError(
            "the least tile length and the least coverage must be positive"
        )
    items = with_unique_id(
        benchmark.groupBy("text").agg(F.min("item_id").cast("long").alias("item_id")),
        "item",
    )
    hashed_docs = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    pairs = checkpoint(
        _find_candidate_pairs(hashed_docs, items, min_tile_words, min_coverage)
    )
    candidates = LookupTable(pairs.select("digest").distinct(), ["digest"]).join(
        hashed_docs, ["doc_id"], "left_semi"
    )
    doc_texts = candidates.select("digest", "text").dropDuplicates(["digest"])
    item_texts = LookupTable(items.withColumnRenamed("text", "item_text"), ["item"])
    tiled = (
        item_texts.join(pairs, ["digest"])
        .join(doc_texts, "digest")
        .mapInArrow(
            partial(_tile, min_length=min_tile_words),
            f"digest binary, item_id long, coverage double, tiles {_TILES_TYPE}",
        )
    )
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    matches = tiled.where(F.col("coverage") >= min_coverage)
    contaminated = matches.groupBy("digest").agg(
        best_match.alias("best"), F.count("*").alias("n")
    )
    return (
        LookupTable(contaminated, ["digest"])
        .join(hashed_docs.drop("text"), ["doc_id"], "left")
        .select(
            "doc_id",
            F.isnotnull("n").alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.tiles", F.array()).alias("tiles"),
        )
    )
