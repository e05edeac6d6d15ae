"""Sharded version of the ``kneser_ney`` models, covering every word and bigram in a corpus.

Bigrams are partitioned by their second word, so each shard has the full continuation counts for its words. A word's
followers are spread across all shards, so a second shuffle aggregates their counts and returns the totals to each shard.

Each labelled text has a *kind*: its label, plus ``HELD_OUT_FLAG`` if it is held out from trial models. This lets the
trial and full models share a single counting pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.kneser_ney import DISCOUNT, LABELS
from sitesieve.llm.texts import lengths_to_offsets, with_memory_release
from sitesieve.llm.word_blocks import (
    BLOCK_SCHEMA,
    Block,
    ShardLayout,
    iter_blocks,
    hash_word_forms,
    map_shards,
    group_indices_by_value,
    decode_occurrences,
)
from sitesieve.operators.lookup import LookupTable

HELD_OUT_FLAG = 2
_NUM_EXAMPLE_KINDS = 4
_COUNTS_PART = -1
_WORDS_PER_AGGREGATION = 2**19
_SIZE_COLUMNS = [
    f"{name}_{level}" for name in ("total", "kinds") for level in (*LABELS, "both")
]
_TRIAL_SIZE_COLUMNS = [f"trial_{name}" for name in _SIZE_COLUMNS]


class BigramCounts:
    """Bigram counts for one shard. ``context`` indexes into ``codes``, and ``symbol`` into the block's ``spellings``."""

    def __init__(self, block: Block, is_trial: bool) -> None:
        self.codes, lengths, entries, counts, self.own_codes = block.columns
        pairs = (
            np.repeat(np.arange(len(lengths)) << 32, lengths)
            | entries // _NUM_EXAMPLE_KINDS
        )
        group_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        labels = entries % (_NUM_EXAMPLE_KINDS if is_trial else HELD_OUT_FLAG)
        self.pairs = pairs[group_starts]
        self.context, self.symbol = (self.pairs >> 32).astype(
            np.int32
        ), self.pairs.astype(np.int32)
        self.uses = np.stack(
            [
                np.add.reduceat(counts * (labels == label), group_starts)
                for label in LABELS
            ]
        )
        self.continuations = _sums(self.symbol, self.uses > 0, len(self.own_codes))

    def sizes(self) -> list[int]:
        """Return the distinct bigram counts, then the distinct word counts, for each label and for both combined."""
        levels = [*self.continuations, self.continuations.sum(axis=0)]
        return [
            int(agg_fn(level))
            for agg_fn in (np.sum, np.count_nonzero)
            for level in levels
        ]


def _sums(
    indices: np.ndarray, weights: Sequence[np.ndarray], length: int
) -> np.ndarray:
    return np.stack([np.bincount(indices, row, length) for row in weights]).astype(
        np.int64
    )


def _merge_counts(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Merge partial (contexts, entries, counts) arrays, summing counts per (context, entry) and sorting by that key."""
    contexts, entries, counts = map(np.concatenate, zip(*parts))
    parts.clear()
    contexts, codes = pd.factorize(contexts, sort=True)
    entries |= contexts << 32
    order = np.argsort(entries)
    group_starts = np.flatnonzero(np.diff(entries[order], prepend=-1))
    entries = entries[order[group_starts]]
    return (
        codes[entries >> 32],
        entries % 2**32,
        np.add.reduceat(counts[order], group_starts),
    )


def _count(
    shard: int, blocks: Iterator[Block], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    word_to_id, parts, num_pending = {}, [], 0
    for block in blocks:
        kinds, _, doc_indices, symbols, contexts = decode_occurrences(block)
        word_ids = np.array(
            [word_to_id.setdefault(word, len(word_to_id)) for word in block.spellings]
        )
        parts.append(
            (
                contexts,
                word_ids[symbols] * _NUM_EXAMPLE_KINDS + kinds[doc_indices],
                np.ones_like(symbols),
            )
        )
        num_pending += len(symbols)
        if num_pending >= max(_WORDS_PER_AGGREGATION, len(parts[0][0]) // 2):
            parts, num_pending = [_merge_counts(parts)], 0
    contexts, entries, counts = _merge_counts(parts)
    word_codes = layout.codes(hash_word_forms(list(word_to_id))[0])
    codes = np.sort(pd.unique(np.concatenate([contexts, word_codes])))
    lengths = np.diff(np.searchsorted(contexts, codes), append=len(contexts))
    block = Block(
        shard,
        _COUNTS_PART,
        list(word_to_id),
        (codes, lengths, entries, counts, np.searchsorted(codes, word_codes)),
    )
    yield block.row().append_column(
        "sizes",
        pa.array(
            [BigramCounts(block, False).sizes() + BigramCounts(block, True).sizes()]
        ),
    )


def count_bigrams(examples: DataFrame, layout: ShardLayout) -> LookupTable:
    """Count the words and bigrams in ``text``, returning one row per shard. ``key`` holds each example's kind."""
    count_shard = partial(_count, layout=layout)
    counts_df = map_shards(
        layout.blocks(examples),
        layout.shards,
        count_shard,
        f"{BLOCK_SCHEMA}, sizes array<long>",
    )
    return LookupTable(
        counts_df,
        ["shard"],
        **{
            name: F.sum(F.col("sizes")[i])
            for i, name in enumerate(_SIZE_COLUMNS + _TRIAL_SIZE_COLUMNS)
        },
    )


def model_sizes(counts: LookupTable, is_trial: bool) -> np.ndarray:
    """Return a 2x3 array of distinct bigram counts (row 0) and word counts (row 1) for label 0, label 1 and both."""
    return np.reshape(
        [
            counts.measures[name] or 0
            for name in (_TRIAL_SIZE_COLUMNS if is_trial else _SIZE_COLUMNS)
        ],
        (2, -1),
    )


def _emit_local_follower_counts(
    batches: Iterator[pa.RecordBatch], shards: int, is_trial: bool
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        counts = BigramCounts(block, is_trial)
        follower_counts = _sums(
            counts.context, [*counts.uses, *(counts.uses > 0)], len(counts.codes)
        )
        for target_shard, indices in group_indices_by_value(counts.codes % shards):
            yield Block(
                target_shard,
                block.shard,
                [],
                [counts.codes[indices], *follower_counts[:, indices]],
            ).row()


def _sum_follower_counts(
    adder: int, blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    source_shards, parts = zip(
        *((block.part, np.stack(block.columns)) for block in blocks)
    )
    codes, *follower_counts = np.concatenate(parts, axis=1)
    indices, unique_codes = pd.factorize(codes)
    sums = _sums(indices, follower_counts, len(unique_codes))
    for source_shard, source_indices in zip(
        source_shards,
        np.split(indices, lengths_to_offsets([part.shape[1] for part in parts])[1:-1]),
    ):
        yield Block(source_shard, adder, [], sums[:, source_indices]).row()


def build_model_blocks(counts: LookupTable, shards: int, is_trial: bool) -> DataFrame:
    """Build the input blocks for ``LogRatioTerms``: each shard's counts, then its words' corpus-wide follower counts."""
    counts_df = counts.rows.drop("sizes")
    local_followers_df = counts_df.mapInArrow(
        with_memory_release(
            partial(_emit_local_follower_counts, shards=shards, is_trial=is_trial)
        ),
        BLOCK_SCHEMA,
    )
    return counts_df.union(
        map_shards(local_followers_df, shards, _sum_follower_counts, BLOCK_SCHEMA)
    )


def _backoff_weight(total: np.ndarray, num_types: np.ndarray) -> np.ndarray:
    return np.where(total > 0, DISCOUNT * num_types / np.maximum(total, 1), 1.0)


def _interpolated_probability(
    count: np.ndarray, total: np.ndarray, num_types: np.ndarray, lower_order: np.ndarray
) -> np.ndarray:
    return (
        np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)
        + _backoff_weight(total, num_types) * lower_order
    )


def unseen_log_ratio(sizes: np.ndarray) -> float:
    """Return the log-ratio for an unseen word in an unseen context, given the output of ``model_sizes``."""
    backoffs = _backoff_weight(*sizes)
    return float(np.log(backoffs[1] / backoffs[0]))


class LogRatioTerms:
    """One shard's word and bigram contributions to the log-ratio of label 1 to label 0, on top of ``unseen_log_ratio``.

    Texts are treated as cyclic, so each word occurrence is a context exactly once and its term includes its backoff weight.
    """

    def __init__(
        self,
        counts: BigramCounts,
        followers: Sequence[Block],
        shards: int,
        sizes: np.ndarray,
    ) -> None:
        follower_counts = np.empty((2 * len(LABELS), len(counts.codes)))
        follower_counts[:, np.argsort(counts.codes % shards, kind="stable")] = (
            np.hstack([block.columns for block in followers])
        )
        totals, num_types = np.split(follower_counts, 2)
        pooled_unigram = _interpolated_probability(
            counts.continuations.sum(axis=0), *sizes[:, -1], 1 / (sizes[1, -1] + 1)
        )
        # The extra last element stays zero, so unseen words and bigrams (index -1) contribute nothing.
        self._of_words = np.zeros(len(pooled_unigram) + 1)
        self._of_pairs = np.zeros(len(counts.pairs) + 1)
        for label, sign in zip(LABELS, (-1, 1)):
            unigram = _interpolated_probability(
                counts.continuations[label], *sizes[:, label], pooled_unigram
            )
            backoff = _backoff_weight(totals[label], num_types[label])[counts.own_codes]
            self._of_words[:-1] += sign * np.log(
                unigram * backoff / _backoff_weight(*sizes[:, label])
            )
            backoff_mass = (
                DISCOUNT
                * np.maximum(num_types[label], 1)[counts.context]
                * unigram[counts.symbol]
            )
            self._of_pairs[:-1] += sign * np.log1p(
                np.maximum(counts.uses[label] - DISCOUNT, 0) / backoff_mass
            )
        self._codes = pd.Index(counts.codes)
        self._pairs = pd.Index(counts.pairs)

    def of(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each word's term, given the preceding word's code and its index in the shard's vocabulary (-1 if unseen)."""
        pair_indices = self._pairs.get_indexer(
            self._codes.get_indexer(contexts) << 32 | symbols
        )
        return self._of_words[symbols] + self._of_pairs[pair_indices]
