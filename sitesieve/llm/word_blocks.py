"""Compressed columnar blocks for shuffling word occurrences to vocabulary shards.

Storing one row per bigram takes several times the space of the source text, whereas a columnar block takes three or
four bytes per bigram. Words with the same stem are assigned to the same shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.bit_filter import might_contain
from sitesieve.llm.partial_sums import partial_sums
from sitesieve.llm.texts import (
    CHUNK_ROWS,
    Words,
    iter_text_chunks,
    lengths_to_offsets,
    with_memory_release,
)

BLOCK_SCHEMA = "shard int, part int, spellings binary, columns array<array<binary>>"

_STEM_LENGTHS = (7, 6, 5, 4)
_MAX_SHORT_CODES = 2**18
_WORD_ORDER = [("rank", "ascending"), ("word", "ascending")]
_BATCH_BYTES = 20 * 2**20
_TASKS_PER_CORE = 3


def _pack_integers(values: np.ndarray) -> list[bytes]:
    """Serialize negative values (mostly hashes) uncompressed, followed by the rest as compressed byte planes."""
    unsigned = np.where(values < 0, 0, values.astype(np.int64) + 1).astype("<u8")
    planes = (
        unsigned.view(np.uint8)
        .reshape(-1, 8)
        .T[: int(unsigned.max(initial=0)).bit_length() // 8 + 1]
    )
    return [
        values[values < 0].astype("<i8").tobytes(),
        *(zstandard.compress(plane.tobytes(), 1) for plane in planes),
    ]


def _unpack_integers(parts: list[bytes]) -> np.ndarray:
    planes = (np.frombuffer(zstandard.decompress(part), np.uint8) for part in parts[1:])
    values = (
        sum(
            plane.astype(np.int64) << 8 * byte_idx
            for byte_idx, plane in enumerate(planes)
        )
        - 1
    )
    values[values < 0] = np.frombuffer(parts[0], "<i8")
    return values


class Block(NamedTuple):
    """Integer columns and a word list for one shard. A shard receives its blocks sorted by ``part``."""

    shard: int
    part: int
    spellings: Sequence[str]
    columns: Sequence[np.ndarray]

    def row(self) -> pa.RecordBatch:
        """Serialize the block as a single ``BLOCK_SCHEMA`` row."""
        id_arrays = (pa.array([value], pa.int32()) for value in (self.shard, self.part))
        spellings = pa.array([zstandard.compress(" ".join(self.spellings).encode(), 1)])
        return pa.record_batch(
            [
                *id_arrays,
                spellings,
                pa.array([list(map(_pack_integers, self.columns))]),
            ],
            list(self._fields),
        )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize ``BLOCK_SCHEMA`` rows into blocks, one at a time."""
    for batch in batches:
        for row in zip(*(batch[name] for name in Block._fields)):
            shard, part, spellings, columns = (value.as_py() for value in row)
            yield Block(
                shard,
                part,
                zstandard.decompress(spellings).decode().split(),
                list(map(_unpack_integers, columns)),
            )


_ShardStep = Callable[[int, Iterator[Block]], Iterator[pa.RecordBatch]]


def _apply_per_shard(
    batches: Iterator[pa.RecordBatch], step: _ShardStep
) -> Iterator[pa.RecordBatch]:
    for shard, shard_blocks in groupby(iter_blocks(batches), lambda block: block.shard):
        yield from step(shard, shard_blocks)


def map_shards(
    blocks: DataFrame, shards: int, step: _ShardStep, schema: str
) -> DataFrame:
    """Repartition blocks by shard and stream each shard's blocks through ``step``."""
    num_partitions = min(
        shards, _TASKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = blocks.repartitionById(
        num_partitions, F.col("shard") % num_partitions
    ).sortWithinPartitions("shard", "part")
    return partitioned.mapInArrow(
        with_memory_release(partial(_apply_per_shard, step=step)), schema
    )


def sum_over_shards(
    blocks: DataFrame, shards: int, step: _ShardStep, schema: str
) -> DataFrame:
    """Apply ``step`` to each shard's blocks and sum the resulting columns by ``key``.

    A long text has words in every shard, and both text and shard counts grow with the corpus. So one task per core
    pre-aggregates its shards and emits each key once; see ``partial_sums``. Each task sorts one shard at a time.
    """
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        blocks.repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "part")
        .coalesce(num_cores)
    )
    sums = partitioned.mapInArrow(
        with_memory_release(
            lambda batches: partial_sums(_apply_per_shard(batches, step))
        ),
        schema,
    )
    return sums.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in sums.columns if name != "key")
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices, in ascending order. Values must be small non-negative integers."""
    order = np.argsort(values, kind="stable")
    for value, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(values)))
    ):
        if start < end:
            yield value, order[start:end]


def hash_word_forms(spellings: Sequence[str]) -> np.ndarray:
    """Return one row of word hashes and one row per stem length. Words shorter than a stem use the full-word hash."""
    chunks = [np.empty((len(_STEM_LENGTHS) + 1, 0), np.uint64)]
    for start in range(0, len(spellings), CHUNK_ROWS):
        words = Words([" ".join(spellings[start : start + CHUNK_ROWS])])
        word_hashes, lengths = words.hashes(), words.ends - words.starts
        stem_hashes = [
            np.where(
                lengths >= stem_length,
                words.hashes(stem_length) + stem_length,
                word_hashes,
            )
            for stem_length in _STEM_LENGTHS
        ]
        chunks.append(np.stack([word_hashes, *stem_hashes]))
    return np.concatenate(chunks, axis=1).view(np.int64)


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.DictionaryArray]]:
    """Yield the keys, per-text word counts and dictionary-encoded words for each chunk of texts."""

    def flush() -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
        keys, counts, spellings = zip(*buffer)
        buffer.clear()
        return (
            np.concatenate(keys),
            np.concatenate(counts),
            pa.concat_arrays(spellings).dictionary_encode(),
        )

    buffer, buffered_bytes = [], 0
    for rows, texts in iter_text_chunks(batches):
        words = Words(texts)
        buffer.append(
            (
                rows["key"].to_numpy().copy(),
                words.counts,
                pa.array(words.spellings(), pa.large_string()),
            )
        )
        buffered_bytes += sum(array.nbytes for array in buffer[-1])
        if buffered_bytes >= _BATCH_BYTES:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def _extract_recurring_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, _, words in _iter_word_chunks(batches):
        frequencies = np.bincount(words.indices.to_numpy())
        recurring_words = words.dictionary.filter(pa.array(frequencies > 1)).to_pylist()
        yield pa.record_batch(
            {
                "word": hash_word_forms(recurring_words)[0],
                "uses": frequencies[frequencies > 1],
            }
        )


class ShardLayout(NamedTuple):
    """The shard count and the hashes of the frequent words that get short codes. Neither affects results."""

    shards: int
    frequent: Broadcast

    @classmethod
    def suited_to(cls, texts: DataFrame, shards: int) -> ShardLayout:
        """Build a layout with short codes for the most frequent words in a DataFrame of ``key`` and ``text``."""
        frequencies = (
            texts.mapInArrow(_extract_recurring_words, "word long, uses long")
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
        )
        frequent_hashes = (
            frequencies.orderBy(F.desc("uses"), "word")
            .limit(_MAX_SHORT_CODES)
            .toArrow()["word"]
            .to_numpy()
        )
        return cls(shards, texts.sparkSession.sparkContext.broadcast(frequent_hashes))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each word as its one-based rank if it is frequent, otherwise as its hash with the sign bit set."""
        ranks = pd.Index(self.frequent.value).get_indexer(hashes) + 1
        return np.where(ranks > 0, ranks, hashes | np.iinfo(np.int64).min)

    def blocks(self, texts: DataFrame, sieve: Broadcast | None = None) -> DataFrame:
        """Encode the words of every ``text`` as blocks for ``decode_occurrences``, with ``part`` set to the shard count.

        Texts are treated as circular. Passing a vocabulary filter as ``sieve`` means the shards already hold that
        vocabulary: frequent words are then sent by rank only, and out-of-vocabulary context words get the reserved code 0.
        """
        return texts.select("key", "text").mapInArrow(
            with_memory_release(
                partial(_split_into_shard_blocks, layout=self, sieve=sieve)
            ),
            BLOCK_SCHEMA,
        )


def _split_into_shard_blocks(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, sieve: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for keys, counts, words in _iter_word_chunks(batches):
        forms = hash_word_forms(words.dictionary.to_pylist())
        codes = layout.codes(forms[0]) * (
            True if sieve is None else might_contain(sieve, forms[0])
        )
        ranks = np.maximum(codes, 0) * (sieve is not None)
        # Sorted columns compress best, so reindex words by rank and spelling, and sort their occurrences to match.
        order = pc.sort_indices(
            pa.table({"rank": ranks, "word": words.dictionary}), _WORD_ORDER
        ).to_numpy()
        word_ids, codes, ranks = (
            np.argsort(order).astype(np.int32)[words.indices.to_numpy()],
            codes[order],
            ranks[order],
        )
        context_ids = np.roll(word_ids, 1)
        offsets = lengths_to_offsets(counts[counts > 0])
        context_ids[offsets[:-1]] = word_ids[offsets[1:] - 1]
        occurrence_keys = np.repeat(keys, counts)
        word_shards = (forms[-1, order] % layout.shards).astype(
            np.min_scalar_type(layout.shards)
        )
        for shard, indices in group_indices_by_value(word_shards[word_ids]):
            indices = indices[
                np.argsort(
                    word_ids[indices].astype(np.int64) << 32
                    | np.maximum(codes[context_ids[indices]], 0)
                )
            ]
            key_indices, unique_keys = pd.factorize(occurrence_keys[indices], sort=True)
            unique_ids, frequencies = np.unique(word_ids[indices], return_counts=True)
            spellings = words.dictionary.take(
                order[unique_ids[ranks[unique_ids] == 0]]
            ).to_pylist()
            deltas = (
                np.diff(values, prepend=0)
                for values in (unique_keys, ranks[unique_ids[len(spellings) :]])
            )
            yield Block(
                shard,
                layout.shards,
                spellings,
                [
                    *deltas,
                    frequencies,
                    key_indices,
                    _steps(codes[context_ids[indices]], frequencies),
                ],
            ).row()


def _steps(codes: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Delta-encode the short (non-negative) codes within each run."""
    previous_codes = np.roll(np.maximum(codes, 0), 1)
    previous_codes[lengths_to_offsets(run_lengths)[:-1]] = 0
    return codes - previous_codes


class WordOccurrences(NamedTuple):
    """The word occurrences in a block. ``symbols`` index into the block's spellings concatenated with ``ranks``."""

    keys: np.ndarray
    ranks: np.ndarray
    owners: np.ndarray
    symbols: np.ndarray
    contexts: np.ndarray


def decode_occurrences(block: Block) -> WordOccurrences:
    """Decode a block into the text key index, word index and preceding word's code of each occurrence."""
    key_deltas, rank_deltas, run_lengths, key_indices, context_deltas = block.columns
    word_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    prefix_sums = lengths_to_offsets(np.maximum(context_deltas, 0))
    contexts = np.where(
        context_deltas < 0,
        context_deltas,
        prefix_sums[1:] - prefix_sums[lengths_to_offsets(run_lengths)][word_ids],
    )
    return WordOccurrences(
        np.cumsum(key_deltas), np.cumsum(rank_deltas), key_indices, word_ids, contexts
    )
