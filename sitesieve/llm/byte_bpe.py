"""Byte-level byte-pair encoding (Sennrich et al. 2016; Radford et al. 2019) with Spark's higher-order functions.

Encoding runs in a single stage with no shuffle. Each task pre-tokenizes its texts into words and emits each distinct
word once, as a byte array plus the ranks of the tokens it contains. Spark folds those merges over the bytes in rank
order, looking each one up in a literal rank map. The task then concatenates the words' token ids for each text.
Decoding concatenates the tokens' byte sequences.
"""

from __future__ import annotations

import base64
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.llm.texts import (
    iter_text_chunks,
    lengths_to_offsets,
    with_memory_release,
)

# GPT-2 pre-tokenization: contractions; letters, digits or other symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One row per chunk of texts. `words` holds indices into the task's dictionary, and `runs` holds the bytes of new words.
_CHUNK_SCHEMA = (
    "doc_ids array<long>, doc_offsets binary, words binary, known_words int, word_offsets binary, "
    "runs array<struct<bytes:binary, ranks:array<int>>>"
)

# During the fold each token is a single character, so a merge is a string replacement. A single byte maps to its
# Latin-1 character, and a longer token maps to this code point plus its rank.
_FIRST_SYMBOL = 0x10000


class Vocabulary:
    """A byte-level BPE vocabulary. The index of each piece (byte sequence) is both its token id and its merge rank."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(pieces)
        self._ids = {piece: rank for rank, piece in enumerate(pieces)}
        if not all(bytes([value]) in self._ids for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.byte_ids = [self._ids[bytes([value])] for value in range(256)]
        self.merges = {
            self._halves(piece): rank
            for piece, rank in self._ids.items()
            if len(piece) > 1
        }

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a base64-encoded piece and its rank on each line."""
        pieces = {
            int(rank): piece
            for piece, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        return cls(
            [base64.b64decode(pieces.get(rank, b"")) for rank in range(max(pieces) + 1)]
        )

    def _halves(self, piece: bytes) -> tuple[int, int]:
        """Return the only token pair that can merge into ``piece``, found by applying lower-rank merges to its bytes."""
        piece_rank = self._ids[piece]
        parts = [bytes([value]) for value in piece]
        while len(parts) > 2:
            ranks = [
                self._ids.get(left + right, piece_rank)
                for left, right in zip(parts, parts[1:])
            ]
            if min(ranks) >= piece_rank:
                raise ValueError(
                    f"{piece!r} is not the merge of two tokens of lower rank"
                )
            idx = ranks.index(min(ranks))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return self._ids[parts[0]], self._ids[parts[1]]

    def symbol(self, token_id: int) -> str:
        """Return the character that represents a token during the fold."""
        return chr(
            self.pieces[token_id][0]
            if len(self.pieces[token_id]) == 1
            else _FIRST_SYMBOL + token_id
        )


class _WordPreprocessor:
    """Prepares words for the fold using a vectorised traversal of a vocabulary trie from every byte offset."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._joinable = np.zeros((256, 256), bool)
        nodes = {value - 256: value for value in range(256)}
        ranks = {}
        for (left, right), rank in vocabulary.merges.items():
            self._joinable[vocabulary.pieces[left][-1], vocabulary.pieces[right][0]] = (
                True
            )
            node, *rest = vocabulary.pieces[rank]
            for value in rest:
                node = nodes.setdefault(256 * node + value, len(nodes))
            ranks[node] = rank
        self._edges = pd.Index(nodes)
        self._ranks = np.array(
            [ranks.get(node, -1) for node in range(len(nodes))], np.int32
        )

    def runs(self, words: list[str]) -> tuple[pa.StructArray, np.ndarray]:
        """Split words into runs at the boundaries that no merge can cross.

        Returns each run's bytes and contained token ranks, and the offset of each word's first run.
        """
        word_bytes = [word.encode() for word in words]
        values = np.frombuffer(b"".join(word_bytes), np.uint8)
        word_offsets = lengths_to_offsets([len(word) for word in word_bytes])
        run_offsets = np.union1d(
            word_offsets, np.flatnonzero(~self._joinable[values[:-1], values[1:]]) + 1
        )
        buffers = [
            None,
            pa.py_buffer(run_offsets.astype(np.int32)),
            pa.py_buffer(values),
        ]
        fields = [
            pa.Array.from_buffers(pa.binary(), len(run_offsets) - 1, buffers),
            self._contained_ranks(values, run_offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["bytes", "ranks"]), np.searchsorted(
            run_offsets, word_offsets
        )

    def _contained_ranks(
        self, values: np.ndarray, run_offsets: np.ndarray
    ) -> pa.ListArray:
        run_ids = np.append(
            np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets)), -1
        )
        position = np.arange(len(values))
        node = values.astype(np.int64)
        matches = [np.zeros(0, np.int64)]
        while len(position):
            has_next = run_ids[position] == run_ids[position + 1]
            position = position[has_next] + 1
            node = self._edges.get_indexer(256 * node[has_next] + values[position])
            position = position[node >= 0]
            node = node[node >= 0]
            rank = self._ranks[node]
            matches.append((run_ids[position] << 32 | rank)[rank >= 0])
        unique_matches = np.sort(pd.unique(np.concatenate(matches)))
        offsets = np.searchsorted(unique_matches >> 32, np.arange(len(run_offsets)))
        return pa.ListArray.from_arrays(offsets, unique_matches.astype(np.int32))


def _large_literal(value: object, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimiser constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a lookup from each merge rank to its input pair and resulting token.

    Spark's map lookups are linear scans, so this uses an array indexed by rank.
    """
    merges: list[list[str] | None] = [None] * len(vocabulary.pieces)
    for pair, rank in vocabulary.merges.items():
        merges[rank] = ["".join(map(vocabulary.symbol, pair)), vocabulary.symbol(rank)]
    return _large_literal(merges, "array<array<string>>")


def _apply_merges(run: Column, rank_map: Column) -> Column:
    """Merge a run's bytes into symbols in rank order. A merge only creates higher-rank pairs, so one pass is enough."""

    def merge(symbols: Column, rank: Column) -> Column:
        return F.replace(symbols, rank_map[rank][0], rank_map[rank][1])

    return F.aggregate(
        F.sort_array(run["ranks"]), F.decode(run["bytes"], "ISO-8859-1"), merge
    )


def _pretokenize(
    batches: Iterator[pa.RecordBatch],
    pattern: str,
    speller: _WordPreprocessor,
    dictionary_words: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into dictionary-encoded words, emitting each word's bytes only on its first occurrence."""
    find_words = regex.compile(pattern).findall
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    for chunk, texts in iter_text_chunks(batches):
        if len(word_to_id) > dictionary_words:
            word_to_id = defaultdict(count().__next__)
        num_known, words_per_text = len(word_to_id), [
            find_words(text, concurrent=False) for text in texts
        ]
        word_ids = np.fromiter(
            map(word_to_id.__getitem__, chain.from_iterable(words_per_text)), np.int32
        )
        runs, word_offsets = speller.runs(
            list(islice(reversed(word_to_id), len(word_to_id) - num_known))[::-1]
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(texts)], chunk["doc_id"]),
                "doc_offsets": [
                    lengths_to_offsets(
                        [len(text_words) for text_words in words_per_text]
                    ).tobytes()
                ],
                "words": [word_ids.tobytes()],
                "known_words": pa.array([num_known], pa.int32()),
                "word_offsets": [word_offsets.tobytes()],
                "runs": pa.ListArray.from_arrays([0, len(runs)], runs),
            }
        )


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at offset ``start`` and return the buffer, reallocating it if it is too small."""
    end = start + len(values)
    buffer = buffer if end <= len(buffer) else np.resize(buffer, 2 * end)
    buffer[start:end] = values
    return buffer


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], byte_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Rebuild the ``_pretokenize`` dictionary with each word's token ids, and emit the token ids for each text."""
    ids = np.zeros(0, np.int32)
    offsets = np.zeros(1, np.int32)
    for chunk in chain.from_iterable(batch.to_struct_array() for batch in batches):
        num_known = chunk["known_words"].as_py()
        runs = chunk["runs"].values
        symbols = np.frombuffer(
            "".join(runs.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.int32
        )
        new_ids = np.where(
            symbols < _FIRST_SYMBOL, byte_ids[symbols % 256], symbols - _FIRST_SYMBOL
        )
        new_offsets = lengths_to_offsets(pc.utf8_length(runs))[
            np.frombuffer(chunk["word_offsets"].as_buffer(), np.int64)
        ]
        ids = _write_to_buffer(ids, offsets[num_known], new_ids)
        offsets = _write_to_buffer(offsets, num_known, offsets[num_known] + new_offsets)
        dictionary = pa.ListArray.from_arrays(
            offsets[: num_known + len(new_offsets)], ids
        )
        word_tokens = dictionary.take(np.frombuffer(chunk["words"].as_py(), np.int32))
        doc_offsets = word_tokens.offsets.to_numpy()[
            np.frombuffer(chunk["doc_offsets"].as_buffer(), np.int64)
        ]
        token_ids = pa.ListArray.from_arrays(doc_offsets, word_tokens.values)
        yield pa.record_batch(
            {"doc_id": chunk["doc_ids"].values, "token_ids": token_ids}
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    dictionary_words: int = 600_000,
) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id`` and ``token_ids``. Each match of ``pattern`` is encoded separately.

    There are no special tokens. Null or empty text produces no token ids. Rows are independent, so duplicate rows and
    null document ids pass through. A task resets its dictionary once it exceeds ``dictionary_words`` entries, which
    bounds memory use without affecting the result.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern may not have capturing groups")
    pretokenize = partial(
        _pretokenize,
        pattern=pattern,
        speller=_WordPreprocessor(vocabulary),
        dictionary_words=dictionary_words,
    )
    words_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        with_memory_release(pretokenize), _CHUNK_SCHEMA
    )
    merged_df = words_df.withColumn(
        "runs",
        F.transform(
            "runs", lambda run: _apply_merges(run, _build_rank_map(vocabulary))
        ),
    )
    assemble = partial(_assemble_token_ids, byte_ids=np.array(vocabulary.byte_ids))
    return merged_df.mapInArrow(
        with_memory_release(assemble), "doc_id long, token_ids array<int>"
    )


def concatenate_pieces(token_ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Concatenate ``pieces[id]`` for each token id into a binary value, skipping null and unknown ids."""
    # array_join only accepts strings, but Spark's casts between binary and string preserve arbitrary bytes.
    piece_lookup = _large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(piece_lookup, token_id)), ""
    ).cast("binary")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, or null for a null array. Valid UTF-8 is only guaranteed for a complete text's ids."""
    return concatenate_pieces(token_ids, vocabulary.pieces)
