"""Exact token counts for every prefix of a text, using dynamic programming over a SentencePiece BPE vocabulary.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe 2023). So among the tokens that end a prefix, only one can follow the last token of the
remaining prefix, and the count is that prefix's count plus one. Truncating a word can change its tokens, so these
counts cannot be derived from the offsets of a single encoding, and a longer prefix can have fewer tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitesieve.llm.texts import broadcast, lengths_to_offsets, map_texts

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MEMO_ENTRIES = 500_000
# A count mismatch on this text means the model normalizes its input, lacks byte fallback or is not a BPE model.
_PROBE_TEXT = "  Ｔhe ﬁrst  unsurprisingly\tlong probe,\n\n12345 times \N{GOTHIC LETTER AHSA}\N{GOTHIC LETTER AHSA} "


class _BoundedCache(dict):
    """Memoization cache for a function. It is cleared when full, which bounds memory without affecting results."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __missing__(self, key: object) -> object:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class PrefixCounter:
    """Token counter for a BPE model with byte fallback whose only normalization is prepending a space."""

    def __init__(self, scores: dict[str, float]) -> None:
        """``scores`` maps each piece, written with plain spaces, to its score. Higher-scoring merges apply first."""
        self._scores = scores
        self._endings = ahocorasick.Automaton()
        for piece in {*scores, *"".join(scores)}:
            if self._merged(piece) == [piece]:
                self._endings.add_word(piece, (piece, len(piece), self._cost(piece)))
        self._endings.make_automaton()
        # Tokens never span a character absent from all multi-character pieces, nor, normally, a word and the next space.
        mergeable_chars = re.escape(
            "".join(
                sorted(
                    {*"".join(piece.lstrip(" ") for piece in scores if len(piece) > 1)}
                )
            )
        )
        self._words = re.compile(f" *[{mergeable_chars}]+| +|.", re.DOTALL)
        self._can_follow = _BoundedCache(self._stay_apart)
        self._word_steps = _BoundedCache(self._steps)

    @classmethod
    def read(cls, path: str | Path) -> PrefixCounter:
        """Load a SentencePiece ``.model`` file. Raise ``ValueError`` if its token counts cannot be reproduced."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            token_id
            for token_id in range(model.get_piece_size())
            if not any(check(token_id) for check in special_checks)
        ]
        counter = cls(
            {
                model.id_to_piece(token_id).replace(
                    _SPACE_MARKER, " "
                ): model.get_score(token_id)
                for token_id in regular_ids
            }
        )
        expected = [
            len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
        ]
        if counter.tables([_PROBE_TEXT])[0].as_py() != expected:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves its text as it is"
            )
        return counter

    def tables(self, texts: list[str]) -> pa.ListArray:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        tables = [self._table(text) for text in texts]
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(table) for table in tables]), np.concatenate(tables)
        )

    def _table(self, text: str) -> np.ndarray:
        words = self._words.findall(" " + text.replace(_SPACE_MARKER, " "))
        deltas = np.frombuffer(
            b"".join(map(self._word_steps.__getitem__, words)), np.int8
        )
        table = np.cumsum(deltas, dtype=np.int32)
        table[0] = 0  # An empty text gets no leading space.
        return table

    def _steps(self, word: str) -> bytes:
        """Return the change in token count at each character of a word, as signed bytes."""
        if len(word) == 1:
            return bytes([self._cost(word)])
        last_pieces = [""]
        counts = [0]
        deltas = bytearray()
        can_follow, solved_end = self._can_follow, -1
        for end, (piece, length, cost) in self._endings.iter(word):
            if end > solved_end and (
                length > end or can_follow[last_pieces[-length], piece]
            ):
                solved_end = end
                last_pieces.append(piece)
                counts.append(counts[-length] + cost)
                deltas.append((counts[-1] - counts[-2]) & 0xFF)
        return bytes(deltas)

    def _cost(self, piece: str) -> int:
        return 1 if piece in self._scores else len(piece.encode())

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return self._merged(pair[0] + pair[1]) == list(pair)

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges and return the resulting pieces. Intended for texts of only one or two tokens."""
        pieces, no_merge_score = list(text), float("-inf")
        while scores := [
            self._scores.get(left + right, no_merge_score)
            for left, right in zip(pieces, pieces[1:])
        ]:
            if max(scores) == no_merge_score:
                break
            best_idx = scores.index(max(scores))
            pieces[best_idx : best_idx + 2] = [pieces[best_idx] + pieces[best_idx + 1]]
        return pieces


def with_prefix_counts(
    docs: DataFrame, counter: PrefixCounter, name: str = "prefix_tokens"
) -> DataFrame:
    """Add an array column whose element k (zero-based) is the token count of the first k characters of ``text``.

    A null or empty text yields ``[0]``. Rows are processed independently and keep their columns; an existing ``name``
    column is replaced. Persist the result to use the functions below with any budget, without the vocabulary.
    """
    counter_broadcast = broadcast(docs.sparkSession, counter)
    return docs.withColumn(
        name,
        map_texts(lambda texts: counter_broadcast.value.tables(texts), "array<int>"),
    )


def total_tokens(table: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(table, -1)


def tokens_in_prefix(table: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    return table[F.greatest(F.lit(0), F.least(F.lit(num_chars), F.size(table) - 1))]


def longest_prefix_within(table: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits a non-negative token budget."""
    position_from_end = F.array_position(
        F.reverse(F.transform(table, lambda tokens: tokens <= budget)), True
    )
    return F.size(table) - F.when(total_tokens(table) <= budget, 1).otherwise(
        position_from_end
    )
