"""Text utilities for Spark tasks: chunked iteration and vectorized character and word tokenization with NumPy."""

from __future__ import annotations

import ctypes
import pickle
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sized so that a chunk's working arrays fit in the CPU cache. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**12

# Kana and Han characters. These scripts have no spaces between words, so each character counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF
_HASH_BASE = 0x9E3779B97F4A7C15


def _slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        row_slice = slice(start, min(max(max_stop, start + 1), start + CHUNK_ROWS))
        yield row_slice, texts[row_slice].to_pylist()
        start = row_slice.stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield small chunks of rows with the values of their ``text`` column. Nulls become empty strings."""
    for batch in batches:
        for row_slice, texts in _slices(batch["text"]):
            yield batch[row_slice], texts
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def with_memory_release(
    step: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that ``release_memory`` runs after its last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from step(batches)
        release_memory()

    return wrapper


def map_texts(
    func: Callable[[list[str]], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time. Nulls become empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in _slices(batch):
                yield func(texts)
        release_memory()

    return F.arrow_udf(apply, result_type)(text)


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Its classes are serialized with it, so workers do not need the package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash. After one pass over a sequence, any slice can be hashed in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each slice. Equal slices have equal hashes, even across different sequences."""
        length = len(self._powers) - 1
        inverse_power = np.uint64(pow(_HASH_BASE, -length, 2**64))
        return mix_bits(
            (self._sums[ends] - self._sums[starts])
            * self._powers[length - starts]
            * inverse_power
        )


class Characters:
    """The code points of a chunk of texts as a single array, with a newline before and after each text."""

    def __init__(self, texts: list[str]) -> None:
        joined = "\n".join(["", *texts, ""])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._present = np.flatnonzero(np.bincount(self._codes))
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

    def mapped(self, func: Callable[[str], int]) -> np.ndarray:
        """Map every character through ``func``, which is called once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, np.uint32)
        lookup[self._present] = [func(chr(code)) for code in self._present.tolist()]
        return lookup[self._codes]

    def owners(self) -> np.ndarray:
        """Return the text index of every position except the first. A newline belongs to the text it follows."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class Words:
    """Case-insensitive tokenization of a chunk of texts. A word is a run of letters, marks and digits."""

    def __init__(self, texts: list[str]) -> None:
        self.characters = Characters(texts)
        self._letters = self.characters.mapped(_normalize_character)
        is_word_char = self._letters != 0
        can_join = is_word_char & (
            (self._letters < _UNSPACED_FIRST) | (self._letters > _UNSPACED_LAST)
        )
        is_boundary = ~(can_join[:-1] & can_join[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.characters.offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._running = RollingHash(self._letters)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return self._running.of(self.starts, ends)

    def spellings(self) -> list[str]:
        """Return each word as a lowercase string."""
        normalized = self._letters.tobytes().decode("utf-32-le")
        return [
            normalized[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one word within each text. The first word of a text gets zero."""
        shifted = np.zeros_like(values)
        shifted[1:] = values[:-1] * (self.owners[1:] == self.owners[:-1])
        return shifted

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values within each text. A text without words gets zero."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )
