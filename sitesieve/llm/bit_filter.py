"""A bounded-size, single-hash Bloom filter applied before a join, so that only hashes that might match are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filters are sized per key and capped at 32 MB. Hitting the cap only lets more false positives reach the join.
_BITS_PER_KEY = 1024
_MAX_BITS = 2**28


def build_bit_filter(
    df: DataFrame, key: str, row_count: int, bits_per_key: int = _BITS_PER_KEY
) -> Broadcast:
    """Broadcast a bitset of 64-bit words with one bit set for each value of ``key``, a signed 64-bit hash column."""
    num_words = max(
        min(1 << (max(row_count, 1) * bits_per_key).bit_length(), _MAX_BITS) // 64, 1
    )
    word_index = F.shiftright(key, 6).bitwiseAND(num_words - 1)
    word_indices, words = (
        df.groupBy(word_index)
        .agg(F.expr(f"bit_or(shiftleft(1L, int({key} & 63)))"))
        .toArrow()
        .columns
    )
    bits = np.zeros(num_words, np.int64)
    bits[word_indices.to_numpy()] = words.to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits)


def might_contain(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible, but false negatives are not."""
    bits = sieve.value
    return bits[(hashes >> 6) & (len(bits) - 1)] >> (hashes & 63) & 1 == 1
