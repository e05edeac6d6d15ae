"""Tests that map-side partial aggregation preserves totals, whether or not all keys fit in memory."""

import numpy as np
import pyarrow as pa
import pytest

from sitesieve.llm.partial_sums import partial_sums


def sum_by_key(table):
    return (
        table.group_by("key")
        .aggregate([("words", "sum"), ("ratio", "sum")])
        .sort_by("key")
    )


@pytest.mark.parametrize("held_keys", [0, 1_000, 110_000, 1_000_000])
def test_emits_buffered_keys_once_and_preserves_totals(held_keys):
    rng, num_rows = np.random.default_rng(0), 400_000
    keys = rng.choice(rng.integers(-(2**63), 2**63, 150_000), num_rows)
    table = pa.table(
        {
            "key": keys,
            "words": rng.integers(1, 9, num_rows),
            "ratio": rng.integers(-99, 99, num_rows) / 8,
        }
    )
    result = pa.Table.from_batches(partial_sums(table.to_batches(3_000), held_keys))
    assert result.schema == table.schema and sum_by_key(result).equals(
        sum_by_key(table)
    )
    _, inverse, key_counts = np.unique(
        result["key"], return_inverse=True, return_counts=True
    )
    assert (key_counts[inverse][::-1][:held_keys] == 1).all()
    assert (key_counts.max() == 1) == (held_keys >= len(key_counts))


def test_empty_input_yields_no_batches():
    empty_batch = pa.record_batch(
        {"key": np.empty(0, np.int64), "words": np.empty(0, np.int64)}
    )
    assert list(partial_sums([])) == list(partial_sums([empty_batch])) == []
