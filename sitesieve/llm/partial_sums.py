"""Map-side partial aggregation: sum rows by key within a task, in bounded memory, before Spark's final aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# With three sums per key, this caps the buffer at 128 MB per task.
_MAX_BUFFERED_KEYS = 2**22
_ROWS_PER_TABLE = 2**17


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches, pending_rows = [], 0
    for batch in filter(len, batches):
        pending_batches.append(batch)
        pending_rows += len(batch)
        if pending_rows >= _ROWS_PER_TABLE:
            yield pa.Table.from_batches(pending_batches)
            pending_batches, pending_rows = [], 0
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _sum_by_key(rows: pa.Table) -> dict[str, np.ndarray]:
    columns = {
        name: column.to_numpy()
        for name, column in zip(rows.column_names, rows.sort_by("key").columns)
    }
    keys, group_starts = np.unique(columns["key"], return_index=True)
    return {
        name: keys if name == "key" else np.add.reduceat(column, group_starts)
        for name, column in columns.items()
    }


def partial_sums(
    batches: Iterable[pa.RecordBatch], max_buffered_keys: int = _MAX_BUFFERED_KEYS
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate numeric columns by ``key``, preserving each key's totals. The input must not contain nulls.

    The first ``max_buffered_keys`` keys are buffered and emitted once each. Sums for any other keys are emitted as
    they arrive, so those keys may appear more than once.
    """
    buffer = {}
    for sums in map(_sum_by_key, _coalesce_batches(batches)):
        buffer = buffer or {
            name: np.empty(0, column.dtype) for name, column in sums.items()
        }
        positions, ends = (
            np.searchsorted(buffer["key"], sums["key"], side)
            for side in ("left", "right")
        )
        is_buffered = positions < ends
        insert_indices, overflow_indices = np.split(
            np.flatnonzero(~is_buffered), [max_buffered_keys - len(buffer["key"])]
        )
        for name, column in sums.items():
            if name != "key":
                buffer[name][positions[is_buffered]] += column[is_buffered]
            if len(insert_indices):
                buffer[name] = np.insert(
                    buffer[name], positions[insert_indices], column[insert_indices]
                )
        if len(overflow_indices):
            yield pa.record_batch(sums).take(overflow_indices)
    yield from pa.table(buffer).to_batches(_ROWS_PER_TABLE)
