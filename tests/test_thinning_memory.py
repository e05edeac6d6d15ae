"""Test a task's peak memory usage when simplifying a batch of synthetic rings."""

import numpy as np
import pyarrow as pa

from sitesieve.operators.simplify import _compute_retained_indices
from tests.support.memory import measure_peak_memory


def test_simplification_peak_memory_is_below_vertex_data_size():
    rings = [
        radius * np.exp(2j * np.pi * (np.arange(201) % 200) / 200)
        for radius in (0.002, 0.01, 0.05)
    ]
    values = (
        [ring.real for ring in rings],
        [ring.imag for ring in rings],
        [[0, 200]] * 3,
        [0.001] * 3,
    )
    columns = [pa.array(column) for column in values]
    row_indices = np.arange(4000) % 3
    actual, peak_bytes = measure_peak_memory(
        _compute_retained_indices, *(column.take(row_indices) for column in columns)
    )
    assert (
        actual == _compute_retained_indices(*columns).take(row_indices)
        and len(actual[0]) < len(actual[1]) < len(actual[2]) < 201
    )
    assert peak_bytes < 16 * 201 * len(row_indices)
