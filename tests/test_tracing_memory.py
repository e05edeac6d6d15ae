"""Test a task's peak memory usage when rebuilding a batch of synthetic polygons from their edges."""

import numpy as np
import pyarrow as pa
import pytest

from sitesieve.operators.topology import _trace_outlines, _trace_polygons
from tests.support.memory import measure_peak_memory


@pytest.mark.parametrize("trace", [_trace_polygons, _trace_outlines])
def test_tracing_peak_memory_is_below_edge_data_size(trace):
    vertices = np.exp(2j * np.pi * np.arange(100) / 100)
    edges = np.column_stack([vertices, np.roll(vertices, -1)]).view(float)
    features = pa.array([(edges + offset).tolist() for offset in range(3)])
    row_indices = np.arange(1500) % 3
    actual, peak_bytes = measure_peak_memory(trace, features.take(row_indices))
    assert actual == trace(features).take(row_indices) and len(actual[-1][0][0]) == 101
    assert peak_bytes < features.take(row_indices).nbytes
