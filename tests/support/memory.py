"""Measure a call's peak memory in a separate process, isolated from other tests' allocations."""

import multiprocessing
import tracemalloc
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from typing import Any


def _call_with_tracemalloc(function: Callable, *arguments: object) -> tuple[Any, int]:
    tracemalloc.start()
    return function(*arguments), tracemalloc.get_traced_memory()[1]


def measure_peak_memory(function: Callable, *arguments: object) -> tuple[Any, int]:
    """Return the call's result and the peak bytes allocated by Python and NumPy during it."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        # Warm up first so that module imports are excluded from the measurement.
        executor.submit(function, *arguments).result()
        return executor.submit(_call_with_tracemalloc, function, *arguments).result()
