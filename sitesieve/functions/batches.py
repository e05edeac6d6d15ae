"""Process an Arrow batch of shapes in slices, so working memory does not grow with the batch size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

_MAX_ITEMS_PER_SLICE = 2**15


def apply_in_slices(
    func: Callable[..., pa.Array], *columns: pa.Array, by: pa.ListArray
) -> pa.Array:
    """Apply ``func`` to row slices and concatenate the results. Longer lists in ``by`` mean fewer rows per slice."""
    list_lengths = by.value_lengths().fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(
            np.diff((np.cumsum(list_lengths) - list_lengths) // _MAX_ITEMS_PER_SLICE)
        )
        + 1
    )
    slice_bounds = pairwise([0, *split_indices.tolist(), len(list_lengths)])
    return pa.concat_arrays(
        [
            func(*(column[start:end] for column in columns))
            for start, end in slice_bounds
        ]
    )
