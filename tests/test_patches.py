"""Tests for raster patch labelling against a reference flood fill, using synthetic cells."""

import random

from sitesieve.operators.patches import _link_adjacent_runs, with_patch_id
from sitesieve.operators.rasters import CELL_COLUMN_STRIDE


def test_patch_ids_match_flood_fill_across_strips_and_both_axes(spark):
    rng = random.Random(1)
    cells = {
        x * CELL_COLUMN_STRIDE + y
        for x in range(-6, 6)
        for y in range(-140, 140)
        if x == 5 or rng.random() < 0.55
    }
    expected = {}
    for seed_cell in sorted(cells):
        stack = [seed_cell]
        while stack:
            if (cell := stack.pop()) in cells and cell not in expected:
                expected[cell] = seed_cell
                stack += [
                    cell - 1,
                    cell + 1,
                    cell - CELL_COLUMN_STRIDE,
                    cell + CELL_COLUMN_STRIDE,
                ]
    actual = with_patch_id(
        spark.createDataFrame([(cell,) for cell in cells], "cell_no long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_adjacent_full_strips_produce_one_link(spark):
    strips_df = spark.createDataFrame(
        [(0, -1), (CELL_COLUMN_STRIDE // 64, -1)], "strip long, mask long"
    )
    assert _link_adjacent_runs(strips_df).count() == 1
