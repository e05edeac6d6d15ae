"""Tests for the accuracy of the approval model and terrain void filling on held-out data."""

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support.world import assert_same_rows, collect_rows

NOON = datetime.datetime(2025, 1, 1, 12, tzinfo=datetime.UTC)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) / 2 + 0.5))


@pytest.mark.job("approval_model")
def test_model_auc_is_reported_and_comparable_to_distance_baseline(rows, world):
    expected = world.sql("""
        SELECT id, CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END, label
        FROM sites LEFT JOIN (
            SELECT site_id AS id, last(approved ORDER BY reviewed_at, review_id) AS label
            FROM site_reviews WHERE approved IS NOT NULL GROUP BY 1
        ) USING (id)
    """)
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)

    test_rows = [row for row in rows if row.split == "test"]
    [metrics] = collect_rows(
        world.store("approval_model").report("approval_model_quality").read()
    )
    assert metrics.sites == len(test_rows)
    if len(test_rows) >= 300:
        distances = dict(
            world.sql("SELECT id, metres FROM site_distances WHERE choice = 1")
        )
        labels = [row.label for row in test_rows]
        assert metrics.auc == pytest.approx(
            area_under_curve([row.score for row in test_rows], labels)
        )
        assert (
            metrics.auc
            >= area_under_curve(
                [-distances.get(row.site_id, 1e9) for row in test_rows], labels
            )
            - 0.03
        )


def test_held_out_labels_do_not_leak_into_model(made_up):
    rng = random.Random(1)
    sites = [(key, None, "solar", 24 + rng.random(), -29.0) for key in range(200)]

    def score_sites(flip_test_labels):
        reviews = [
            (key, key, (lon < 24.4) != (flip_test_labels and key % 5 == 0), NOON)
            for key, *_, lon, _ in sites
        ]
        env = made_up(
            candidate_sites=sites,
            substations=[(1, None, 24.0, -29.0)],
            site_reviews=reviews,
        )
        return {row.site_id: row.score for row in env.run("approval_model").rows}

    baseline = score_sites(flip_test_labels=False)
    assert score_sites(flip_test_labels=True) == baseline
    assert (
        area_under_curve(
            [baseline[key] for key, *_ in sites], [lon < 24.4 for *_, lon, _ in sites]
        )
        > 0.99
    )


def test_single_class_labels_fall_back_to_base_rate(made_up):
    env = made_up(
        candidate_sites=[(1, None, None, None, None), (2, None, None, 1.0, 1.0)],
        site_reviews=[(1, 1, True, NOON)],
    )
    assert_same_rows(
        env.run("approval_model").rows,
        [(1, "train", True, 0.666667), (2, "unlabelled", None, 0.666667)],
    )


@pytest.mark.job("terrain_void_fill")
def test_void_fill_error_is_at_most_a_quarter_of_tile_mean_baseline(rows, world):
    heights = {(x, y): height for x, y, height in world.sql("FROM heights")}
    held_out = {(x, y) for x, y in heights if (x + 7 * y) % 50 == 0}
    tiles = world.sql("SELECT DISTINCT tile_x, tile_y FROM terrain_tiles")
    voids = {
        (16 * x + k % 16, 16 * y + k // 16) for x, y in tiles for k in range(256)
    } - heights.keys()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*cell, cell in held_out) for cell in held_out | voids],
    )
    assert all(math.isfinite(row.predicted_m) for row in rows)

    predicted = {row[:2]: row.predicted_m for row in rows}
    train_by_tile = defaultdict(list)
    for x, y in heights.keys() - held_out:
        train_by_tile[x // 16, y // 16].append(heights[x, y])
    errors = [
        (
            predicted[x, y] - heights[x, y],
            np.mean(train_by_tile[x // 16, y // 16]) - heights[x, y],
        )
        for x, y in held_out
    ]
    model_error, baseline_error = np.linalg.norm(np.reshape(errors, (-1, 2)), axis=0)
    assert model_error <= baseline_error / 4

    stored = collect_rows(
        world.store("terrain_void_fill").layer("filled_terrain_tiles").read()
    )
    filled = {
        (16 * x + k % 16, 16 * y + k // 16): height
        for _, x, y, tile in stored
        for k, height in enumerate(tile)
    }
    assert filled == heights | {cell: round(predicted[cell]) for cell in voids}


def test_held_out_heights_do_not_leak_into_predictions(made_up):
    def predict_heights(held_out_offset):
        heights = [
            3 * (k % 16)
            + k // 16
            + held_out_offset * ((k % 16 + 7 * (k // 16)) % 50 == 0)
            for k in range(256)
        ]
        return sorted(
            made_up(terrain_tiles=[(1, 0, 0, heights)]).run("terrain_void_fill").rows
        )

    baseline = predict_heights(0)
    assert predict_heights(500) == baseline
    assert [row.predicted_m for row in baseline] == pytest.approx(
        [3 * row.cell_x + row.cell_y for row in baseline], abs=1e-3
    )


def test_predictions_are_null_when_all_heights_are_nodata(made_up):
    rows = (
        made_up(terrain_tiles=[(1, 3, 4, [-9999] * 256)]).run("terrain_void_fill").rows
    )
    assert len(rows) == 256 and {row[2:] for row in rows} == {(False, None)}
