"""Interpolate missing terrain heights from the surrounding known cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.rasters import TILE_KEY, TILE_SIDE
from sitesieve.runtime import checkpoint, get_shuffle_partitions

# Each prediction fits a cubic spline to the _NEIGHBOURS nearest known cells within _HALO cells of the tile.
_NEIGHBOURS = 20
_HALO = 4
_SMOOTHING = 0.05

# A tile with no known cells nearby falls back to the mean of a region this many tiles wide, then to the global mean.
_REGION_SIZES_IN_TILES = (8, 64)


def _interpolate_spline(raster: np.ndarray, targets: np.ndarray) -> np.ndarray:
    known = np.argwhere(~np.isnan(raster))
    if not len(known):
        return np.full(len(targets), np.nan)
    distances = np.linalg.norm(targets[:, None] - known, axis=2)
    nearest = known[np.argsort(distances, axis=1, kind="stable")[:, :_NEIGHBOURS]]
    offsets = nearest - targets[:, None]
    count = nearest.shape[1]
    trend = np.concatenate([np.ones((len(targets), count, 1)), offsets], axis=2)
    kernel = np.linalg.norm(
        offsets[:, :, None] - offsets[:, None], axis=3
    ) ** 3 + _SMOOTHING * np.eye(count)
    # A small penalty on the two gradient terms keeps the system non-singular when the known cells are collinear.
    penalty = np.broadcast_to(np.diag([0.0, -1e-6, -1e-6]), (len(targets), 3, 3))
    system = np.block([[kernel, trend], [trend.transpose(0, 2, 1), penalty]])
    heights = np.pad(raster[nearest[..., 0], nearest[..., 1]], ((0, 0), (0, 3)))
    weights = np.linalg.solve(system, heights[..., None])[..., 0]
    return (weights[:, :count] * np.linalg.norm(offsets, axis=2) ** 3).sum(
        axis=1
    ) + weights[:, count]


def _predict_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    window = slice(TILE_SIDE - _HALO, 2 * TILE_SIDE + _HALO)
    for batch in batches:
        entries, predictions = [], []
        for neighbourhood in batch["around"]:
            tiles = np.full((3, TILE_SIDE, 3, TILE_SIDE), np.nan)
            for tile in neighbourhood:
                tiles[tile["north"] + 1, :, tile["east"] + 1, :] = np.reshape(
                    tile["heights"], (TILE_SIDE, TILE_SIDE)
                )
            missing = np.argwhere(np.isnan(tiles[1, :, 1, :]))
            entries.append(missing @ [TILE_SIDE, 1])
            predictions.append(
                _interpolate_spline(
                    tiles.reshape(3 * TILE_SIDE, -1)[window, window], missing + _HALO
                )
            )
        tile_keys = batch[TILE_KEY].loc[
            batch.index.repeat([len(tile_entries) for tile_entries in entries])
        ]
        yield tile_keys.assign(
            entry=np.concatenate(entries), predicted_m=np.concatenate(predictions)
        )


def _with_regional_fallback(predictions: DataFrame, tiles: DataFrame) -> DataFrame:
    known = tiles.select(*TILE_KEY, F.explode("heights").alias("height")).where(
        ~F.isnan("height")
    )
    for width in _REGION_SIZES_IN_TILES:
        region = F.struct(
            *(F.floor(F.col(name) / width).alias(name) for name in TILE_KEY)
        )
        means = known.groupBy(region.alias("region")).agg(F.avg("height").alias("mean"))
        joined = predictions.withColumn("region", region).join(means, "region", "left")
        predictions = joined.withColumn(
            "predicted_m", F.coalesce("predicted_m", "mean")
        ).drop("region", "mean")
    return predictions.withColumn(
        "predicted_m", F.coalesce("predicted_m", known.agg(F.avg("height")).scalar())
    )


def predict_missing_heights(tiles: DataFrame) -> DataFrame:
    """Return ``predicted_m`` for each NaN among a tile's 256 ``heights``, keyed by tile position and ``entry``.

    The prediction is null only if the input has no known cells at all.
    """
    offsets = F.explode(F.lit([-1, 0, 1]))
    replicated = tiles.withColumn("east", offsets).withColumn("north", offsets)
    neighbour_tiles = replicated.select(
        (F.col("tile_x").cast("long") - F.col("east")).alias("tile_x"),
        (F.col("tile_y").cast("long") - F.col("north")).alias("tile_y"),
        F.struct("east", "north", "heights").alias("tile"),
    )
    is_centre = (F.col("tile.east") == 0) & (F.col("tile.north") == 0)
    neighbourhoods = (
        neighbour_tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *TILE_KEY
        )
        .groupBy(*TILE_KEY)
        .agg(
            F.collect_list("tile").alias("around"), F.bool_or(is_centre).alias("exists")
        )
        .where(F.col("exists"))
    )
    schema = "tile_x long, tile_y long, entry long, predicted_m double"
    predictions = checkpoint(neighbourhoods.mapInPandas(_predict_tiles, schema))
    if predictions.where(F.col("predicted_m").isNull()).isEmpty():
        return predictions
    return _with_regional_fallback(predictions, tiles)
