"""Spherical k-means.

Spark ML's k-means can return empty or coincident clusters and stops on an absolute tolerance. Planning requires
every hub (cluster centroid) to have points assigned and to converge relative to its own cluster's spread, so
Lloyd's algorithm is implemented directly with aggregations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped
from sitesieve.runtime import checkpoint

# A centroid has converged when its distance to the cluster mean is within this fraction of the cluster's RMS radius.
_CONVERGENCE_TOLERANCE = 0.015

_AXES = ("x", "y", "z")


def _to_unit_vector(geom: Column) -> list[Column]:
    """Convert a point to a unit vector, normalising the longitude at the poles and the antimeridian."""
    lon = F.radians(
        F.when(F.abs(geom["y"]) == 90, 0.0)
        .when(geom["x"] == -180, 180.0)
        .otherwise(geom["x"])
    )
    lat = F.radians(geom["y"])
    return [
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    ]


def _init_centroids(positions: DataFrame, count: int) -> np.ndarray:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii 2007), using one pass per centroid.

    Each pass takes a weighted random sample: every position draws an exponential variate with its weighted squared
    distance as the rate, and the position with the smallest variate is selected.
    """
    centroids = np.zeros((0, 3))
    for seed in range(count):
        uniform = (F.pmod(F.xxhash64(F.lit(seed), *_AXES), F.lit(2**52)) + 0.5) / 2**52
        score = F.col("count") * F.coalesce("distance_sq", F.lit(1.0)) / -F.log(uniform)
        sampled = (
            _with_nearest_hub(positions, centroids)
            .where(score > 0)
            .orderBy(score.desc())
            .select(*_AXES)
            .first()
        )
        if sampled is None:
            break
        centroids = np.vstack([centroids, tuple(sampled)])
    return centroids


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _with_nearest_hub(vectors: DataFrame, hubs: np.ndarray) -> DataFrame:
    """Add the 1-based index of the nearest ``hub`` and the squared distance to it, ``distance_sq``."""
    distance_exprs = (
        " + ".join(f"pow({axis} - ({coord!r}D), 2)" for axis, coord in zip(_AXES, hub))
        for hub in hubs.tolist()
    )
    distances = vectors.withColumn(
        "to_each", F.array(*map(F.expr, distance_exprs)).cast("array<double>")
    )
    min_sq = F.array_min("to_each")
    return distances.withColumns(
        {"hub": F.array_position("to_each", min_sq).cast("int"), "distance_sq": min_sq}
    )


def _run_kmeans(positions: DataFrame, centroids: np.ndarray) -> np.ndarray:
    weighted_sums = [
        F.sum(F.col("count") * F.col(name)) for name in ("distance_sq", *_AXES)
    ]
    while True:
        assigned = _with_nearest_hub(positions, centroids)
        totals = np.zeros((len(centroids), 5))
        for hub, *sums in (
            assigned.groupBy("hub").agg(F.sum("count"), *weighted_sums).collect()
        ):
            totals[hub - 1] = sums
        sizes = totals[:, 0]
        inertia = totals[:, 1]
        means = _update_centroids(centroids, totals[:, 2:])
        if not sizes.all():
            centroids[sizes.argmin()] = (
                assigned.orderBy(F.desc("distance_sq"), *_AXES).select(*_AXES).first()
            )
        elif np.all(
            np.linalg.norm(means - centroids, axis=1)
            <= _CONVERGENCE_TOLERANCE * np.sqrt(inertia / sizes) + 1e-9
        ):
            return centroids
        else:
            centroids = means


def assign_hubs(points: DataFrame, key: str, count: int) -> DataFrame:
    """Assign each point that has a geometry to the nearest of ``count`` hubs.

    If there are fewer distinct positions than ``count``, each gets its own hub. The result has ``key``, the 1-based
    ``hub`` index, ``hub_lon`` and ``hub_lat``.
    """
    vectors = checkpoint(mapped(points).select(key, *_to_unit_vector(F.col("geom"))))
    positions = checkpoint(vectors.groupBy(*_AXES).count())
    hubs = _run_kmeans(positions, _init_centroids(positions, count))
    x, y, z = hubs.T
    coords = {
        "hub_lon": np.degrees(np.arctan2(y, x)),
        "hub_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
    }
    hub_cols = [
        F.lit(deg.tolist()).cast("array<double>")[F.col("hub") - 1].alias(name)
        for name, deg in coords.items()
    ]
    return _with_nearest_hub(vectors, hubs).select(key, "hub", *hub_cols)
