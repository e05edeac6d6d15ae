"""Neighbour counts and distance-based clustering within a point layer, avoiding all-pairs joins in dense areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import geodesy
from sitesieve.functions.geodesy import MAX_METRES_PER_DEGREE
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.grids import SurfaceGrid
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.operators.components import (
    connected_components,
    with_component,
    with_endpoint_components,
    update_components,
)
from sitesieve.operators.lookup import (
    SALT_COLUMN,
    LookupTable,
    KeySalter,
    with_group_aggregates,
)
from sitesieve.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    spread,
)

# Buckets are subdivided 8 by 8, or directly into sub-nanometre squares if none has more than 8 * 8 points.
_SUBDIVISION_FACTOR = 8
_MAX_SCALE = 2.0**48
_EPSILON_M = 1e-8
# Each point in a dense cell is paired with thousands of others, so these cells are salted much more finely than usual.
_PAIRING_WEIGHT = 50


def _add_b_suffix(points: DataFrame) -> DataFrame:
    return points.toDF(*(f"{name}_b" for name in points.columns))


def _pair_downsampled_points(
    points: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Return point pairs within ``radius_m`` (up to a few kilometres) in both orders, suffixing the second with ``_b``.

    The input must be downsampled to one point per small cell, which bounds the number of pairs per point. Dense
    cells are salted, and all pairs with the same second point stay in the partition for its ``cell`` and salt.
    """
    grid = SurfaceGrid(cell_m)
    num_partitions = get_shuffle_partitions(points.sparkSession)
    ecef_points = spread(checkpoint(points), "geom").select(
        "*", *geodesy.earth_centred("geom")
    )
    points_b = _add_b_suffix(ecef_points).withColumn("cell", grid.cell("geom_b"))
    salter = KeySalter(points_b, ["cell"], _PAIRING_WEIGHT)
    salted_sides = salter.deal(points_b, ["geom_b"]), salter.copy(
        grid.cover(ecef_points, radius_m)
    )
    points_b, points_a = (
        side.repartition(num_partitions, "cell", SALT_COLUMN) for side in salted_sides
    )
    candidates = points_b.join(points_a.hint("merge"), ["cell", SALT_COLUMN])
    chord_sq = F.expr("pow(x - x_b, 2) + pow(y - y_b, 2) + pow(z - z_b, 2)")
    return candidates.where(chord_sq <= geodesy.geodesic_to_chord(radius_m) ** 2)


def count_neighbours(
    points: DataFrame, key: str, radius_m: float, tolerance_m: float
) -> DataFrame:
    """Count the other points within ``radius_m`` (+/- ``tolerance_m``) of each located point, as ``neighbours``.

    Points are aggregated into small grid cells, and distances are measured between the cell centres.
    """
    snap_grid = SurfaceGrid(0.999 * tolerance_m / math.sqrt(2))
    keyed_points = mapped(points).select(key, snap_grid.cell("geom").alias("spot"))
    cell_counts = (
        keyed_points.groupBy("spot")
        .count()
        .withColumn("geom", snap_grid.centre("spot"))
    )
    pairs = _pair_downsampled_points(cell_counts, radius_m, cell_m=3 * radius_m)
    neighbour_counts = (
        pairs.groupBy("cell", SALT_COLUMN, "spot_b")
        .agg(F.sum("count") - 1)
        .drop("cell", SALT_COLUMN)
        .toDF("spot", "neighbours")
    )
    return (
        LookupTable(neighbour_counts, ["spot"]).join(keyed_points, [key]).drop("spot")
    )


def _bucket_key(scale: float) -> Column:
    return F.struct(
        "node", *(F.floor(F.col(f"geom.{axis}") * scale).alias(axis) for axis in "xy")
    )


def _aggregate_buckets(points: DataFrame, key: str, scale: float) -> DataFrame:
    """Bucket points by node and grid square at ``scale``, returning a count, ``span_m`` and sample point for each."""
    x, y = F.col("geom.x"), F.col("geom.y")
    span = F.hypot(F.max(x) - F.min(x), F.max(y) - F.min(y)) * MAX_METRES_PER_DEGREE
    buckets = points.groupBy("node", F.floor(x * scale), F.floor(y * scale)).agg(
        point(F.min_by(x, key), F.min_by(y, key)).alias("geom"),
        F.when(span > _EPSILON_M, span).otherwise(0.0).alias("span_m"),
        F.when(span > _EPSILON_M, F.count("*")).otherwise(1).alias("points"),
    )
    return buckets.select("node", "geom", "span_m", "points")


def _classify_bucket_pairs(
    pairs: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Split bucket pairs into graph edges confirmed by the sample points and unresolved pairs that may contain one."""
    with_positions = pairs.withColumns(
        geodesy.position_columns("geom", "from")
        | geodesy.position_columns("geom_b", "to")
    )
    excess = geodesy.short_geodesic("from", "to") - radius_m
    candidates = with_pushdown_barrier(with_positions, "excess", excess).where(
        "excess <= span_m + span_m_b"
    )
    unresolved_sql = "if(excess > 0, (geom, geom_b, greatest(points, points_b) AS points), NULL) AS unproven"
    classified = checkpoint(
        candidates.selectExpr("node AS a", "node_b AS b", unresolved_sql).distinct()
    )
    edges = classified.where("unproven IS NULL").select("a", "b")
    return edges, classified.where("unproven IS NOT NULL").select(
        "a", "b", "unproven.*"
    )


def _refine_bucket_pairs(
    unresolved_pairs: DataFrame,
    points: DataFrame,
    key: str,
    scale: float,
    finer_scale: float,
) -> DataFrame:
    """Expand each unresolved bucket pair into the pairs of its child buckets at ``finer_scale``."""
    unresolved_nodes = LookupTable(
        unresolved_pairs.selectExpr("explode(array(a, b)) AS node").distinct(), ["node"]
    )
    child_buckets = _aggregate_buckets(
        unresolved_nodes.join(points, [key]), key, finer_scale
    ).withColumn("parent", _bucket_key(scale))
    with_parent_a = unresolved_pairs.withColumnRenamed("a", "node").select(
        _bucket_key(scale).alias("parent"), "b", "geom_b"
    )
    parent_pairs = with_parent_a.toDF("parent", "node", "geom").select(
        "parent", _bucket_key(scale).alias("parent_b")
    )
    return parent_pairs.join(child_buckets, "parent").join(
        _add_b_suffix(child_buckets), "parent_b"
    )


def cluster_by_distance(points: DataFrame, key: str, radius_m: float) -> DataFrame:
    """Return each located point's ``cluster_id`` and ``cluster_size`` under single linkage within ``radius_m``.

    Graph nodes are cells small enough that all their points are connected. Two nodes are compared using a bounded
    number of sample points. The comparison is refined only if it is inconclusive and the nodes are not already
    in the same component, so the result is exact.
    """
    node_grid = SurfaceGrid(0.999 * radius_m / math.sqrt(2))
    keyed_points = mapped(points).select(
        key, "geom", node_grid.cell("geom").alias("node")
    )
    scale = 2.0 ** math.ceil(math.log2(4 * MAX_METRES_PER_DEGREE / radius_m))
    search_radius_m = radius_m + 3 * MAX_METRES_PER_DEGREE / scale
    sample_pairs = _pair_downsampled_points(
        _aggregate_buckets(keyed_points, key, scale),
        search_radius_m,
        cell_m=5 * search_radius_m,
    )
    edges, unresolved_pairs = _classify_bucket_pairs(
        sample_pairs.where("node < node_b"), radius_m
    )
    labels = connected_components(edges)
    while True:
        cross_component_pairs = with_endpoint_components(
            unresolved_pairs, labels
        ).where("of_a != of_b")
        pairs_to_refine, bucket_stats = checkpoint_with_metrics(
            cross_component_pairs, fullest=F.max("points")
        )
        if bucket_stats["fullest"] is None:
            break
        finer_scale = (
            _MAX_SCALE
            if bucket_stats["fullest"] <= _SUBDIVISION_FACTOR**2
            else scale * _SUBDIVISION_FACTOR
        )
        edges, unresolved_pairs = _classify_bucket_pairs(
            _refine_bucket_pairs(
                pairs_to_refine, keyed_points, key, scale, finer_scale
            ),
            radius_m,
        )
        labels = update_components(labels, edges)
        scale = finer_scale

    labelled = checkpoint(
        with_component(keyed_points, "node", labels, spread_by=[key]).select(
            key, "component"
        )
    )
    aggregates = {"cluster_id": F.min(key), "cluster_size": F.count("*")}
    return with_group_aggregates(labelled, ["component"], key, **aggregates).select(
        key, *aggregates
    )
