"""Jobs that analyze and transform municipal boundary geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions import utm
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.planar import ENDPOINT_COLUMNS, planar_distance
from sitesieve.functions.values import fill_null_counts
from sitesieve.operators import overlay, simplify, topology
from sitesieve.operators.outlines import edges, to_undirected_edges, with_edge_length
from sitesieve.operators.probing import Probe
from sitesieve.operators.setback import OutlineIndex
from sitesieve.plans.screen import build_municipality_index
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store


def nearest_municipality(
    spark: SparkSession, data_dir: str, radius_m: float = 50_000.0
) -> DataFrame:
    """Find the nearest municipality within ``radius_m`` for each located site outside all municipalities.

    This identifies the authority to which the site can submit an application.
    """
    layers = Layers(spark, data_dir)
    municipalities = layers.municipalities.select("gid", "municipality", "geom")
    polygon_index, outline_index = run_in_parallel(
        spark,
        lambda: build_municipality_index(municipalities),
        lambda: OutlineIndex(municipalities, "gid", radius_m),
    )
    unmatched_sites = spread(
        checkpoint(
            polygon_index.outside(layers.sites.select("site_id", "geom"), "site_id")
        ),
        "site_id",
    )
    return outline_index.nearest(Probe(unmatched_sites, "site_id"))


def _compute_utm_measures(municipalities: DataFrame) -> DataFrame:
    """Compute ``area_km2`` and ``perimeter_km`` for each parsed feature, in the UTM zone of its bounding box centre."""
    bbox_centre = (
        (F.col(f"geom.{axis}min") + F.col(f"geom.{axis}max")) / 2 for axis in "xy"
    )
    edges_df = edges(
        municipalities.select(
            "gid", utm.utm_srid_for(*bbox_centre).alias("srid"), "geom"
        )
    )
    for endpoint_no, name in enumerate("ab", 1):
        edges_df = utm.with_utm(
            edges_df,
            name,
            point(F.col(f"x{endpoint_no}"), F.col(f"y{endpoint_no}")),
            F.col("srid"),
        )
    a, b = F.col("a"), F.col("b")
    rings = edges_df.groupBy("gid", "part_no", "ring_no").agg(
        F.abs(F.sum((a["x"] - b["x"]) * (a["y"] + b["y"]) / 2)).alias("area"),
        F.sum(planar_distance(a, b)).alias("length"),
    )
    signed_area = F.when(F.col("ring_no") == 0, F.col("area")).otherwise(-F.col("area"))
    return rings.groupBy("gid").agg(
        (F.sum(signed_area) / 1e6).alias("area_km2"),
        (F.sum("length") / 1e3).alias("perimeter_km"),
    )


def municipality_area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's area, perimeter and candidate site density."""
    layers = Layers(spark, data_dir)
    matched_sites = build_municipality_index(layers.municipalities).containing(
        layers.sites, "site_id"
    )
    metrics = (
        layers.table("municipalities")
        .join(_compute_utm_measures(layers.municipalities), "gid", "left")
        .join(
            matched_sites.groupBy("gid").agg(F.count("*").alias("site_count")),
            "gid",
            "left",
        )
        .select("gid", "area_km2", "perimeter_km", *fill_null_counts("site_count"))
    )
    return metrics.withColumn(
        "sites_per_km2",
        F.when(F.col("area_km2") > 0, F.col("site_count") / F.col("area_km2")),
    )


def municipality_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent municipalities with the count and total length of their shared edges."""
    outlines = Layers(spark, data_dir).municipalities.select("gid", "district", "geom")
    edges_df = (
        to_undirected_edges(edges(outlines))
        .select("gid", "district", *ENDPOINT_COLUMNS)
        .repartition(*ENDPOINT_COLUMNS)
        .distinct()
    )
    left, right = (
        edges_df.withColumnsRenamed(
            {"gid": f"gid_{suffix}", "district": f"district_{suffix}"}
        )
        for suffix in "ab"
    )
    shared_edges = left.join(right, list(ENDPOINT_COLUMNS)).where("gid_a < gid_b")
    return (
        with_edge_length(shared_edges)
        .groupBy("gid_a", "gid_b")
        .agg(
            F.count("*").alias("shared_edges"),
            F.sum("length_m").alias("border_m"),
            (F.count_if(F.col("district_a") == F.col("district_b")) > 0).alias(
                "same_district"
            ),
        )
    )


def municipality_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping municipality pairs with their intersection area and number of sites duplicated in reports."""
    layers = Layers(spark, data_dir)
    municipalities = layers.municipalities
    overlaps, index = run_in_parallel(
        spark,
        lambda: overlay.compute_self_intersections(
            overlay.split_into_bands(municipalities, "gid"), "gid"
        ),
        lambda: build_municipality_index(municipalities),
    )
    pair_probe = (
        Probe(layers.sites, "site_id")
        .join(index.renamed(gid="key_a"))
        .join(index.renamed(gid="key_b"))
    )
    shared_site_counts = (
        pair_probe.rows.where("key_a < key_b").groupBy("key_a", "key_b").count()
    )
    report = overlaps.join(shared_site_counts, ["key_a", "key_b"], "left").fillna(
        {"count": 0}
    )
    return report.toDF("gid_a", "gid_b", "overlap_sq_degrees", "shared_sites")


def district_dissolve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve municipalities into district outlines and return summary statistics for each district.

    The stored layer has one row of closed rings per district and connected component of its outline.
    """
    municipalities = Layers(spark, data_dir).municipalities
    members = mapped(municipalities.dropna(subset="district")).select(
        "district", "geom"
    )
    edge_counts = (
        to_undirected_edges(edges(members))
        .groupBy("district", *ENDPOINT_COLUMNS)
        .count()
    )
    outline_edges = checkpoint(
        topology.with_loop_id(
            edge_counts.where(F.col("count") % 2 == 1).drop("count"), "district"
        )
    )
    closed_rings = topology.build_outlines(outline_edges, "district", "loop").drop(
        "loop"
    )
    Store(spark, out_dir).layer("district_outlines").replace(closed_rings)
    metrics = (
        with_edge_length(outline_edges)
        .groupBy("district")
        .agg(
            F.count("*").alias("outline_edges"),
            F.count_distinct("loop").alias("loops"),
            F.sum("length_m").alias("outline_m"),
        )
    )
    districts = (
        members.groupBy("district")
        .agg(F.count("*").alias("members"))
        .join(metrics, "district", "left")
    )
    return districts.select(
        "district", "members", *fill_null_counts("outline_edges", "loops", "outline_m")
    )


def boundary_simplify(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_degrees: float = 0.001,
) -> DataFrame:
    """Simplify boundaries for mapping, write the layer and return the retained vertices.

    Shared borders are simplified identically on both sides.
    """
    layers = Layers(spark, data_dir)
    rings = checkpoint(
        simplify.simplify_rings(layers.municipalities, "gid", tolerance_degrees)
    )
    simplified = (
        layers.table("municipalities")
        .drop("geom")
        .join(simplify.assemble_simplified_layer(rings, "gid"), "gid", "left")
    )
    Store(spark, out_dir).layer("simplified_municipalities").replace(simplified)
    return rings.select("gid", "part_no", "ring_no", F.inline("kept")).select(
        "gid",
        (F.col("part_no") + 1).alias("polygon_no"),
        (F.col("ring_no") + 1).alias("ring_no"),
        (F.col("vertex_no") + 1).alias("vertex_no"),
        F.col("vertex.x").alias("lon"),
        F.col("vertex.y").alias("lat"),
    )
