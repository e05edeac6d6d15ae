"""Jobs that analyze protected zones: impact on sites, setbacks, intersections and connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.planar import segment
from sitesieve.functions.values import fill_null_counts
from sitesieve.operators import overlay
from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.crossings import (
    build_connectivity_links,
    join_intersecting_outlines,
)
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.probing import Probe
from sitesieve.operators.setback import OutlineIndex
from sitesieve.plans.screen import build_grid_index, build_zone_index
from sitesieve.runtime import checkpoint, run_in_parallel
from sitesieve.sources.layers import ZONE_COLUMN_ALIASES, Layers


def zone_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per zone, the sites it contains, those that only it blocks, and those that would pass without it."""
    layers = Layers(spark, data_dir)
    zone_index, grid_index = run_in_parallel(
        spark,
        lambda: PolygonIndex(
            layers.distinct_zones.withColumnRenamed("zone_id", "original")
        ),
        lambda: build_grid_index(layers.substations),
    )
    zone_matches = (
        Probe(layers.sites, "site_id").join(zone_index).flag("near_grid", grid_index)
    )
    blocked_sites = checkpoint(
        zone_matches.rows.select("site_id", "original", "copies", "near_grid")
    )
    exclusive_counts = (
        blocked_sites.groupBy("site_id", "near_grid")
        .agg(F.sum("copies").alias("zones"), F.min("original").alias("original"))
        .where(F.col("zones") == 1)
        .groupBy("original")
        .agg(
            F.count("*").alias("sole_sites"),
            F.count_if("near_grid").alias("freed_sites"),
        )
    )
    counts = (
        blocked_sites.groupBy("original")
        .agg(F.count("*").alias("sites_inside"))
        .join(exclusive_counts, "original", "left")
    )
    counts_per_zone = LookupTable(counts, ["original"]).join(
        layers.zone_originals, ["zone_id"]
    )
    all_zones = (
        layers.table("exclusion_zones")
        .withColumnsRenamed(ZONE_COLUMN_ALIASES)
        .join(counts_per_zone, "zone_id", "left")
    )
    return all_zones.select(
        "zone_id",
        "exclusion_zone",
        *fill_null_counts("sites_inside", "sole_sites", "freed_sites"),
    )


def zone_setback(
    spark: SparkSession, data_dir: str, setback_m: float = 1000.0
) -> DataFrame:
    """Return the sites outside all zones but within the setback distance of one, each with its nearest zone."""
    layers = Layers(spark, data_dir)
    zones = layers.distinct_zones
    zone_index, outline_index = run_in_parallel(
        spark,
        lambda: build_zone_index(zones),
        lambda: OutlineIndex(zones, "zone_id", setback_m),
    )
    nearby_by_site = outline_index.within(
        Probe(layers.sites, "site_id").unmatched(zone_index)
    ).groupBy("site_id")
    nearest = nearby_by_site.agg(
        F.min(F.struct("distance_m", "zone_id")).alias("best"),
        F.sum("copies").alias("zones_nearby"),
    )
    return nearest.select("site_id", "best.zone_id", "best.distance_m", "zones_nearby")


def connection_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passing sites whose straight-line link to the nearest substation would cross or touch a zone."""
    layers = Layers(spark, data_dir)
    zones = layers.parsed_zones
    zone_index, grid_index = run_in_parallel(
        spark,
        lambda: build_zone_index(zones),
        lambda: build_grid_index(layers.substations),
    )
    links = (
        Probe(layers.sites, "site_id")
        .unmatched(zone_index)
        .best(grid_index, grid_index.order, "inner")
        .rows
    )
    non_wrapping_links = links.where(
        F.abs(F.col("geom.x") - F.col("target_geom.x")) <= 180
    )
    segments = non_wrapping_links.select(
        "site_id",
        "substation_id",
        segment(F.col("geom"), F.col("target_geom")).alias("segment"),
    )
    # A passing site is outside all zones, so its link cannot enter one without intersecting a boundary ring.
    crossings = checkpoint(
        join_intersecting_outlines(checkpoint(segments), "site_id", zones)
    )
    substations_in_zones = zone_index.containing(layers.substations, "substation_id")
    inside_flags = substations_in_zones.select(
        "substation_id", "zone_id", F.lit(True).alias("substation_inside")
    )
    flagged = (
        LookupTable(inside_flags, ["substation_id", "zone_id"])
        .join(crossings, ["site_id"], "left")
        .fillna(False)
    )
    return flagged.select("site_id", "zone_id", "substation_id", "substation_inside")


def zone_municipality_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overlapping zone and municipality pair, with the intersection as a fraction of each one's area."""
    layers = Layers(spark, data_dir)
    zone_bands, municipality_bands = run_in_parallel(
        spark,
        lambda: overlay.split_into_bands(layers.zones, "zone_id"),
        lambda: overlay.split_into_bands(layers.municipalities, "gid"),
    )
    intersection_area = F.col("common_area")
    return (
        overlay.compute_intersections(zone_bands, "zone_id", municipality_bands, "gid")
        .join(overlay.areas(zone_bands, "zone_id", "zone_area"), "zone_id")
        .join(overlay.areas(municipality_bands, "gid", "municipality_area"), "gid")
        .select(
            "zone_id",
            "gid",
            F.least(intersection_area / F.col("zone_area"), F.lit(1.0)).alias(
                "zone_share"
            ),
            F.least(intersection_area / F.col("municipality_area"), F.lit(1.0)).alias(
                "municipality_share"
            ),
        )
    )


def protected_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each parseable zone with its complex and that complex's zone and site counts.

    A complex is a connected component of overlapping or touching zones.
    """
    layers = Layers(spark, data_dir)
    zones = layers.distinct_zones
    labelled_zones = with_component(
        zones,
        "zone_id",
        connected_components(build_connectivity_links(zones, "zone_id")),
    )
    contained_sites = PolygonIndex(
        labelled_zones.select("component", "geom")
    ).containing(layers.sites, "site_id")
    complex_stats = (
        labelled_zones.groupBy("component")
        .agg(
            F.min("zone_id").alias("complex_id"), F.sum("copies").alias("complex_zones")
        )
        .join(
            contained_sites.groupBy("component").agg(
                F.count_distinct("site_id").alias("complex_sites")
            ),
            "component",
            "left",
        )
    )
    component_lookup = LookupTable(
        labelled_zones.select(F.col("zone_id").alias("original"), "component"),
        ["original"],
    )
    zone_components = component_lookup.join(layers.zone_originals, ["zone_id"])
    enriched_zones = LookupTable(complex_stats, ["component"]).join(
        zone_components, ["zone_id"]
    )
    return enriched_zones.select(
        "zone_id", "complex_id", "complex_zones", *fill_null_counts("complex_sites")
    )
