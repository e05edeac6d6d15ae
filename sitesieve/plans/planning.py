"""Planning jobs built on the screening results: site selection, grid connection and grid expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.values import round_half_away
from sitesieve.operators.allocation import allocate
from sitesieve.operators.hubs import assign_hubs
from sitesieve.operators.routing import compute_route_lengths
from sitesieve.operators.selection import select_spaced_points
from sitesieve.operators.siting import select_max_coverage_cells
from sitesieve.plans.screen import (
    GRID_RADIUS_M,
    SiteScreener,
    build_protected_land_index,
    build_range_index,
)
from sitesieve.runtime import checkpoint, run_in_parallel
from sitesieve.sources.layers import Layers

SITING_CELLS_PER_DEGREE = 8


def spaced_site_selection(
    spark: SparkSession, data_dir: str, spacing_m: float = 500.0
) -> DataFrame:
    """Greedily select passing sites, first come first served, enforcing a minimum spacing of ``spacing_m``."""
    layers = Layers(spark, data_dir)
    return select_spaced_points(
        SiteScreener(layers.substations, layers.zones).passing(layers.sites),
        "site_id",
        spacing_m,
    )


def connection_allocation(
    spark: SparkSession, data_dir: str, capacity: int = 100
) -> DataFrame:
    """Allocate each substation's capacity to passing sites, shortest links first; unallocated sites get nulls."""
    layers = Layers(spark, data_dir)
    zone_index, range_index = run_in_parallel(
        spark,
        lambda: build_protected_land_index(layers.zones),
        lambda: build_range_index(layers.substations),
    )
    pairs = range_index.pairs(zone_index.outside(layers.sites, "site_id"), "site_id")
    rounded_distance = round_half_away(F.col("distance_m"), 1)
    links = checkpoint(
        pairs.select("site_id", "substation_id", rounded_distance.alias("distance_m"))
    )
    allocations = allocate(
        links, "site_id", layers.substations, "substation_id", capacity
    )
    return (
        links.select("site_id")
        .distinct()
        .join(allocations, "site_id", "left")
        .select(*links.columns)
    )


def connection_routing(
    spark: SparkSession, data_dir: str, limit_m: float = 45_000.0
) -> DataFrame:
    """Find each passing site's shortest cable route to a substation, avoiding protected land; null beyond the limit."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(layers.substations, layers.zones)
    return compute_route_lengths(
        screener.passing(layers.sites),
        "site_id",
        layers.substations,
        screener.zones,
        limit_m,
    )


def new_substation_siting(
    spark: SparkSession, data_dir: str, picks: int = 10
) -> DataFrame:
    """Greedily select locations for new substations, each maximizing coverage of the remaining unserved sites."""
    layers = Layers(spark, data_dir)
    unserved_sites = SiteScreener(layers.substations, layers.zones).unserved(
        layers.sites
    )
    return select_max_coverage_cells(
        unserved_sites, "site_id", GRID_RADIUS_M, picks, SITING_CELLS_PER_DEGREE
    )


def unserved_site_hubs(spark: SparkSession, data_dir: str, hubs: int = 8) -> DataFrame:
    """Cluster the sites without grid access around a few hubs, as a starting point for grid planning."""
    layers = Layers(spark, data_dir)
    return assign_hubs(
        SiteScreener(layers.substations, layers.zones).unserved(layers.sites),
        "site_id",
        hubs,
    )
