"""Jobs that analyze site grid connections and the resulting demand on each substation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.values import normalize_technology, fill_null_counts
from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.ordering import top_rows
from sitesieve.operators.probing import Probe
from sitesieve.operators.setback import OutlineIndex
from sitesieve.plans.reports import build_planar_links
from sitesieve.plans.screen import (
    GRID_RADIUS_M,
    SiteScreener,
    build_grid_index,
    build_range_index,
    with_primary_municipality,
)
from sitesieve.runtime import run_in_parallel
from sitesieve.sources.layers import Layers

QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
PLOTS_PER_DEGREE = 1024

# Quantiles have a relative rank error of at most 1/10,000; distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14


def find_nearest_substations(layers: Layers, count: int = 1) -> DataFrame:
    """Join each located site to its ``count`` nearest substations by distance in metres, with no radius limit."""
    return nearest_join(
        layers.sites,
        "site_id",
        layers.substations.drop("substation"),
        "substation_id",
        count,
    )


def build_line_index(layers: Layers, radius_m: float = GRID_RADIUS_M) -> OutlineIndex:
    """Build a spatial index of power lines for distance queries."""
    return OutlineIndex(
        layers.lines.select("line_id", "voltage_kv", "geom"), "line_id", radius_m
    )


def nearest_substation_geodesic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's nearest substation by geodesic distance with the nearest by planar distance in degrees."""
    layers = Layers(spark, data_dir)
    geodesic_links, planar_links = run_in_parallel(
        spark,
        lambda: find_nearest_substations(layers).select(
            "site_id", "substation_id", "distance_m"
        ),
        lambda: build_planar_links(
            layers.sites.select("site_id", "geom"),
            layers.substations.drop("substation"),
        ).select(
            "site_id",
            F.col("substation_id").alias("planar_substation_id"),
            F.col("distance_m").alias("planar_pick_m"),
        ),
    )
    differs = F.col("substation_id") != F.col("planar_substation_id")
    return geodesic_links.join(planar_links, "site_id").withColumn("differs", differs)


def nearest_three_substations(
    spark: SparkSession, data_dir: str, choices: int = 3
) -> DataFrame:
    """Return each site's nearest substations as connection options, ranked by distance."""
    options = find_nearest_substations(Layers(spark, data_dir), choices)
    return options.select(
        "site_id", F.col("rank").alias("choice"), "substation_id", "distance_m"
    )


def nearest_grid_line(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return every site with its nearest power line, voltage and distance, or nulls if no line is in range."""
    layers = Layers(spark, data_dir)
    return build_line_index(layers, radius_m).nearest(Probe(layers.sites, "site_id"))


def grid_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 distance to the nearest substation for each technology."""
    percentiles = F.percentile_approx(
        "distance_m", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_tech = find_nearest_substations(Layers(spark, data_dir)).groupBy(
        normalize_technology("tech").alias("tech")
    )
    return by_tech.agg(
        F.count("*").alias("sites"),
        *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def substation_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each substation's sites in range, those outside protected land, and those assigned to it as the nearest."""
    layers = Layers(spark, data_dir)
    screener, range_index = run_in_parallel(
        spark,
        lambda: SiteScreener(layers.substations, layers.zones),
        lambda: build_range_index(layers.substations),
    )
    flagged_sites = Probe(layers.sites, "site_id").flag("in_zone", screener.zones).rows
    in_range = range_index.pairs(flagged_sites, "site_id").groupBy("substation_id")
    assigned = screener.links(layers.sites).rows.groupBy("substation_id")
    demand = layers.substations.join(
        in_range.agg(
            F.count("*").alias("sites_in_range"),
            F.count_if(~F.col("in_zone")).alias("clear_sites"),
        ),
        "substation_id",
        "left",
    ).join(
        assigned.agg(
            F.count("*").alias("assigned_sites"),
            F.avg("distance_m").alias("mean_assigned_m"),
        ),
        "substation_id",
        "left",
    )
    counts = fill_null_counts("sites_in_range", "clear_sites", "assigned_sites")
    return demand.select("substation_id", "substation", *counts, "mean_assigned_m")


def substation_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each substation, count the passing sites that would lose grid access or need a longer link in an outage."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(layers.substations, layers.zones, choices=2)
    rank = F.col("rank")
    options = screener.grid.nearest(screener.clear(layers.sites))
    assignments = options.groupBy("site_id").agg(
        F.max(F.when(rank == 1, F.col("substation_id"))).alias("substation_id"),
        F.max(F.when(rank == 2, F.col("distance_m"))).alias("fallback_m"),
    )
    impact = assignments.groupBy("substation_id").agg(
        F.count_if(F.col("fallback_m").isNull()).alias("stranded_sites"),
        F.count("fallback_m").alias("rerouted_sites"),
        F.max("fallback_m").alias("max_fallback_m"),
    )
    all_substations = layers.substations.join(impact, "substation_id", "left")
    return all_substations.select(
        "substation_id",
        *fill_null_counts("stranded_sites", "rerouted_sites"),
        "max_fallback_m",
    )


def distinct_plots_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and estimate the distinct land plots in range of each substation, using HyperLogLog.

    The row with a null ``substation_id`` holds the totals for sites in range of any substation.
    """
    layers = Layers(spark, data_dir)
    x, y = (F.floor(F.col(f"geom.{axis}") * PLOTS_PER_DEGREE) for axis in "xy")
    sites = layers.sites.withColumn("plot", x * 2**32 + y)
    grid_index, range_index = run_in_parallel(
        spark,
        lambda: build_grid_index(layers.substations),
        lambda: build_range_index(layers.substations),
    )
    # Union the sketch with itself: its own estimate depends on input order, but a union's only on the distinct values.
    sketch = F.hll_sketch_agg("plot", _SKETCH_BITS)
    agg_exprs = F.count("*").alias("sites"), F.hll_sketch_estimate(
        F.hll_union(sketch, sketch)
    ).alias("plots")
    per_substation = (
        range_index.pairs(sites, "site_id").groupBy("substation_id").agg(*agg_exprs)
    )
    overall = Probe(sites, "site_id").matched(grid_index).rows.agg(*agg_exprs)
    report = layers.substations.join(
        per_substation, "substation_id", "left"
    ).unionByName(overall, allowMissingColumns=True)
    return report.select("substation_id", *fill_null_counts("sites", "plots"))


def municipality_shortlist(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` passing sites in each municipality, ranked by distance to the grid."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(layers.substations, layers.zones, layers.municipalities)
    candidates = screener.links(layers.sites).join(screener.municipalities).rows
    ranked = top_rows(
        candidates, ["gid"], ["distance_m", "site_id"], places, rank="place"
    )
    return ranked.select(
        "gid", "place", "site_id", "site", "substation_id", "distance_m"
    )


def cross_border_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links from passing sites to their nearest substations by origin and destination municipality."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(layers.substations, layers.zones, layers.municipalities)
    destinations = with_primary_municipality(
        layers.substations, "substation_id", screener.municipalities
    ).withColumnRenamed("gid", "to_gid")
    links = (
        screener.links(layers.sites)
        .best(screener.municipalities, ["gid"])
        .rows.withColumnRenamed("gid", "from_gid")
    )
    link_totals = links.groupBy("from_gid", "substation_id").agg(
        F.count("*").alias("sites"), F.sum("distance_m").alias("metres")
    )
    agg_exprs = (
        F.sum("sites").alias("sites"),
        F.count("*").alias("substations"),
        (F.sum("metres") / 1e3).alias("total_km"),
    )
    return (
        link_totals.join(destinations, "substation_id")
        .groupBy("from_gid", "to_gid")
        .agg(*agg_exprs)
    )
