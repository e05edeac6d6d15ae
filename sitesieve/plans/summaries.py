"""Jobs that aggregate or sample screening verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped
from sitesieve.functions.values import normalize_technology, fill_null_counts
from sitesieve.operators import coverage
from sitesieve.operators.ordering import top_rows
from sitesieve.operators.probing import Probe
from sitesieve.plans.screen import (
    GRID_RADIUS_M,
    VERDICT_COUNT_COLUMNS,
    SiteScreener,
    verdict_count_aggregates,
)
from sitesieve.runtime import checkpoint, run_in_parallel
from sitesieve.sources.layers import Layers

RADII_KM = [5, 10, 20, 30, 50]

# Each resolution divides the highest evenly, so coarser counts can be rolled up from the finest cells.
HEATMAP_CELLS_PER_DEGREE = [1, 8, 64]


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts by technology for each grid connection radius in ``RADII_KM``."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(
        layers.substations, layers.zones, radius_m=max(RADII_KM) * 1000.0
    )
    sites_df = (
        Probe(layers.sites, "site_id")
        .flag("in_zone", screener.zones)
        .best(screener.grid, screener.grid.order)
        .rows
    )
    min_radius_km = F.ceil(F.col("distance_m") / 1000).alias("km")
    counts_df = sites_df.groupBy(
        normalize_technology("tech").alias("tech"), "in_zone", min_radius_km
    ).count()
    in_zone = F.col("in_zone")
    in_range = F.coalesce(F.col("km") <= F.col("radius_km"), F.lit(False))
    verdict_conditions = (~in_zone & in_range, ~in_zone & ~in_range, in_zone)
    agg_exprs = [
        F.sum(F.col("count") * condition.cast("int")).alias(name)
        for condition, name in zip(verdict_conditions, VERDICT_COUNT_COLUMNS)
    ]
    return (
        counts_df.withColumn("radius_km", F.explode(F.lit(RADII_KM)))
        .groupBy("radius_km", "tech")
        .agg(*agg_exprs)
    )


def verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up verdict counts by municipality, district and province, with unassigned and grand total rows."""
    layers = Layers(spark, data_dir)
    verdicts_df = SiteScreener(
        layers.substations, layers.zones, layers.municipalities
    ).placed_verdicts(layers.sites)
    counts_df = checkpoint(
        verdicts_df.groupBy("gid").agg(
            F.count("*").alias("sites"), *verdict_count_aggregates()
        )
    )
    measure_cols = ["sites", *VERDICT_COUNT_COLUMNS]
    group_cols = ["province", "district", "gid"]
    agg_exprs = [F.sum(name).alias(name) for name in measure_cols]
    tier = F.when(F.grouping("district") == 1, "province").when(
        F.grouping("gid") == 1, "district"
    )
    rollup_df = (
        layers.table("municipalities")
        .join(counts_df, "gid", "left")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(tier.otherwise("municipality").alias("tier"), *agg_exprs)
    )
    for name, tier_df in {
        "unassigned": counts_df.where(F.col("gid").isNull()),
        "total": counts_df,
    }.items():
        rollup_df = rollup_df.unionByName(
            tier_df.agg(F.lit(name).alias("tier"), *agg_exprs), allowMissingColumns=True
        )
    return rollup_df.select("tier", *group_cols, *fill_null_counts(*measure_cols))


def verdict_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts per map cell at three zoom levels."""
    layers = Layers(spark, data_dir)
    max_resolution = max(HEATMAP_CELLS_PER_DEGREE)
    verdicts_df = SiteScreener(layers.substations, layers.zones).verdicts(
        mapped(layers.sites)
    )
    grouped_by_cell = verdicts_df.groupBy(
        *(F.floor(F.col(f"geom.{axis}") * max_resolution).alias(axis) for axis in "xy")
    )
    exploded_df = grouped_by_cell.agg(*verdict_count_aggregates()).withColumn(
        "cells_per_degree", F.explode(F.lit(HEATMAP_CELLS_PER_DEGREE))
    )
    scale_factor = F.col("cells_per_degree") / max_resolution
    cell_cols = [
        F.floor(F.col(axis) * scale_factor).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return exploded_df.groupBy("cells_per_degree", *cell_cols).agg(
        *(F.sum(name).alias(name) for name in VERDICT_COUNT_COLUMNS)
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample of sites for manual review, stratified by province and verdict."""
    layers = Layers(spark, data_dir)
    screener = SiteScreener(
        layers.substations, layers.zones, layers.municipalities, carried=("province",)
    )
    verdicts_df = screener.placed_verdicts(layers.sites)
    sites_df = checkpoint(
        verdicts_df.select("site_id", F.struct("province", "verdict").alias("stratum"))
    )
    sample_df = top_rows(
        sites_df,
        ["stratum"],
        [F.sha2(F.col("site_id").cast("string"), 256)],
        per_stratum,
    )
    stratum_sizes_df = sites_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_sites")
    )
    return sample_df.join(stratum_sizes_df, "stratum").select(
        "site_id", "stratum.*", "stratum_sites"
    )


def screenable_area(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Estimate the share of each municipality's area where a site would pass, need review or be rejected, to within 1%."""
    layers = Layers(spark, data_dir)
    transects_df, zones_df = run_in_parallel(
        spark,
        lambda: coverage.build_transects(layers.municipalities, "gid"),
        lambda: layers.distinct_zones,
    )
    zone_masks_df, grid_masks_df = run_in_parallel(
        spark,
        lambda: coverage.compute_polygon_masks(
            transects_df, zones_df, "zone_id"
        ).withColumnRenamed("mask", "protected"),
        lambda: coverage.compute_circle_masks(
            transects_df, layers.substations, radius_m
        ).withColumnRenamed("mask", "served"),
    )
    coverage_df = (
        transects_df.join(zone_masks_df, "transect", "left")
        .join(grid_masks_df, "transect", "left")
        .fillna(0)
    )
    protected_mask = F.col("protected")
    served_mask = F.col("served")
    return coverage_df.groupBy("gid").agg(
        coverage.share(served_mask.bitwiseAND(F.bitwise_not(protected_mask))).alias(
            "pass_share"
        ),
        coverage.share(F.bitwise_not(served_mask.bitwiseOR(protected_mask))).alias(
            "review_share"
        ),
        coverage.share(protected_mask).alias("reject_share"),
    )
