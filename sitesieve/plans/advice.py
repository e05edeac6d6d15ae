"""Advisory jobs that give applicants and assessors additional detail on screening verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.probing import Probe
from sitesieve.operators.setback import OutlineIndex
from sitesieve.plans.screen import (
    GRID_RADIUS_M,
    SiteScreener,
    build_grid_index,
    verdict,
    build_zone_index,
)
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import Layers
from sitesieve.sources.uploads import reproject_uploads


def verdict_reasons(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """List every failure reason for each site that fails screening, so the applicant can be told all of them at once.

    Returns one row per site and failure. The ``reason`` is 'zone', with the ``zone_id``; 'no_grid', with the nearest
    ``substation_id`` and the ``distance_m`` to it if any substation is located; or 'unlocated'.
    """
    layers = Layers(spark, data_dir)
    zone_index, grid_index = run_in_parallel(
        spark,
        lambda: build_zone_index(layers.zones),
        lambda: build_grid_index(layers.substations, radius_m),
    )
    flagged = (
        Probe(layers.sites.select("site_id", "geom"), "site_id")
        .flag("in_zone", zone_index)
        .flag("near_grid", grid_index)
    )
    verdicts = flagged.rows.withColumn(
        "verdict", verdict(F.col("in_zone"), F.col("near_grid"), radius_m)
    )
    failed_sites = checkpoint(verdicts.where("in_zone OR NOT near_grid"))
    zone_failures = zone_index.containing(
        failed_sites.where("in_zone"), "site_id"
    ).withColumn("reason", F.lit("zone"))
    grid_failures = failed_sites.where("NOT near_grid").withColumn(
        "reason", F.expr("if(geom IS NULL, 'unlocated', 'no_grid')")
    )
    substations = layers.substations.drop("substation")
    nearest = nearest_join(
        grid_failures.select("site_id", "geom"), "site_id", substations, "substation_id"
    ).drop("geom")
    failures = zone_failures.unionByName(
        grid_failures.join(nearest, "site_id", "left"), allowMissingColumns=True
    )
    return failures.select(
        "site_id", "verdict", "reason", "zone_id", "substation_id", "distance_m"
    )


def borderline_sites(
    spark: SparkSession, data_dir: str, margin_m: float = 100.0
) -> DataFrame:
    """Return sites whose position should be verified, because an error of ``margin_m`` could flip a screening check.

    These are within the margin of the grid radius (``near_grid_limit``) or a zone boundary (``near_zone_outline``), on
    either side. Zone boundaries are ignored for a site that lies inside any zone by more than the margin.
    """
    layers = Layers(spark, data_dir)
    zones = layers.distinct_zones.drop("copies")
    grid_index, zone_index, outline_index = run_in_parallel(
        spark,
        lambda: build_grid_index(layers.substations, GRID_RADIUS_M + margin_m),
        lambda: build_zone_index(zones),
        lambda: OutlineIndex(zones, "zone_id", margin_m),
    )
    distance = F.coalesce("distance_m", F.lit(float("inf")))
    candidate_probe = (
        Probe(layers.sites, "site_id")
        .best(grid_index, grid_index.order)
        .with_column("near_grid_limit", F.abs(distance - GRID_RADIUS_M) <= margin_m)
        .flag("near_zone_outline", outline_index)
        .where("near_grid_limit OR near_zone_outline")
        .flag("in_zone", zone_index)
        .with_column("verdict", verdict(F.col("in_zone"), distance <= GRID_RADIUS_M))
    )
    output_cols = ["site_id", "verdict", "near_zone_outline", "near_grid_limit"]
    candidates = checkpoint(
        candidate_probe.rows.select(*output_cols, "in_zone", "geom")
    )
    in_zone_probe = Probe(
        candidates.where("in_zone AND near_zone_outline").select("site_id", "geom"),
        "site_id",
    )
    interior_sites = in_zone_probe.join(zone_index).rows.join(
        outline_index.within(in_zone_probe), ["site_id", "zone_id"], "left_anti"
    )
    return (
        candidates.join(
            interior_sites.select("site_id", F.lit(True).alias("is_deep")).distinct(),
            "site_id",
            "left",
        )
        .withColumn(
            "near_zone_outline", F.expr("near_zone_outline AND is_deep IS NULL")
        )
        .where("near_grid_limit OR near_zone_outline")
        .select(output_cols)
    )


def upload_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preliminary verdict for every upload before registration, regardless of its coordinate system.

    The ``status`` records how the position was obtained or why it is missing, in which case the verdict is null.
    """
    layers = Layers(spark, data_dir)
    screener, uploads = run_in_parallel(
        spark,
        lambda: SiteScreener(layers.substations, layers.zones, layers.municipalities),
        lambda: checkpoint(
            reproject_uploads(spread(layers.table("site_uploads"), "upload_id")).drop(
                "wkt"
            )
        ),
    )
    verdict_if_located = F.when(F.col("geom").isNotNull(), F.col("verdict"))
    return screener.placed_verdicts(uploads, "upload_id").select(
        "upload_id", "status", "gid", verdict_if_located.alias("verdict")
    )
