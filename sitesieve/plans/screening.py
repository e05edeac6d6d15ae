"""Core screening jobs that run directly on the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.operators.ordering import with_row_number
from sitesieve.plans import reports
from sitesieve.plans.screen import GRID_RADIUS_M
from sitesieve.sources.csv_export import read_csv, write_csv
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store

DEFAULT_SITE = "Ostrumel Solar"
DEFAULT_SUBSTATION = "Ostrumel SS"

# UTM zone 34S distances are only reported within 20 degrees of the zone's central meridian.
UTM_34S_LONGITUDES = (1, 41)

EXPORT_SCHEMA = "row_no long, site_id long, site string, tech string, gid long, municipality string, verdict string"


def screening_report(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return each site with its municipality and verdict (pass, reject or review)."""
    layers = Layers(spark, data_dir)
    screened_df = reports.build_screening_report(
        layers.sites, layers.substations, layers.zones, layers.municipalities, radius_m
    )
    return reports.in_report_order(screened_df)


def site_verdicts(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return each site with its verdict and the two flags that determine it."""
    layers = Layers(spark, data_dir)
    return reports.site_verdicts(
        layers.sites, layers.substations, layers.zones, radius_m
    )


def grid_pairs(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return all site-substation pairs within the grid connection radius."""
    layers = Layers(spark, data_dir)
    return reports.grid_pairs(layers.sites, layers.substations, radius_m)


def nearest_substation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's nearest substation by planar distance in degrees, with the geodesic distance in km."""
    layers = Layers(spark, data_dir)
    return reports.nearest_substation(layers.sites, layers.substations)


def zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites on protected land, with each matching exclusion zone."""
    layers = Layers(spark, data_dir)
    return reports.zone_conflicts(layers.sites, layers.zones)


def distance_three_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the planar (degrees), geodesic and UTM distances from each site to its nearest substation."""
    layers = Layers(spark, data_dir)
    links_df = reports.build_planar_links(
        layers.sites.select("site_id", "geom"), layers.substations.drop("substation")
    )
    is_projectable = F.col("geom.x").between(*UTM_34S_LONGITUDES) & F.col(
        "target_geom.x"
    ).between(*UTM_34S_LONGITUDES)
    return reports.compute_distance_metrics(
        links_df, ["site_id", "substation_id"], is_projectable
    )


def named_pair_distance(
    spark: SparkSession,
    data_dir: str,
    site: str = DEFAULT_SITE,
    substation: str = DEFAULT_SUBSTATION,
) -> DataFrame:
    """Return the planar, geodesic and UTM distances between the named site and substation."""
    layers = Layers(spark, data_dir)
    return reports.named_pair_distance(
        layers.sites, layers.substations, site, substation
    )


def boundary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features in the boundary layer as a sanity check on the load."""
    return reports.boundary_count(Layers(spark, data_dir).table("municipalities"))


def site_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site with the municipality that contains it. Sites exactly on a boundary have no match."""
    layers = Layers(spark, data_dir)
    return reports.site_municipality(layers.sites, layers.municipalities)


def sites_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipality names by site count, including those with no sites."""
    layers = Layers(spark, data_dir)
    matched_df = reports.join_sites_to_municipalities(
        layers.sites, layers.municipalities
    )
    counts_df = reports.count_sites_per_name(
        layers.table("municipalities"), matched_df
    ).drop("features")
    return with_row_number(counts_df, "row_no", reports.site_count_sort_order())


def polygon_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites in each municipality. A municipality with no sites gets one row with null site columns."""
    layers = Layers(spark, data_dir)
    matched_df = reports.join_sites_to_municipalities(
        layers.sites, layers.municipalities
    )
    # Avoid an outer join on gid, which would be skewed: all sites in a municipality would go to one task.
    municipalities_df = layers.table("municipalities").select("gid", "municipality")
    unmatched_df = municipalities_df.join(
        matched_df.groupBy("gid").count(), "gid", "left_anti"
    )
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)


def result_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the screening report as sorted CSV files with row numbers, then read them back and return the result.

    Files are written to ``exports/screening_report``, replacing any previous export.
    """
    layers = Layers(spark, data_dir)
    screened_df = reports.build_screening_report(
        layers.sites, layers.substations, layers.zones, layers.municipalities
    )
    sort_cols = ["verdict", F.lower("site"), "site_id", "gid"]
    report_df = with_row_number(screened_df, "row_no", sort_cols).select(
        "row_no", *screened_df.columns
    )
    return read_csv(
        spark,
        Store(spark, out_dir).export("screening_report", partial(write_csv, report_df)),
        EXPORT_SCHEMA,
    )
