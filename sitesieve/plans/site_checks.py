"""Data quality and proximity jobs for the site layer: duplicates, coordinate errors, spacing and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geometry import is_valid_lonlat, make_lonlat_point
from sitesieve.operators import neighbours
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.probing import Probe
from sitesieve.operators.spacing import find_nearest_neighbours
from sitesieve.plans.screen import build_municipality_index, with_primary_municipality
from sitesieve.runtime import checkpoint, spread
from sitesieve.sources.layers import SITE_COLUMN_ALIASES, Layers
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table


def duplicate_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate sites by position and normalized name, keeping the lowest id.

    Writes the deduplicated site table and returns the removed duplicates.
    """
    sites_df = read_table(spark, data_dir, "candidate_sites")
    dedup_keys = ["lon", "lat", "plain_name"]
    valid_df = sites_df.where(is_valid_lonlat(F.col("lon"), F.col("lat")))
    normalized_df = valid_df.withColumn(
        "plain_name", F.lower(F.trim(F.coalesce("name", F.lit(""))))
    )
    groups_df = normalized_df.groupBy(*dedup_keys).agg(
        F.min("id").alias("kept_id"), F.count("*").alias("group_size")
    )
    members_df = LookupTable(groups_df.where(F.col("group_size") > 1), dedup_keys).join(
        normalized_df, ["id"]
    )
    duplicates = LookupTable(
        members_df.where(F.col("id") != F.col("kept_id")).select(
            "id", "kept_id", "group_size"
        ),
        ["id"],
    )
    Store(spark, out_dir).layer("distinct_sites").replace(
        duplicates.join(sites_df, spread_by=(), how="left_anti")
    )
    return duplicates.rows.withColumnRenamed("id", "site_id")


def coordinate_error_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each unmatched site has no municipality.

    Suggests a municipality if swapping the coordinates or negating the latitude produces a match.
    """
    layers = Layers(spark, data_dir)
    index = build_municipality_index(layers.municipalities)
    lon = F.col("lon")
    lat = F.col("lat")
    sites_df = (
        spread(layers.table("candidate_sites"), "id")
        .withColumnsRenamed(SITE_COLUMN_ALIASES)
        .select("site_id", lon, lat)
    )
    unmatched = Probe(
        sites_df.withColumn("geom", make_lonlat_point(lon, lat)), "site_id"
    ).unmatched(index)
    checked_df = checkpoint(
        unmatched.flag("on_border", index.with_outlines()).rows.drop("geom")
    )
    for name, corrected_point in {
        "swapped": make_lonlat_point(lat, lon),
        "wrong_sign": make_lonlat_point(lon, -lat),
    }.items():
        checked_df = with_primary_municipality(
            checked_df.withColumn("geom", corrected_point), "site_id", index
        ).withColumnRenamed("gid", name)
    cause = (
        F.when(lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat), "missing")
        .when((lon == 0) & (lat == 0), "zero")
        .when(F.col("on_border"), "on_border")
        .when(F.col("swapped").isNotNull(), "swapped")
        .when(F.col("wrong_sign").isNotNull(), "wrong_sign")
        .when(~is_valid_lonlat(lon, lat), "out_of_range")
        .otherwise("outside")
    )
    suggested_gid = F.when(
        cause.isin("swapped", "wrong_sign"), F.coalesce("swapped", "wrong_sign")
    )
    return checked_df.select(
        "site_id", cause.alias("cause"), suggested_gid.alias("suggested_gid")
    )


def site_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-neighbour distance for each site with valid coordinates."""
    nearest_df = find_nearest_neighbours(Layers(spark, data_dir).sites, "site_id")
    return nearest_df.withColumnRenamed("distance_m", "spacing_m")


def site_crowding(
    spark: SparkSession, data_dir: str, radius_m: float = 1000.0
) -> DataFrame:
    """Count the neighbours within ``radius_m`` (5% tolerance) of each site with valid coordinates."""
    return neighbours.count_neighbours(
        Layers(spark, data_dir).sites, "site_id", radius_m, 0.05 * radius_m
    )


def site_clusters(
    spark: SparkSession, data_dir: str, link_m: float = 250.0
) -> DataFrame:
    """Group sites into development clusters using single linkage with a distance threshold of ``link_m``."""
    return neighbours.cluster_by_distance(
        Layers(spark, data_dir).sites, "site_id", link_m
    )
