"""Individual screening steps as standalone jobs, so that each can be inspected in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import earth_centred, with_geodesic_distance
from sitesieve.functions.geometry import LONLAT_SRID, mapped, with_srid
from sitesieve.functions.metrics import PLANAR
from sitesieve.functions.planar import planar_distance as euclidean
from sitesieve.functions.values import (
    case_insensitive_sort_keys,
    round_half_away,
    fill_null_counts,
)
from sitesieve.functions.wkt import parse_point
from sitesieve.operators import nearest
from sitesieve.operators.ordering import with_row_number
from sitesieve.operators.probing import Probe
from sitesieve.plans import reports
from sitesieve.plans.editions import edition_features
from sitesieve.plans.loading import load_tables
from sitesieve.plans.network import get_lines_between_substations
from sitesieve.plans.screen import (
    GRID_RADIUS_M,
    SiteScreener,
    build_grid_index,
    build_municipality_index,
    build_protected_land_index,
    build_range_index,
    build_zone_index,
)
from sitesieve.plans.screening import DEFAULT_SITE, DEFAULT_SUBSTATION
from sitesieve.sources.layers import Layers, coordinates
from sitesieve.sources.shapefile import Delivery
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table


def _measure_line_spans(layers: Layers) -> DataFrame:
    return with_geodesic_distance(
        get_lines_between_substations(layers), "from_geom", "to_geom"
    )


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the substation layer as used for screening, with invalid coordinates set to null."""
    return Layers(spark, data_dir).substations.select(
        "substation_id", "substation", *coordinates()
    )


def layer_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored substation layer and read it back."""
    table = load_tables(Store(spark, out_dir), data_dir, "substations")["substations"]
    return table.rows.select("id", "name", *coordinates())


def layer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential key that each upload would get in a new layer, in arrival order."""
    return with_row_number(
        read_table(spark, data_dir, "site_uploads").select("upload_id"),
        "id",
        ["upload_id"],
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites with the column names used in reports."""
    return Layers(spark, data_dir).sites.select("site_id", "site", "tech")


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each delivered boundary feature, using the boundary layer's column name."""
    features = edition_features(Delivery(read_table(spark, data_dir, "boundary_files")))
    return features.select("set_name", "record_no", "municipality")


def filter_equals(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the sites whose name exactly matches ``site``."""
    return (
        Layers(spark, data_dir)
        .sites.where(F.col("site") == site)
        .select("site_id", "tech", *coordinates())
    )


def case_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening decision table: each combination of flags with its verdict and site count."""
    layers = Layers(spark, data_dir)
    verdicts = SiteScreener(layers.substations, layers.zones).verdicts(layers.sites)
    return verdicts.groupBy("in_zone", "near_grid", "verdict").agg(
        F.count("*").alias("sites")
    )


def named_pair(
    spark: SparkSession,
    data_dir: str,
    site: str = DEFAULT_SITE,
    substation: str = DEFAULT_SUBSTATION,
) -> DataFrame:
    """Look up the coordinates of a site and a substation by name; null where a name is unknown or not unique."""
    layers = Layers(spark, data_dir)
    pair = reports.lookup_named_pair(layers.sites, layers.substations, site, substation)
    positions = pair.select("geom.x", "geom.y", "target_geom.x", "target_geom.y")
    return positions.toDF("site_lon", "site_lat", "substation_lon", "substation_lat")


def scalar_lookup(
    spark: SparkSession, data_dir: str, substation: str = DEFAULT_SUBSTATION
) -> DataFrame:
    """Return each site's distance to the named substation; null if the name is unknown or not unique."""
    layers = Layers(spark, data_dir)
    sites = layers.sites.withColumn(
        "named", reports.lookup_by_name(layers.substations, "substation", substation)
    )
    return with_geodesic_distance(sites, "geom", "named.geom").select(
        "site_id", "distance_m"
    )


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point geometry built from each site's coordinates, if any."""
    return Layers(spark, data_dir).sites.select(
        "site_id", "geom.x", "geom.y", "geom.srid"
    )


def set_srid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded point and set its declared SRID, defaulting to lon/lat, without reprojecting."""
    geom = with_srid(
        parse_point(F.col("wkt")),
        F.coalesce(F.nullif("srid", F.lit(0)), F.lit(LONLAT_SRID)),
    )
    return (
        read_table(spark, data_dir, "site_uploads")
        .withColumn("geom", geom)
        .select("upload_id", "geom.*")
    )


def as_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each located site to Earth-centred (ECEF) coordinates on the ellipsoid, in metres."""
    return mapped(Layers(spark, data_dir).sites).select(
        "site_id", *earth_centred("geom")
    )


def geodesic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geodesic distance between each power line's two substations, along with its recorded length."""
    return _measure_line_spans(Layers(spark, data_dir)).select(
        "line_id", "distance_m", "length_m"
    )


def planar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planar distance, in degrees, between each power line's two substations."""
    distance_degrees = euclidean(F.col("from_geom"), F.col("to_geom"))
    return get_lines_between_substations(Layers(spark, data_dir)).select(
        "line_id", distance_degrees.alias("distance_degrees")
    )


def within_distance(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return the power lines whose two substations are within ``radius_m`` of each other."""
    spans = _measure_line_spans(Layers(spark, data_dir))
    return spans.where(F.col("distance_m") <= radius_m).select(
        "line_id", "from_id", "to_id"
    )


def metres_to_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded length of each power line in kilometres."""
    lines = read_table(spark, data_dir, "grid_lines")
    return lines.select(
        F.col("id").alias("line_id"), (F.col("length_m") / 1000.0).alias("length_km")
    )


def round_numeric(spark: SparkSession, data_dir: str, places: int = 4) -> DataFrame:
    """Return each site's coordinates for publication, rounded half away from zero."""
    sites = Layers(spark, data_dir).sites.select("site_id", *coordinates())
    return sites.withColumns(
        {name: round_half_away(F.col(name), places) for name in ("lon", "lat")}
    )


def distance_join(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return all (site, substation) pairs within ``radius_m``, with their unrounded distance."""
    layers = Layers(spark, data_dir)
    pairs = build_range_index(layers.substations, radius_m).pairs(
        layers.sites, "site_id"
    )
    return pairs.select("site_id", "substation_id", "distance_m")


def distance_exists(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Flag whether each site has a substation within ``radius_m``."""
    layers = Layers(spark, data_dir)
    flagged = Probe(layers.sites, "site_id").flag(
        "near_grid", build_grid_index(layers.substations, radius_m)
    )
    return flagged.rows.select("site_id", "near_grid")


def distance_anti(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return the sites with no substation within ``radius_m``, including unlocated sites."""
    layers = Layers(spark, data_dir)
    unmatched = Probe(layers.sites, "site_id").unmatched(
        build_grid_index(layers.substations, radius_m)
    )
    return unmatched.rows.select("site_id", "site")


def top1_per_row(
    spark: SparkSession, data_dir: str, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return the nearest substation for each site that has one within ``radius_m``."""
    layers = Layers(spark, data_dir)
    grid_index = build_grid_index(layers.substations, radius_m)
    best_matches = Probe(layers.sites, "site_id").best(
        grid_index, grid_index.order, "inner"
    )
    return best_matches.rows.select("site_id", "substation_id", "distance_m")


def knn_distance(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Rank each located site's ``count`` nearest substations by planar distance in degrees, to reveal near ties."""
    layers = Layers(spark, data_dir)
    ranked = nearest.nearest_join(
        layers.sites, "site_id", layers.substations, "substation_id", count, PLANAR
    )
    return ranked.select("site_id", "rank", "substation_id", "distance_degrees")


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each located site to its nearest substation by planar distance in degrees."""
    return knn_distance(spark, data_dir, count=1).select("site_id", "substation_id")


def contains_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (site, zone) pairs where the site is strictly inside the zone."""
    layers = Layers(spark, data_dir)
    return (
        build_zone_index(layers.zones)
        .containing(layers.sites, "site_id")
        .select("site_id", "zone_id")
    )


def contains_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intersecting (site, municipality) pairs, with ``is_inside`` false for sites on the boundary."""
    layers = Layers(spark, data_dir)
    matches = build_municipality_index(layers.municipalities).covering(
        layers.sites, "site_id"
    )
    return matches.select("site_id", "gid", (~F.col("on_ring")).alias("is_inside"))


def contains_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each site is inside any zone."""
    layers = Layers(spark, data_dir)
    flagged = Probe(layers.sites, "site_id").flag(
        "in_zone", build_protected_land_index(layers.zones)
    )
    return flagged.rows.select("site_id", "in_zone")


def tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each substation to the municipalities that contain it."""
    layers = Layers(spark, data_dir)
    tagged = build_municipality_index(layers.municipalities).containing(
        layers.substations, "substation_id", "left"
    )
    return tagged.select("substation_id", "gid")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sites and located sites."""
    return Layers(spark, data_dir).sites.agg(
        F.count("*").alias("sites"), F.count("geom").alias("located_sites")
    )


def count_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites per municipality. Unlike the ranking by name, this keeps same-named municipalities separate."""
    layers = Layers(spark, data_dir)
    matches = build_municipality_index(layers.municipalities).containing(
        layers.sites, "site_id"
    )
    counts = matches.groupBy("gid").agg(F.count("site_id").alias("site_count"))
    return (
        layers.table("municipalities")
        .join(counts, "gid", "left")
        .select("gid", *fill_null_counts("site_count"))
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the sites in alphabetical order, with null names last."""
    sites = Layers(spark, data_dir).sites.select("site_id", "site")
    return with_row_number(
        sites, "row_no", [*case_insensitive_sort_keys("site"), "site_id"]
    )


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank site names by descending frequency, then alphabetically, to show how ambiguous each name is."""
    name_counts = (
        Layers(spark, data_dir).sites.groupBy("site").agg(F.count("*").alias("sites"))
    )
    return with_row_number(
        name_counts, "row_no", [-F.col("sites"), *case_insensitive_sort_keys("site")]
    )
