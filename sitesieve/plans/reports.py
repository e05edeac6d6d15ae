"""Screening reports as transformations of layers. ``screening`` runs them on input tables, ``runs`` on stored ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import with_geodesic_distance
from sitesieve.functions.geometry import attributes
from sitesieve.functions.metrics import PLANAR
from sitesieve.functions.planar import planar_distance
from sitesieve.functions.utm import UTM_34S, with_utm
from sitesieve.functions.values import (
    case_insensitive_sort_keys,
    to_kilometres,
    round_half_away,
)
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.ordering import (
    range_partition,
    sort_globally,
    sort_within_partitions,
    with_unique_id,
)
from sitesieve.operators.proximity import RadiusIndex
from sitesieve.plans.screen import GRID_RADIUS_M, SiteScreener, build_municipality_index
from sitesieve.runtime import run_in_parallel


def grid_pairs(
    sites: DataFrame, substations: DataFrame, radius_m: float = GRID_RADIUS_M
) -> DataFrame:
    """Return all site and substation pairs within the radius, sorted by site name and then distance.

    If the substation IDs and names are small enough to broadcast, they are joined only after the pairs are shuffled.
    """
    keyed_substations = with_unique_id(
        substations.select("substation_id", "substation", "geom"), "_station"
    )
    name_lookup = LookupTable(keyed_substations.drop("geom"), ["_station"])
    index = RadiusIndex(
        (
            keyed_substations.select("_station", "geom")
            if name_lookup.is_small
            else keyed_substations.drop("_station")
        ),
        radius_m,
    )
    pairs = index.pairs(sites, "site_id").withColumn(
        "distance_km", to_kilometres(F.col("distance_m"))
    )
    sort_keys = [*case_insensitive_sort_keys("site"), "distance_km", "site_id"]
    partitioned_pairs = range_partition(pairs, *sort_keys)
    named_pairs = (
        name_lookup.join(partitioned_pairs, [])
        if name_lookup.is_small
        else partitioned_pairs
    )
    report = named_pairs.select(
        "site_id", "substation_id", "site", "substation", "distance_km"
    )
    return sort_within_partitions(report, *sort_keys, "substation_id")


def build_planar_links(sites: DataFrame, substations: DataFrame) -> DataFrame:
    """Join each site with a geometry to its nearest substation in planar degrees; add the geodesic ``distance_m``."""
    links = nearest_join(sites, "site_id", substations, "substation_id", metric=PLANAR)
    return with_geodesic_distance(
        links.drop("rank", PLANAR.column), "geom", "target_geom"
    )


def nearest_substation(sites: DataFrame, substations: DataFrame) -> DataFrame:
    """Return every site with its nearest substation, chosen in degrees and reported in kilometres, nearest first.

    If no distance can be computed, all substations tie, so the site gets the lowest ID and a null distance.
    """
    columns = [
        "site_id",
        "site",
        "tech",
        "substation_id",
        F.col("substation").alias("nearest_substation"),
    ]
    substation_stats = substations.agg(
        F.min("substation_id"), F.min_by("substation", "substation_id"), F.count("geom")
    )
    links, (fallback_id, fallback_name, geom_count) = run_in_parallel(
        sites.sparkSession,
        lambda: build_planar_links(sites, substations),
        substation_stats.first,
    )
    report = links.select(
        *columns, to_kilometres(F.col("distance_m")).alias("distance_km")
    )
    if fallback_id is not None:
        unmatched_sites = sites.where(F.col("geom").isNull()) if geom_count else sites
        fallback_rows = unmatched_sites.withColumns(
            {
                "substation_id": F.lit(fallback_id),
                "substation": F.lit(fallback_name).cast("string"),
            }
        )
        report = report.unionByName(
            fallback_rows.select(*columns), allowMissingColumns=True
        )
    return sort_globally(report, "distance_km", "site_id")


def zone_conflicts(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per site and protected zone containing it, sorted by site name."""
    conflicts = PolygonIndex(
        zones.select("zone_id", "exclusion_zone", "geom")
    ).containing(sites, "site_id")
    report = conflicts.select("site_id", "zone_id", "site", "exclusion_zone")
    return sort_globally(
        report, *case_insensitive_sort_keys("site"), "site_id", "zone_id"
    )


def compute_distance_metrics(
    links: DataFrame, passthrough_columns: list[str], is_projectable: Column
) -> DataFrame:
    """Select ``passthrough_columns`` and each link's length in degrees, geodesic metres and UTM 34S metres.

    ``links`` must already have the geodesic ``distance_m``.
    """
    srid = F.when(is_projectable, UTM_34S)
    projected = with_utm(
        with_utm(links, "start", F.col("geom"), srid), "end", F.col("target_geom"), srid
    )
    return projected.select(
        *passthrough_columns,
        round_half_away(planar_distance(F.col("geom"), F.col("target_geom")), 4).alias(
            "raw_4326_degrees"
        ),
        round_half_away(F.col("distance_m"), 1).alias("geography_metres"),
        round_half_away(planar_distance(F.col("start"), F.col("end")), 1).alias(
            "utm34s_metres"
        ),
    )


def lookup_by_name(layer: DataFrame, column: str, name: str) -> Column:
    """Build a scalar subquery with the number of ``matches`` for a name, and the ``geom`` if the match is unique."""
    match_count = F.count("*")
    result = F.struct(
        match_count.alias("matches"),
        F.when(match_count == 1, F.first("geom")).alias("geom"),
    )
    return layer.where(F.col(column) == name).agg(result).scalar()


def lookup_named_pair(
    sites: DataFrame, substations: DataFrame, site: str, substation: str
) -> DataFrame:
    """Return one row with the match count for each name, plus ``geom`` and ``target_geom`` for unique matches."""
    lookups = sites.sparkSession.range(1, numPartitions=1).select(
        lookup_by_name(sites, "site", site).alias("site"),
        lookup_by_name(substations, "substation", substation).alias("substation"),
    )
    return lookups.select(
        F.col("site.matches").alias("site_matches"),
        F.col("substation.matches").alias("substation_matches"),
        F.col("site.geom").alias("geom"),
        F.col("substation.geom").alias("target_geom"),
    )


def named_pair_distance(
    sites: DataFrame, substations: DataFrame, site: str, substation: str
) -> DataFrame:
    """Compute three distance metrics between a named site and substation; null unless both names are unique."""
    pair = with_geodesic_distance(
        lookup_named_pair(sites, substations, site, substation), "geom", "target_geom"
    )
    return compute_distance_metrics(
        pair, ["site_matches", "substation_matches"], F.lit(True)
    )


def site_verdicts(
    sites: DataFrame,
    substations: DataFrame,
    zones: DataFrame,
    radius_m: float = GRID_RADIUS_M,
) -> DataFrame:
    """Return every site with its grid and zone flags and its verdict, sorted by verdict and then site name."""
    verdicts = SiteScreener(substations, zones, radius_m=radius_m).verdicts(sites)
    report = verdicts.select(
        "site_id",
        "site",
        "tech",
        F.col("near_grid").alias(
            f"grid_within_{radius_m / 1000:g}km".replace(".", "_")
        ),
        F.col("in_zone").alias("in_exclusion_zone"),
        "verdict",
    )
    return sort_globally(
        report, "verdict", *case_insensitive_sort_keys("site"), "site_id"
    )


def boundary_count(municipalities: DataFrame) -> DataFrame:
    """Return one row with the number of features in the boundary layer."""
    return municipalities.agg(F.count("*").alias("municipalities_loaded"))


def join_sites_to_municipalities(
    sites: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return one row per site and municipality containing it."""
    joined = build_municipality_index(municipalities, "municipality").containing(
        sites, "site_id"
    )
    return joined.select("site_id", "site", "tech", "gid", "municipality")


def site_municipality(sites: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Left join each site to every municipality containing it, sorted by site name."""
    joined = build_municipality_index(municipalities, "municipality").containing(
        sites, "site_id", "left"
    )
    report = joined.select("site_id", "site", "tech", "gid", "municipality")
    return sort_globally(report, *case_insensitive_sort_keys("site"), "site_id", "gid")


def count_sites_per_name(
    municipalities: DataFrame, matched_sites: DataFrame
) -> DataFrame:
    """Count, per municipality name, the ``features`` with that name and the sites inside them (``site_count``)."""
    feature_rows = municipalities.select(
        "municipality", F.lit(True).alias("is_feature")
    )
    site_rows = matched_sites.select("municipality", F.lit(False).alias("is_feature"))
    return (
        feature_rows.unionByName(site_rows)
        .groupBy("municipality")
        .agg(
            F.count_if("is_feature").alias("features"),
            F.count_if(~F.col("is_feature")).alias("site_count"),
        )
    )


def site_count_sort_order() -> list[Column | str]:
    """Return the sort keys for the output of ``count_sites_per_name``: site count descending, then name."""
    return [-F.col("site_count"), *case_insensitive_sort_keys("municipality")]


def build_screening_report(
    sites: DataFrame,
    substations: DataFrame,
    zones: DataFrame,
    municipalities: DataFrame,
    radius_m: float = GRID_RADIUS_M,
    shown: tuple[str, ...] = ("gid", "municipality"),
) -> DataFrame:
    """Return every site with its verdict, left joined to each municipality containing it. The result is unsorted."""
    screener = SiteScreener(
        substations,
        zones,
        municipalities,
        radius_m,
        tuple(name for name in shown if name != "gid"),
    )
    joined = screener.judged(sites).join(screener.municipalities, "left")
    return joined.rows.select(*attributes(sites), *shown, "verdict")


def in_report_order(screened: DataFrame) -> DataFrame:
    """Sort the output of ``build_screening_report`` by verdict and then site name.

    Including ``site_id`` in the sort key avoids partition skew when a name is very common.
    """
    return sort_globally(
        screened, "verdict", *case_insensitive_sort_keys("site"), "site_id"
    )
