"""Jobs that apply the site and zone change feeds.

Given the ``out_dir`` of an earlier run, the merge jobs resume from its stored state. Their tables are partitioned,
and only the partitions affected by the feed are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.operators import merging
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.merging import (
    VERSION_COLUMNS,
    to_change_versions,
    to_initial_versions,
)
from sitesieve.operators.probing import Probe
from sitesieve.plans.screen import SiteScreener, build_protected_land_index, verdict
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import (
    SITE_COLUMN_ALIASES,
    ZONE_COLUMN_ALIASES,
    Layers,
    coordinates,
    point_layer,
    polygon_layer,
)
from sitesieve.sources.store import Store

# Stored verdicts are partitioned by four-degree map sheet, with an extra partition for sites without coordinates.
MAP_SHEET_SQL = "coalesce(100 * floor(geom.x / 4) + floor(geom.y / 4), 9999)"


def _map_sheets_in_bbox() -> Column:
    """Return an array of the ``MAP_SHEET_SQL`` values covering a geometry's bounding box."""
    x_range, y_range = (
        f"sequence(floor(geom.{axis}min / 4), floor(geom.{axis}max / 4))"
        for axis in "xy"
    )
    return F.expr(
        f"flatten(transform({x_range}, x -> transform({y_range}, y -> 100 * x + y)))"
    )


def to_site_versions(changes: DataFrame) -> DataFrame:
    """Convert site change records to versioned rows of the site layer."""
    return point_layer(
        to_change_versions(changes).withColumnsRenamed(SITE_COLUMN_ALIASES)
    )


def _get_zone_versions(layers: Layers) -> DataFrame:
    """Return the zone change feed as versioned rows, leaving the WKT unparsed."""
    return to_change_versions(layers.table("zone_changes")).withColumnsRenamed(
        ZONE_COLUMN_ALIASES
    )


def site_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert site changes into the stored site layer and return the non-deleted sites."""
    layers = Layers(spark, data_dir)
    table = Store(spark, out_dir).layer("current_sites").bucketed("site_id")
    if not table.exists():
        table.replace(to_initial_versions(layers.sites))
    incoming = to_site_versions(layers.table("site_changes"))
    updates = checkpoint(
        merging.get_newer_versions(
            table.read(table.parts_of(incoming)), incoming, "site_id"
        )
    )
    merging.upsert_stored_table(table, updates, "site_id")
    return merging.drop_tombstones(table.read()).select(
        F.col("site_id").alias("id"),
        F.col("site").alias("name"),
        "tech",
        *coordinates(),
        F.col("change_id").alias("last_change_id"),
    )


def site_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every version of every site with its validity period (SCD Type 2)."""
    layers = Layers(spark, data_dir)
    changes = to_site_versions(layers.table("site_changes"))
    first_changes = changes.groupBy("site_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = layers.sites.join(first_changes, "site_id", "left")
    versions = merging.with_validity_period(changes, "site_id").unionByName(
        initial_versions, allowMissingColumns=True
    )
    history = versions.select(
        "site_id",
        "change_id",
        F.col("site").alias("name"),
        "tech",
        *coordinates(),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return Store(spark, out_dir).report("site_history").replace(history).read()


def incremental_rescreen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescreen only the changed sites, upsert their verdicts and return the verdicts that changed."""
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    screener = SiteScreener(layers.substations, layers.zones)
    table = store.state("site_verdicts").bucketed("site_id")

    def screen_versions(versions: DataFrame) -> DataFrame:
        verdict_col = F.when(~F.col("is_deleted"), F.col("verdict")).alias("verdict")
        return screener.verdicts(versions).select(
            "site_id", *VERSION_COLUMNS, "is_deleted", verdict_col
        )

    if not table.exists():
        table.replace(screen_versions(to_initial_versions(layers.sites)))
    incoming = to_site_versions(layers.table("site_changes"))
    old_verdicts = table.read(table.parts_of(incoming))
    updates = checkpoint(merging.get_newer_versions(old_verdicts, incoming, "site_id"))
    new_verdicts = checkpoint(screen_versions(spread(updates, "site_id")))
    merging.upsert_stored_table(table, new_verdicts, "site_id")
    compared = new_verdicts.join(
        old_verdicts.select("site_id", F.col("verdict").alias("old_verdict")),
        "site_id",
        "left",
    )
    changed_verdicts = compared.where(
        ~F.col("old_verdict").eqNullSafe(F.col("verdict"))
    )
    return changed_verdicts.select(
        "site_id", "old_verdict", F.col("verdict").alias("new_verdict")
    )


def zone_change_rescreen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply zone inserts, updates and deletes, and return the sites whose verdict changed.

    Only sites inside the old or new geometry of a changed zone are rescreened. Verdicts are written before zones,
    so if a run fails between the two writes, a retry still sees the same changes as pending.
    """
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    zone_table = store.layer("current_zones").bucketed("zone_id")
    verdict_table = store.state("zone_verdicts").partitioned(MAP_SHEET_SQL)
    if not zone_table.exists():
        zone_table.replace(to_initial_versions(layers.zones))
    if not verdict_table.exists():
        sites = layers.sites.select("site_id", "geom")
        verdict_table.replace(
            SiteScreener(layers.substations, zone_table.read()).verdicts(sites)
        )

    incoming = _get_zone_versions(layers)
    old_zones = zone_table.read(zone_table.parts_of(incoming))
    updates = merging.get_newer_versions(old_zones, incoming, "zone_id")
    updates = checkpoint(
        polygon_layer(
            updates.withColumn("wkt", F.when(~F.col("is_deleted"), F.col("wkt")))
        )
    )
    changed_zones = checkpoint(
        old_zones.join(updates.select("zone_id"), "zone_id", "left_semi").unionByName(
            updates
        )
    )
    affected_sheets = {
        sheet
        for (sheet,) in changed_zones.select(F.explode(_map_sheets_in_bbox()))
        .distinct()
        .collect()
    }
    is_nearby = F.arrays_overlap(
        _map_sheets_in_bbox(),
        F.from_json(F.lit(str(list(affected_sheets))), "array<long>"),
    )
    nearby_zones = merging.upsert(zone_table.read(), updates, "zone_id").where(
        is_nearby
    )
    changed_index, protected_index = run_in_parallel(
        spark,
        lambda: build_protected_land_index(changed_zones),
        lambda: build_protected_land_index(nearby_zones),
    )
    probe = Probe(
        verdict_table.read(affected_sheets)
        .drop("in_zone")
        .withColumnRenamed("verdict", "old_verdict"),
        "site_id",
    )
    flagged_sites = probe.matched(changed_index).flag("in_zone", protected_index).rows
    rescreened = flagged_sites.withColumn(
        "verdict", verdict(F.col("in_zone"), F.col("near_grid"))
    )
    changed_verdicts = checkpoint(
        rescreened.where(F.col("verdict") != F.col("old_verdict"))
    )
    merging.upsert_stored_table(
        verdict_table, changed_verdicts.drop("old_verdict"), "site_id"
    )
    merging.upsert_stored_table(zone_table, updates, "zone_id")
    return changed_verdicts.select(
        "site_id", "old_verdict", F.col("verdict").alias("new_verdict")
    )


def zone_conflicts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site change to the zones that contained its location as of the change timestamp."""
    layers = Layers(spark, data_dir)
    initial_versions = to_initial_versions(
        layers.table("exclusion_zones").withColumnsRenamed(ZONE_COLUMN_ALIASES)
    )
    zone_history = merging.with_validity_period(
        initial_versions.unionByName(_get_zone_versions(layers)), "zone_id"
    )
    zone_history = zone_history.select(
        "zone_id",
        F.col("change_id").alias("zone_change_id"),
        "valid_from",
        "valid_to",
        "wkt",
    )
    index = PolygonIndex(
        polygon_layer(spread(checkpoint(zone_history), "zone_id", "zone_change_id"))
    )
    site_changes = merging.drop_tombstones(
        to_site_versions(spread(layers.table("site_changes"), "change_id"))
    )
    as_of_condition = "(valid_from IS NULL OR valid_from <= changed_at) AND (valid_to IS NULL OR changed_at < valid_to)"
    conflicts = index.containing(site_changes, "change_id").where(as_of_condition)
    return conflicts.select(
        "change_id", "zone_id", "site_id", "zone_change_id"
    ).distinct()
