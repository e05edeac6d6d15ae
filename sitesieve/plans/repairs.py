"""Jobs that detect and repair invalid zone geometries and boundary topology errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions import wkt
from sitesieve.functions.geometry import mapped, point
from sitesieve.functions.planar import ENDPOINT_COLUMNS
from sitesieve.functions.utm import UTM_35S
from sitesieve.operators import overlay, topology
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.merging import upsert
from sitesieve.operators.nearest import nearest_join
from sitesieve.operators.ordering import get_first_rows, with_unique_id
from sitesieve.operators.validity import count_outline_faults, make_valid
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import (
    ZONE_COLUMN_ALIASES,
    Layers,
    cluster_spatially,
    polygon_layer,
)
from sitesieve.sources.register import LayerCatalog
from sitesieve.sources.salvage import HEURISTIC_REPAIRS, salvage_polygons
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table

# Sentinel owner ID for the land mask in the overlay. The lowest ID wins, so every municipality takes precedence.
_LAND_OWNER_ID = 2**63 - 1


def zone_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the geometry errors in each parseable zone, to catch them before they affect verdicts."""
    return count_outline_faults(Layers(spark, data_dir).parsed_zones, "zone_id")


def zone_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metres_srid: int = UTM_35S,
) -> DataFrame:
    """Repair zone geometries and upsert them into the stored zone layer, so that screening misses no protected land.

    Returns every zone with its status, the repairs applied and its geometry as WKT. The status is one of:

    - 'intact': no repair was needed.
    - 'repaired': the fix is unambiguous, such as an unclosed ring or coordinates in a UTM zone that ``zone_systems``
      declares. The geometry is upserted into the layer. A parseable zone keeps exactly its original area.
    - 'guessed': the WKT is truncated, is not a polygon, or has coordinates in metres whose UTM zone is only assumed
      to be ``metres_srid``. The geometry is quarantined as ``suggestion`` for manual review.
    - 'unrepairable': no polygon can be recovered. The record is also quarantined.

    The layer is first loaded from the input table unless it already exists in ``out_dir``.
    """
    catalog = LayerCatalog(Store(spark, out_dir))
    raw_zones = spread(
        read_table(spark, data_dir, "exclusion_zones"), "id"
    ).withColumnsRenamed(ZONE_COLUMN_ALIASES)
    crs_lookup = LookupTable(read_table(spark, data_dir, "zone_systems"), ["zone_id"])
    salvaged, _ = run_in_parallel(
        spark,
        lambda: checkpoint(
            salvage_polygons(crs_lookup.join(raw_zones, [], "left"), metres_srid)
        ),
        lambda: catalog.load_missing(data_dir, "exclusion_zones"),
    )
    faults = checkpoint(
        count_outline_faults(salvaged.select("zone_id", "geom"), "zone_id").where(
            ~F.col("is_clean")
        )
    )
    invalid_zones = salvaged.select("zone_id", "geom").join(
        faults, "zone_id", "left_semi"
    )
    rebuilt = make_valid(invalid_zones, "zone_id").withColumnRenamed("geom", "rebuilt")

    repair_by_fault = {
        "doubled_vertices": "dropped_doubled_vertices",
        "crossings": "uncrossed",
        "stray_holes": "freed_stray_holes",
    }
    applied_repairs = F.array_compact(
        F.array(
            *(
                F.when(F.col(fault) > 0, repair)
                for fault, repair in repair_by_fault.items()
            )
        )
    )
    geom = F.when(F.col("is_clean").isNull(), F.col("geom")).otherwise(F.col("rebuilt"))
    joined = salvaged.join(faults, "zone_id", "left").join(rebuilt, "zone_id", "left")
    is_unrepairable = F.col("geom").isNull()
    status = (
        F.when(is_unrepairable, "unrepairable")
        .when(F.arrays_overlap("repairs", F.lit(HEURISTIC_REPAIRS)), "guessed")
        .when(F.size("repairs") > 0, "repaired")
        .otherwise("intact")
    )
    with_repairs = joined.withColumns(
        {"repairs": F.concat("repairs", applied_repairs), "geom": geom}
    )
    zones = checkpoint(with_repairs.withColumn("status", status))

    geom_wkt = wkt.to_polygon_wkt(F.col("geom.parts"))
    quarantined_zones = zones.where("status IN ('guessed', 'unrepairable')").withColumn(
        "suggestion", geom_wkt
    )
    catalog.store.quarantine("zone_outlines").replace(
        quarantined_zones.select(*raw_zones.columns, "fault", "status", "suggestion")
    )
    layer = catalog.table("exclusion_zones")
    repaired_zones = zones.where("status = 'repaired'")
    updates = repaired_zones.selectExpr(
        "zone_id AS id", "NULL AS source_id", "exclusion_zone AS name", "geom"
    )
    layer.replace(cluster_spatially(upsert(layer.read(), updates, "id"), "id"))
    repair_summary = F.when(
        ~is_unrepairable, F.nullif(F.array_join("repairs", ", "), F.lit(""))
    )
    return zones.select(
        "zone_id",
        "status",
        "fault",
        repair_summary.alias("repairs"),
        geom_wkt.alias("wkt"),
    )


def _find_nearest_owners(island_edges: DataFrame, borders: DataFrame) -> DataFrame:
    """Find the ``nearest`` municipality for each island ``face``, by vertex-to-vertex distance."""
    vertex_columns = [
        F.struct(*ENDPOINT_COLUMNS).alias("edge"),
        point(F.col("x1"), F.col("y1")).alias("geom"),
    ]
    coast_vertices = borders.where(
        (F.col("owner") != _LAND_OWNER_ID) & F.isnull("neighbour")
    ).select("owner", *vertex_columns)
    links = nearest_join(
        island_edges.select("face", *vertex_columns),
        "edge",
        coast_vertices.withColumnRenamed("edge", "coast"),
        "coast",
    )
    return links.groupBy("face").agg(
        F.min_by("owner", F.struct("distance_m", "owner")).alias("nearest")
    )


def _find_unowned_faces(borders: DataFrame) -> DataFrame:
    """Return the enclosed faces that belong to no municipality, each with its ``area``.

    ``heir`` is the municipality that a face is assigned to, and ``left_as`` is its status if it stays unassigned.
    """
    face_edges = checkpoint(topology.with_face_id(borders.where(_is_unclaimed())))
    length = F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    area = topology.enclosed_area()
    shared_borders = face_edges.groupBy("face", "owner", "neighbour").agg(
        length.alias("length"), area.alias("area")
    )
    is_municipal = F.col("neighbour") != _LAND_OWNER_ID
    is_land = F.count("owner") > 0
    is_inland = F.count_if(is_municipal) == F.count("*")
    longest_border_neighbour = F.min_by(
        "neighbour", F.when(is_municipal, F.struct(-F.round("length", 9), "neighbour"))
    )
    face_summary = shared_borders.groupBy("face").agg(
        F.sum("area").alias("area"),
        F.when(
            is_land | (is_inland & (F.count("*") > 1)), longest_border_neighbour
        ).alias("heir"),
        F.when(is_land, "island")
        .when(is_inland, "lake")
        .otherwise("water")
        .alias("left_as"),
    )
    # A coastline has the opposite winding order and no positive area, so its many edges are never collected.
    is_island = F.expr("left_as = 'island' AND heir IS NULL")
    face_lookup = LookupTable(
        face_summary.where(F.col("area") > 0), ["face"], islands=F.count_if(is_island)
    )
    enclosed_edges = face_lookup.join(face_edges, ENDPOINT_COLUMNS)
    polygons = topology.polygonize_edges(
        enclosed_edges, "face", "area", "heir", "left_as"
    )
    if not face_lookup.measures["islands"]:
        return polygons
    with_nearest_owner = polygons.join(
        _find_nearest_owners(enclosed_edges.where(is_island), borders), "face", "left"
    )
    return with_nearest_owner.withColumn("heir", F.coalesce("heir", "nearest")).drop(
        "nearest"
    )


def _is_unclaimed() -> Column:
    return F.isnull("owner") | (F.col("owner") == _LAND_OWNER_ID)


def _close_gaps(borders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge each gap into its ``heir``; return the borders of each ``gid`` and the edges of each unassigned ``face``."""
    unclaimed_edges = borders.where(_is_unclaimed()).withColumn(
        "geom", topology.point_left_of_edge()
    )
    gap_edges = checkpoint(
        get_first_rows(
            PolygonIndex(_find_unowned_faces(borders)).containing(
                unclaimed_edges, "x1"
            ),
            ENDPOINT_COLUMNS,
            ["area"],
        )
    )
    assigned_edges = gap_edges.dropna(subset="heir").select(
        *ENDPOINT_COLUMNS, F.col("heir").alias("gid")
    )
    owned_edges = assigned_edges.union(
        borders.where(F.col("owner") != _LAND_OWNER_ID).select(
            *ENDPOINT_COLUMNS, "owner"
        )
    )
    reversed_edges = owned_edges.select("x2", "y2", "x1", "y1", "gid").toDF(
        *owned_edges.columns
    )
    return checkpoint(
        owned_edges.join(reversed_edges, owned_edges.columns, "left_anti")
    ), gap_edges.where("heir IS NULL")


def _describe_faces(edges: DataFrame) -> DataFrame:
    areas = edges.groupBy("face").agg(topology.enclosed_area().alias("area_sq_degrees"))
    faces = topology.polygonize_edges(edges, "face", "left_as").join(areas, "face")
    geom_wkt = wkt.to_polygon_wkt(F.col("geom.parts"))
    return faces.select(
        F.col("left_as").alias("status"), "area_sq_degrees", geom_wkt.alias("wkt")
    )


def boundary_topology_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign all land to exactly one municipality, write that layer, and report the area each feature lost and gained.

    Overlaps are assigned to the lowest gid, as in the verdict totals. A gap between municipalities, of any size, is
    assigned to the one with the longest shared border. The same rule applies to any other unclaimed area covered by
    ``land_mask``, except that an island is assigned to the nearest municipality.

    Each enclosed face that stays unassigned gets a row with a null gid, its area and WKT, and the reason as its
    status: 'lake' if it is within one municipality, 'water' for other water, or 'island' if no municipality exists.
    """
    layers = Layers(spark, data_dir)
    land = polygon_layer(layers.table("land_mask")).select(
        F.lit(_LAND_OWNER_ID).alias("gid"), "geom"
    )
    polygons = with_unique_id(
        mapped(layers.municipalities.select("gid", "geom").union(land)), "shape"
    )
    noded_edges, polygon_index, municipality_bands = run_in_parallel(
        spark,
        lambda: topology.build_noded_edges(
            polygons.drop("gid"), "shape", within_shape=False
        ),
        lambda: PolygonIndex(polygons.drop("shape")),
        lambda: overlay.split_into_bands(
            polygons.where(F.col("gid") != _LAND_OWNER_ID), "gid"
        ),
    )
    borders = checkpoint(topology.extract_borders(noded_edges, polygon_index, "gid"))
    repaired_borders, unassigned_edges = _close_gaps(borders)
    with_areas = (
        layers.municipalities.join(
            overlay.areas(municipality_bands, "gid", "before"), "gid", "left"
        )
        .join(
            borders.groupBy(F.col("owner").alias("gid")).agg(
                topology.enclosed_area().alias("own")
            ),
            "gid",
            "left",
        )
        .join(
            repaired_borders.groupBy("gid").agg(
                topology.enclosed_area().alias("after")
            ),
            "gid",
            "left",
        )
        .join(
            topology.polygonize_edges(repaired_borders, "gid").withColumnRenamed(
                "geom", "rebuilt"
            ),
            "gid",
            "left",
        )
        .fillna(0.0, ["before", "own", "after"])
    )
    area_lost, area_gained = (
        _zero_if_negligible(F.col(name) - F.col("own")) for name in ("before", "after")
    )
    status = (
        F.when(F.col("geom").isNull(), "no_geometry")
        .when(area_lost + area_gained == 0, "unchanged")
        .when(_zero_if_negligible(F.col("after")) == 0, "absorbed")
        .when(F.col("rebuilt").isNull(), "unresolved")
        .when(area_gained == 0, "trimmed")
        .when(area_lost == 0, "extended")
        .otherwise("trimmed_and_extended")
    )
    geom = F.when(status.isin("unchanged", "unresolved"), F.col("geom")).otherwise(
        F.col("rebuilt")
    )
    result_columns = {
        "status": status,
        "ceded_sq_degrees": area_lost,
        "gained_sq_degrees": area_gained,
        "geom": geom,
    }
    repaired = checkpoint(with_areas.withColumns(result_columns))
    layer = cluster_spatially(repaired.select(*layers.municipalities.columns), "gid")
    Store(spark, out_dir).layer("repaired_municipalities").replace(layer)
    return repaired.select(
        "gid",
        "status",
        "ceded_sq_degrees",
        "gained_sq_degrees",
        F.col("after").alias("area_sq_degrees"),
        wkt.to_polygon_wkt(F.col("geom.parts")).alias("wkt"),
    ).unionByName(_describe_faces(unassigned_edges), allowMissingColumns=True)


def _zero_if_negligible(area: Column) -> Column:
    return F.when(area > 1e-12, area).otherwise(0.0)
