"""Jobs that validate raw sites, substations, zones and uploads and store them as layers."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions import utm
from sitesieve.functions.geometry import BBOX_COLUMNS, is_shape_layer, vertices
from sitesieve.operators.ordering import validate_primary_key
from sitesieve.runtime import checkpoint, run_in_parallel, spread, spread_evenly
from sitesieve.sources import layers, uploads
from sitesieve.sources.layers import Layers, cluster_spatially, coordinates
from sitesieve.sources.register import LayerCatalog
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table

# UTM is defined between these latitudes.
UTM_LATITUDES = (-80, 84)


class LoadedLayer(NamedTuple):
    """A stored layer and its quarantined rows. Each input row appears in exactly one of the two."""

    rows: DataFrame
    refused: DataFrame


def store_layer(store: Store, name: str, checked: DataFrame) -> LoadedLayer:
    """Overwrite a layer with the rows whose geometry is valid or missing, and its quarantine table with the rest."""
    is_accepted = F.col("status").isin("ok", "missing")
    quarantine_table = store.quarantine(name).replace(
        checked.where(~is_accepted).drop("geom")
    )
    accepted = checked.where(is_accepted).drop("status", "lon", "lat", "wkt")
    return LoadedLayer(
        store.layer(name).replace(cluster_spatially(accepted, "id")).read(),
        quarantine_table.read(),
    )


def _read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its geometry in a single pass. Raise on a duplicate or null ID."""
    raw_df = read_table(spark, data_dir, name)
    has_wkt = "wkt" in raw_df.columns
    validate, repartition = (
        (layers.checked_polygons, spread_evenly)
        if has_wkt
        else (layers.checked_points, spread)
    )
    validated = checkpoint(validate(repartition(raw_df, "id")))
    validate_primary_key(validated, "id")
    return validated


def load_tables(store: Store, data_dir: str, *names: str) -> dict[str, LoadedLayer]:
    """Rebuild the layers for the named input tables. Nothing is written if any table has a duplicate or null ID."""
    spark = store.spark
    validated = run_in_parallel(
        spark,
        *(partial(_read_validated_table, spark, data_dir, name) for name in names),
    )
    return dict(
        zip(
            names,
            run_in_parallel(
                spark,
                *(partial(store_layer, store, *args) for args in zip(names, validated)),
            ),
        )
    )


def _extent_columns(layer: DataFrame) -> list[Column]:
    """Return the vertex count and bounding box columns for a layer's geometries."""
    geom = F.col("geom")
    if is_shape_layer(layer):
        return [
            F.array_size(vertices(geom["parts"])).alias("vertices"),
            *(geom[name].alias(name) for name in BBOX_COLUMNS),
        ]
    bbox_cols = (
        geom[axis].alias(name) for axis, name in zip(("x", "y", "x", "y"), BBOX_COLUMNS)
    )
    return [F.when(geom.isNotNull(), 1).alias("vertices"), *bbox_cols]


def layers_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the site, substation and zone layers, and report each input row's load status from the stored output."""
    loaded = load_tables(
        Store(spark, out_dir),
        data_dir,
        "candidate_sites",
        "substations",
        "exclusion_zones",
    )
    load_status = (
        F.when(F.col("geom").isNull(), "no_geometry")
        .otherwise("loaded")
        .alias("status")
    )
    reports = []
    for name, layer in loaded.items():
        id_cols = [F.lit(name).alias("layer"), "id", "name"]
        reports.append(
            layer.rows.select(
                *id_cols, load_status, "geom.srid", *_extent_columns(layer.rows)
            )
        )
        reports.append(layer.refused.select(*id_cols, F.lit("refused").alias("status")))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def wkt_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse WKT polygons into the zone layer and report each row's status, including the reason for any rejection."""
    zones = load_tables(Store(spark, out_dir), data_dir, "exclusion_zones")[
        "exclusion_zones"
    ]
    status = F.when(F.col("geom").isNull(), "missing").otherwise("ok").alias("status")
    hole_count = F.array_size(F.col("geom.parts")[0]) - 1
    accepted = zones.rows.select(
        "id", status, hole_count.alias("holes"), *_extent_columns(zones.rows)
    )
    report = accepted.unionByName(
        zones.refused.select("id", "status"), allowMissingColumns=True
    )
    return report.withColumnRenamed("id", "zone_id")


def layer_conform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate uploads, writing accepted rows to a lon/lat point layer and quarantining the rest."""
    store = Store(spark, out_dir)
    validated = checkpoint(
        uploads.validate_uploads(
            spread(read_table(spark, data_dir, "site_uploads"), "upload_id")
        )
    )
    run_in_parallel(
        spark,
        lambda: store.quarantine("site_uploads").replace(
            uploads.filter_rejected_uploads(validated)
        ),
        lambda: store.layer("site_uploads").replace(
            uploads.filter_accepted_uploads(validated)
        ),
    )
    return validated.select("upload_id", "status", "accepted", *coordinates())


def layer_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append accepted uploads to the stored site layer with the next sequential IDs, and return the full layer.

    The layer is initialized from the input table unless it already exists in ``out_dir``. Each appended row records
    its upload ID, so reruns are idempotent and append only new uploads.
    """
    catalog = LayerCatalog(Store(spark, out_dir)).load_missing(
        data_dir, "candidate_sites"
    )
    raw_uploads = spread(read_table(spark, data_dir, "site_uploads"), "upload_id")
    delivery = raw_uploads.withColumnRenamed("upload_id", "source_id")
    sites = catalog.append("candidate_sites", uploads.validate_uploads(delivery))
    return sites.select(
        "id", F.col("source_id").alias("upload_id"), "name", "tech", *coordinates()
    )


def append_to_layer(
    catalog: LayerCatalog, layer: str, delivery: DataFrame
) -> DataFrame:
    """Validate a batch, append it to a stored layer and return a summary of every row in that layer.

    ``delivery`` must have a unique ``source_id``, the layer's attributes and ``wkt``, plus ``srid`` for point layers.
    Rows with missing WKT are stored with null geometry, and rows with invalid WKT are quarantined.
    """
    if is_shape_layer(catalog.table(layer).read()):
        validated = layers.checked_polygons(delivery).withColumn(
            "accepted", F.col("status").isin("ok", "missing")
        )
    else:
        validated = uploads.validate_uploads(delivery)
    layer_df = catalog.append(layer, validated)
    return layer_df.select(
        F.lit(layer).alias("layer"),
        "id",
        "source_id",
        "name",
        *_extent_columns(layer_df),
    )


def append_delivery(
    spark: SparkSession, delivery: str, layer: str, out_dir: str
) -> DataFrame:
    """Append a Parquet table of sites, substations or zones to the named layer in ``out_dir``."""
    return append_to_layer(
        LayerCatalog(Store(spark, out_dir)), layer, spark.read.parquet(delivery)
    )


def layer_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    west: float = 23.9,
    south: float = -29.0,
    east: float = 24.05,
    north: float = -28.85,
) -> DataFrame:
    """Write a spatially clustered copy of the sites and query it by bounding box, with inclusive bounds."""
    sites = layers.point_layer(
        spread(read_table(spark, data_dir, "candidate_sites"), "id")
    )
    clustered_sites = (
        Store(spark, out_dir)
        .layer("clustered_sites")
        .replace(cluster_spatially(sites, "id"))
        .read()
    )
    sites_in_bbox = clustered_sites.where(
        F.col("geom.x").between(west, east) & F.col("geom.y").between(south, north)
    )
    return sites_in_bbox.select("id", "name", "tech", *coordinates())


def transform_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each site to easting and northing in its UTM zone, returning nulls outside UTM coverage."""
    lon, lat = F.col("geom.x"), F.col("geom.y")
    srid = F.when(lat.between(*UTM_LATITUDES), utm.utm_srid_for(lon, lat))
    sites_with_srid = Layers(spark, data_dir).sites.withColumn("srid", srid)
    projected = utm.with_utm(sites_with_srid, "utm", F.col("geom"), F.col("srid"))
    return projected.select(
        "site_id",
        "srid",
        F.col("utm.x").alias("easting"),
        F.col("utm.y").alias("northing"),
    )


def uploads_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject uploaded points from mixed coordinate systems to lon/lat, with a status for each row."""
    reprojected = uploads.reproject_uploads(
        spread(read_table(spark, data_dir, "site_uploads"), "upload_id")
    )
    return reprojected.select("upload_id", "status", *coordinates())
