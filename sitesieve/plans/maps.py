"""Export screening results and their source layers for mapping tools."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geometry import bounds, vertices
from sitesieve.plans.screen import SiteScreener
from sitesieve.runtime import run_in_parallel
from sitesieve.sources.geojson import read_features, twice_signed_area, write_features
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store

# Layer name -> (key column, feature name column, geometry type).
_EXPORTED_LAYERS = {
    "candidate_sites": ("id", "name", "Point"),
    "substations": ("id", "name", "Point"),
    "exclusion_zones": ("id", "name", "Polygon"),
    "municipalities": ("gid", "municipality", "MultiPolygon"),
}


def _describe_exported_layer(
    spark: SparkSession, export_dir: str, layer: str
) -> DataFrame:
    _, name_col, geometry_type = _EXPORTED_LAYERS[layer]
    parts = F.col("parts")
    return read_features(
        spark,
        f"{export_dir}/{layer}",
        geometry_type,
        f"{name_col}: string, verdict: string",
    ).select(
        F.lit(layer).alias("layer"),
        "id",
        F.col(name_col).alias("name"),
        "verdict",
        "geometry_type",
        F.array_size(
            F.filter(F.flatten(parts), lambda ring: twice_signed_area(ring) < 0)
        ).alias("clockwise_rings"),
        F.array_size(vertices(parts)).alias("vertices"),
        *bounds(vertices(parts)),
    )


def map_layers_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export screened sites, substations, zones and municipalities as GeoJSON, then read back and summarize them.

    Each layer has a directory under ``exports/map_layers``, and all four are replaced together. Rows without valid
    geometry are exported as features with null geometry.
    """
    layers = Layers(spark, data_dir)
    screened_sites = SiteScreener(layers.substations, layers.zones).verdicts(
        layers.sites
    )
    layer_dfs = {
        "candidate_sites": screened_sites.selectExpr(
            "site_id AS id", "site AS name", "tech", "verdict", "geom"
        ),
        "substations": layers.substations.toDF("id", "name", "geom"),
        "exclusion_zones": layers.zones.toDF("id", "name", "geom"),
        "municipalities": layers.municipalities,
    }

    def write_layers(target_dir: str) -> None:
        write_tasks = [
            partial(
                write_features,
                layer_dfs[name],
                key,
                geometry_type,
                f"{target_dir}/{name}",
            )
            for name, (key, _, geometry_type) in _EXPORTED_LAYERS.items()
        ]
        run_in_parallel(spark, *write_tasks)

    export_dir = Store(spark, out_dir).export("map_layers", write_layers)
    return reduce(
        DataFrame.union,
        (
            _describe_exported_layer(spark, export_dir, layer)
            for layer in _EXPORTED_LAYERS
        ),
    )
