"""Build geometry layers from tables of coordinates, WKT or nested rings."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions import geometry, wkt
from sitesieve.functions.grids import z_order
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.operators.ordering import sort_globally
from sitesieve.operators.outlines import deduplicate_shapes, map_to_canonical_keys
from sitesieve.runtime import checkpoint, spread, spread_evenly
from sitesieve.sources.tables import read_table

# Per-layer aliases for the ``id`` and ``name`` input columns, to avoid name collisions in joins.
SITE_COLUMN_ALIASES = {"id": "site_id", "name": "site"}
SUBSTATION_COLUMN_ALIASES = {"id": "substation_id", "name": "substation"}
ZONE_COLUMN_ALIASES = {"id": "zone_id", "name": "exclusion_zone"}

ColumnTransform = Callable[[Column], Column]


def checked_points(rows: DataFrame) -> DataFrame:
    """Add ``geom`` from ``lon`` and ``lat``, and a ``status``: 'ok', 'missing', 'not_a_number' or 'out_of_range'."""
    lon, lat = F.col("lon"), F.col("lat")
    status = (
        F.when(F.isnan(lon) | F.isnan(lat), "not_a_number")
        .when((F.abs(lon) > 180) | (F.abs(lat) > 90), "out_of_range")
        .when(lon.isNull() | lat.isNull(), "missing")
        .otherwise("ok")
    )
    return rows.withColumns(
        {"status": status, "geom": geometry.make_lonlat_point(lon, lat)}
    )


@cache
def _build_parse_columns(
    source: str, parse: ColumnTransform | None, status_of: ColumnTransform
) -> dict[str, Column]:
    parts = F.col("_parts")
    return {
        "_parts": parse(F.col(source)) if parse else F.col(source),
        "_status": F.when(F.isnull(source), "missing").otherwise(status_of(parts)),
        "geom": F.when(F.col("_status") == "ok", geometry.shape(parts)),
    }


def _parse_and_validate_shapes(
    rows: DataFrame,
    source: str,
    parse: ColumnTransform | None,
    status_of: ColumnTransform,
) -> DataFrame:
    for name, expr in _build_parse_columns(source, parse, status_of).items():
        rows = with_pushdown_barrier(rows, name, expr)
    return rows.drop("_parts")


def checked_polygons(rows: DataFrame) -> DataFrame:
    """Parse the POLYGON text in ``wkt`` into ``geom`` and add a ``status``: 'ok', 'missing' or an error code."""
    validated_df = _parse_and_validate_shapes(
        rows, "wkt", wkt.parse_polygon, geometry.polygon_status
    )
    return validated_df.withColumnRenamed("_status", "status")


def point_layer(rows: DataFrame) -> DataFrame:
    """Replace ``lon`` and ``lat`` with a point geometry, or null if the coordinates are invalid."""
    return rows.withColumn(
        "geom", geometry.make_lonlat_point(F.col("lon"), F.col("lat"))
    ).drop("lon", "lat")


def polygon_layer(rows: DataFrame) -> DataFrame:
    """Replace the POLYGON text in ``wkt`` with a shape, or null if it is invalid."""
    return _parse_and_validate_shapes(
        rows, "wkt", wkt.parse_polygon, geometry.polygon_status
    ).drop("wkt", "_status")


def line_layer(rows: DataFrame) -> DataFrame:
    """Replace the LINESTRING text in ``wkt`` with a shape, or null if it is invalid."""
    return _parse_and_validate_shapes(
        rows, "wkt", wkt.parse_line, geometry.line_status
    ).drop("wkt", "_status")


def ring_layer(rows: DataFrame) -> DataFrame:
    """Replace the nested polygon, ring and vertex arrays in ``geom`` with a shape, or null if they are invalid."""
    return _parse_and_validate_shapes(rows, "geom", None, geometry.polygon_status).drop(
        "_status"
    )


def coordinates() -> list[Column]:
    """Return a point layer's geometry as ``lon`` and ``lat`` columns."""
    return [F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat")]


def cluster_spatially(layer: DataFrame, key: str) -> DataFrame:
    """Z-order a layer so that nearby rows share files and row groups, enabling data skipping in bounding-box reads.

    ``key`` is the tiebreaker, so rows with identical or null positions are still distributed across files.
    """
    geom = F.col("geom")
    if geometry.is_shape_layer(layer):
        return sort_globally(
            layer,
            z_order(
                (geom["xmin"] + geom["xmax"]) / 2, (geom["ymin"] + geom["ymax"]) / 2
            ),
            key,
        )
    return sort_globally(layer, z_order(geom["x"], geom["y"]), key)


class Layers:
    """Lazily loads the input tables in a data directory as layers."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def sites(self) -> DataFrame:
        """Candidate sites with ``site_id``, ``site``, ``tech`` and a point geometry."""
        return point_layer(
            spread(self.table("candidate_sites"), "id").withColumnsRenamed(
                SITE_COLUMN_ALIASES
            )
        )

    @cached_property
    def substations(self) -> DataFrame:
        """Substations with ``substation_id``, ``substation`` and a point geometry."""
        return point_layer(
            self.table("substations").withColumnsRenamed(SUBSTATION_COLUMN_ALIASES)
        )

    @cached_property
    def zones(self) -> DataFrame:
        """Exclusion zones with ``zone_id``, ``exclusion_zone`` and a polygon geometry."""
        return polygon_layer(
            spread_evenly(self.table("exclusion_zones"), "id").withColumnsRenamed(
                ZONE_COLUMN_ALIASES
            )
        )

    @cached_property
    def parsed_zones(self) -> DataFrame:
        """Checkpointed ``zone_id`` and polygon geometry, so that multi-pass jobs parse the WKT only once."""
        return checkpoint(self.zones.select("zone_id", "geom"))

    @cached_property
    def distinct_zones(self) -> DataFrame:
        """Deduplicated valid zone geometries, each with its lowest ``zone_id`` and number of ``copies``."""
        return spread(checkpoint(deduplicate_shapes(self.parsed_zones)), "zone_id")

    @cached_property
    def zone_originals(self) -> DataFrame:
        """Mapping from each valid zone's ``zone_id`` to its canonical id (``original``) in ``distinct_zones``."""
        return map_to_canonical_keys(self.parsed_zones, "zone_id", self.distinct_zones)

    @cached_property
    def municipalities(self) -> DataFrame:
        """Municipalities with ``gid``, the source attributes and a multipolygon geometry."""
        return ring_layer(spread_evenly(self.table("municipalities"), "gid"))

    @cached_property
    def parcels(self) -> DataFrame:
        """Land parcels with ``parcel_id``, ``land_use`` and a polygon geometry."""
        return polygon_layer(
            spread_evenly(self.table("land_parcels"), "id").withColumnRenamed(
                "id", "parcel_id"
            )
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Grid lines with ``line_id``, endpoints, voltage, length and a line geometry."""
        return line_layer(
            spread_evenly(self.table("grid_lines"), "id").withColumnRenamed(
                "id", "line_id"
            )
        )
