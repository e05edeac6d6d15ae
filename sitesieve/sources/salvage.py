"""Lenient parsing and repair of polygon WKT that the strict parser rejects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import geometry, wkt
from sitesieve.functions.rings import parts_array
from sitesieve.functions.utm import is_plausible, is_utm, vertices_to_lonlat
from sitesieve.functions.values import with_pushdown_barrier
from sitesieve.runtime import checkpoint
from sitesieve.sources.layers import checked_polygons, ring_layer

# Only match vertices followed by a comma or closing parenthesis; the last vertex of truncated WKT may be missing digits.
_COMPLETE_VERTICES_PATTERN = rf"\(({wkt.VERTEX}(?=[,)])(?:,{wkt.VERTEX}(?=[,)]))*+)"
_POLYGON_SEPARATOR_PATTERN = r",(?=\s*\(\s*\()"

# These repairs may misplace a polygon, or add or remove area.
HEURISTIC_REPAIRS = [
    "read_other_kind_as_polygon",
    "kept_start_of_cut_off_text",
    "assumed_utm_zone",
    "ignored_stray_text",
]


def _to_lonlat(parts: pa.Array, srids: pa.Array) -> pa.Array:
    def reproject_ring(ring: list[dict], srid: int) -> np.ndarray:
        return vertices_to_lonlat(
            np.array([(vertex["x"], vertex["y"]) for vertex in ring]), srid
        )

    features = zip(parts.to_pylist(), srids.to_pylist())
    return parts_array(
        [
            [[reproject_ring(ring, srid) for ring in part] for part in feature]
            for feature, srid in features
        ]
    )


def _is_open(ring: Column) -> Column:
    return ring[0] != F.element_at(ring, -1)


def _has_area(ring: Column) -> Column:
    return F.array_size(F.array_distinct(ring)) >= 3


def _repair_rings(parts: Column) -> Column:
    """Close open rings and drop degenerate ones (fewer than three distinct vertices).

    A polygon with a degenerate shell is dropped entirely.
    """

    def close_ring(ring: Column) -> Column:
        return F.when(_is_open(ring), F.array_append(ring, ring[0])).otherwise(ring)

    valid_parts = F.filter(parts, lambda part: _has_area(F.get(part, 0)))
    return F.transform(
        valid_parts, lambda part: F.transform(F.filter(part, _has_area), close_ring)
    )


def _recover_malformed_rows(
    malformed_df: DataFrame, default_utm_srid: int
) -> DataFrame:
    wkt_text = F.col("wkt")
    raw_parts = F.col("_listed")
    parse_expr = F.transform(
        F.split(wkt_text, _POLYGON_SEPARATOR_PATTERN),
        lambda polygon: wkt.parse_paths(polygon, _COMPLETE_VERTICES_PATTERN),
    )
    parsed_df = with_pushdown_barrier(
        with_pushdown_barrier(malformed_df, "_listed", parse_expr),
        "geom",
        _repair_rings(raw_parts),
    )
    is_projected = (F.array_size("geom") > 0) & F.forall(
        geometry.vertices(F.col("geom")), is_plausible
    )
    has_utm_srid = F.coalesce(is_utm(F.col("srid")), F.lit(False))
    is_truncated = F.regexp_count(wkt_text, F.lit(r"\(")) > F.regexp_count(
        wkt_text, F.lit(r"\)")
    )
    is_fully_parsed = F.regexp_count(wkt_text, F.lit(",")) + 1 == F.array_size(
        geometry.vertices(raw_parts)
    )
    repair_conditions = {
        "read_several_polygons": wkt.starts_with_geometry_type(
            wkt_text, "MULTIPOLYGON"
        ),
        "read_other_kind_as_polygon": ~wkt.starts_with_geometry_type(
            wkt_text, "POLYGON", "MULTIPOLYGON"
        ),
        "ignored_stray_text": ~is_truncated & ~is_fully_parsed,
        "kept_start_of_cut_off_text": is_truncated,
        "closed_rings": F.exists(F.flatten(raw_parts), _is_open),
        "dropped_short_rings": ~F.forall(F.flatten(raw_parts), _has_area),
        "reprojected_from_declared_zone": is_projected & has_utm_srid,
        "assumed_utm_zone": is_projected & ~has_utm_srid,
    }
    applied_repairs = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in repair_conditions.items())
        )
    )
    repairs = F.when(F.size(applied_repairs) > 0, applied_repairs).otherwise(
        F.lit(["ignored_stray_text"])
    )
    repaired_df = checkpoint(
        parsed_df.withColumns(
            {"repairs": repairs, "_in_metres": F.coalesce(is_projected, F.lit(False))}
        )
    )
    srid = F.when(has_utm_srid, F.col("srid")).otherwise(default_utm_srid)
    reprojected_geom = F.arrow_udf(_to_lonlat, geometry.PARTS_TYPE)("geom", srid)
    lonlat_df = repaired_df.where(~F.col("_in_metres")).unionByName(
        repaired_df.where("_in_metres").withColumn("geom", reprojected_geom)
    )
    return ring_layer(lonlat_df.drop("_listed", "_in_metres"))


def salvage_polygons(df: DataFrame, default_utm_srid: int) -> DataFrame:
    """Parse ``wkt`` into a best-effort ``geom``, adding the validation error (``fault``) and the ``repairs`` applied.

    Coordinates that look like UTM metres are reprojected from the row's ``srid`` if it is a UTM zone, otherwise from
    ``default_utm_srid``. Point geometries are never converted to polygons.
    """
    validated_df = checkpoint(
        checked_polygons(df)
        .withColumn("fault", F.nullif("status", F.lit("ok")))
        .drop("status")
    )
    is_unrecoverable = F.col("wkt").isNull() | wkt.starts_with_geometry_type(
        F.col("wkt"), "POINT", "MULTIPOINT"
    )
    skip_repair = F.col("fault").isNull() | is_unrecoverable
    passthrough_df = validated_df.where(skip_repair).withColumn(
        "repairs", F.array().cast("array<string>")
    )
    return passthrough_df.unionByName(
        _recover_malformed_rows(validated_df.where(~skip_repair), default_utm_srid)
    )
