"""Validation and reprojection of uploaded sites: WKT points in a sender-declared coordinate system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions import utm, wkt
from sitesieve.functions.geometry import LONLAT_SRID, is_valid_lonlat, with_srid
from sitesieve.functions.values import with_pushdown_barrier

NON_POINT_GEOMETRY_TYPES = ("LINESTRING", "POLYGON", "MULTI", "GEOMETRYCOLLECTION")


def _parse_point(uploads: DataFrame) -> tuple[DataFrame, Column]:
    """Parse the WKT once and tag the point with the declared SRID, or 0 if there is none."""
    point = with_srid(wkt.parse_point(F.col("wkt")), F.coalesce("srid", F.lit(0)))
    return with_pushdown_barrier(uploads, "_sent", point), F.col("_sent")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate uploads for a lon/lat point layer, adding ``status``, ``accepted`` and, for 'ok' rows, ``geom``."""
    parsed_df, point = _parse_point(uploads)
    status = (
        F.when(F.col("wkt").isNull(), "no_geometry")
        .when(
            wkt.starts_with_geometry_type(F.col("wkt"), *NON_POINT_GEOMETRY_TYPES),
            "wrong_kind",
        )
        .when(point.isNull(), "malformed")
        .when(~point["srid"].isin(0, LONLAT_SRID), "wrong_srid")
        .when(~is_valid_lonlat(point["x"], point["y"]), "out_of_range")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumn("status", status)
    geom = F.when(F.col("status") == "ok", with_srid(point, LONLAT_SRID))
    return validated_df.withColumns(
        {"accepted": F.col("status").isin("ok", "no_geometry"), "geom": geom}
    ).drop("_sent")


def filter_accepted_uploads(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows from ``validate_uploads``, with the layer's columns."""
    return validated_df.where("accepted").select("upload_id", "name", "tech", "geom")


def filter_rejected_uploads(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows from ``validate_uploads``, with their original columns and ``status``."""
    return validated_df.where(~F.col("accepted")).drop("accepted", "geom")


def reproject_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's lon/lat point as ``geom``, and a ``status`` with the action taken or the failure reason."""
    parsed_df, point = _parse_point(uploads)
    x, y, srid = point["x"], point["y"], point["srid"]
    in_range = F.when(utm.is_utm(srid), utm.is_plausible(point))
    status = (
        F.when(point.isNull(), "no_point")
        .when(~(srid.isin(0, LONLAT_SRID) | utm.is_utm(srid)), "unsupported_srid")
        .when(~in_range.otherwise(is_valid_lonlat(x, y)), "out_of_range")
        .when(utm.is_utm(srid), "transformed")
        .when(srid == 0, "labelled")
        .otherwise("unchanged")
    )
    status_col = F.col("status")
    reprojected_df = utm.with_lonlat(
        with_pushdown_barrier(parsed_df, "status", status),
        "geom",
        F.when(status_col == "transformed", point),
    )
    passthrough_geom = F.when(
        status_col.isin("labelled", "unchanged"), with_srid(point, LONLAT_SRID)
    )
    return reprojected_df.withColumn("geom", F.coalesce("geom", passthrough_geom)).drop(
        "_sent"
    )
