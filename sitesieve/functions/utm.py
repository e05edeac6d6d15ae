"""WGS84 UTM projection using Krüger's series (Karney 2011), accurate to micrometres even far outside the zone."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import ECCENTRICITY_SQ, EQUATORIAL_RADIUS, FLATTENING
from sitesieve.functions.geometry import point

# UTM projection parameters and EPSG base codes (SRID = base + zone number).
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0
NORTH_SRID_BASE = 32600
SOUTH_SRID_BASE = 32700

UTM_34S = SOUTH_SRID_BASE + 34
UTM_35S = SOUTH_SRID_BASE + 35

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(ECCENTRICITY_SQ)
_METRES_PER_RADIAN = (
    SCALE_FACTOR * EQUATORIAL_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Coefficients of sin 2t, sin 4t, sin 6t and sin 8t, to fourth order in the third flattening.
_SPHERE_TO_PLANE = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_PLANE_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96 + _N**4 / 360,
    -(_N**2) / 48 - _N**3 / 15 + 437 * _N**4 / 1440,
    -17 * _N**3 / 480 + 37 * _N**4 / 840,
    -4397 * _N**4 / 161280,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)
_HARMONICS = (2, 4, 6, 8)


def is_utm(srid: Column) -> Column:
    """Return whether the SRID is one of the 120 WGS84 UTM zones."""
    return srid.between(NORTH_SRID_BASE + 1, NORTH_SRID_BASE + 60) | srid.between(
        SOUTH_SRID_BASE + 1, SOUTH_SRID_BASE + 60
    )


def is_plausible(geom: Column) -> Column:
    """Return whether a point's coordinates are within the valid UTM easting and northing ranges."""
    return geom["x"].between(100_000, 900_000) & geom["y"].between(
        0, FALSE_NORTHING_SOUTH
    )


def utm_srid_for(lon: Column, lat: Column) -> Column:
    """Return the SRID of the UTM zone containing a position, ignoring regional exceptions."""
    zone = F.when(lon == 180, 60).otherwise(F.floor((lon + 180) / 6) + 1)
    return (F.when(lat >= 0, NORTH_SRID_BASE).otherwise(SOUTH_SRID_BASE) + zone).cast(
        "int"
    )


def _central_meridian(srid: Column | int) -> Column | int:
    return srid % 100 * 6 - 183


def _false_northing(srid: Column) -> Column:
    return F.when(srid > SOUTH_SRID_BASE, FALSE_NORTHING_SOUTH).otherwise(0.0)


def _with_series(
    df: DataFrame, north: Column, east: Column, coefficients: tuple[float, ...]
) -> DataFrame:
    """Apply the series to both angles, adding ``_north`` and ``_east``. Each step is a column so it is evaluated once."""
    terms = list(zip(_HARMONICS, coefficients))
    north_series = " + ".join(
        f"{c!r}D * sin({k} * _north) * cosh({k} * _east)" for k, c in terms
    )
    east_series = " + ".join(
        f"{c!r}D * cos({k} * _north) * sinh({k} * _east)" for k, c in terms
    )
    angles_df = df.withColumns({"_north": north, "_east": east})
    return angles_df.withColumns(
        {
            "_north": F.expr(f"_north + ({north_series})"),
            "_east": F.expr(f"_east + ({east_series})"),
        }
    )


def with_utm(df: DataFrame, name: str, geom: Column, srid: Column | int) -> DataFrame:
    """Add a column with the lon/lat point projected to UTM zone ``srid``, or null if the point or SRID is null."""
    srid = F.lit(srid)
    delta_lon = F.radians(geom["x"] - _central_meridian(srid))
    lat = F.radians(geom["y"])
    isometric_lat = F.asinh(F.tan(lat)) - _ECCENTRICITY * F.atanh(
        _ECCENTRICITY * F.sin(lat)
    )
    north = F.atan2(F.sinh(isometric_lat), F.cos(delta_lon))
    east = F.atanh(F.sin(delta_lon) / F.cosh(isometric_lat))
    easting = FALSE_EASTING + _METRES_PER_RADIAN * F.col("_east")
    northing = _false_northing(srid) + _METRES_PER_RADIAN * F.col("_north")
    projected = F.when(F.col("_east").isNotNull(), point(easting, northing, srid))
    return (
        _with_series(df, north, east, _SPHERE_TO_PLANE)
        .withColumn(name, projected)
        .drop("_north", "_east")
    )


def with_lonlat(df: DataFrame, name: str, geom: Column) -> DataFrame:
    """Add a column with the UTM point converted to lon/lat, wrapping longitude to [-180, 180]. Null points stay null."""
    north = (geom["y"] - _false_northing(geom["srid"])) / _METRES_PER_RADIAN
    east = (geom["x"] - FALSE_EASTING) / _METRES_PER_RADIAN
    angles_df = _with_series(df, north, east, _PLANE_TO_SPHERE).withColumns(
        {
            "_north": F.asin(F.sin("_north") / F.cosh("_east")),
            "_east": _central_meridian(geom["srid"])
            + F.degrees(F.atan2(F.sinh("_east"), F.cos("_north"))),
        }
    )
    conformal_lat = F.col("_north")
    lon = F.col("_east")
    lat = F.degrees(
        conformal_lat
        + sum(
            c * F.sin(k * conformal_lat)
            for k, c in zip(_HARMONICS, _CONFORMAL_TO_GEODETIC)
        )
    )
    wrapped_lon = F.when(F.abs(lon) > 180, lon - 360 * F.signum(lon)).otherwise(lon)
    return angles_df.withColumn(
        name, F.when(lon.isNotNull(), point(wrapped_lon, lat))
    ).drop("_north", "_east")


def vertices_to_lonlat(xy: np.ndarray, srid: int) -> np.ndarray:
    """Convert an array of UTM vertices to lon/lat. NumPy equivalent of ``with_lonlat`` for use on executors."""
    northing = xy[:, 1] - (FALSE_NORTHING_SOUTH if srid > SOUTH_SRID_BASE else 0.0)
    plane = (northing + 1j * (xy[:, 0] - FALSE_EASTING)) / _METRES_PER_RADIAN
    sphere = plane + sum(
        c * np.sin(k * plane) for k, c in zip(_HARMONICS, _PLANE_TO_SPHERE)
    )
    conformal_lat = np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag))
    lat = conformal_lat + sum(
        c * np.sin(k * conformal_lat)
        for k, c in zip(_HARMONICS, _CONFORMAL_TO_GEODETIC)
    )
    lon = _central_meridian(srid) + np.degrees(
        np.arctan2(np.sinh(sphere.imag), np.cos(sphere.real))
    )
    return np.column_stack(
        [np.where(np.abs(lon) > 180, lon - 360 * np.sign(lon), lon), np.degrees(lat)]
    )
