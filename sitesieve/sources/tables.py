"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesieve.functions.geometry import PARTS_TYPE
from sitesieve.sources.files import StoragePath

# The first column of each table is its key. In the two change feeds, rows with the same key are duplicates.
SCHEMAS = {
    "candidate_sites": "id long, name string, tech string, lon double, lat double",
    "substations": "id long, name string, lon double, lat double",
    "exclusion_zones": "id long, name string, wkt string",
    "municipalities": (
        "gid long, objectid long, province string, category string, cat2 string, cat_b string, "
        "municipality string, namecode string, map_title string, district string, district_n string, "
        f"date date, geom {PARTS_TYPE}"
    ),
    "boundary_files": "file_path string, content binary",
    "site_uploads": "upload_id long, batch_id long, name string, tech string, srid int, wkt string",
    "site_changes": (
        "change_id long, site_id long, op string, name string, tech string, lon double, lat double, "
        "changed_at timestamp, received_at timestamp"
    ),
    "zone_changes": "change_id long, zone_id long, op string, name string, wkt string, changed_at timestamp",
    "site_reviews": "review_id long, site_id long, approved boolean, reviewed_at timestamp",
    "grid_lines": "id long, from_id long, to_id long, voltage_kv int, length_m int, wkt string",
    "land_parcels": "id long, land_use string, wkt string",
    "terrain_tiles": "id long, tile_x int, tile_y int, heights array<smallint>",
    "zone_systems": "zone_id long, srid int",
    "land_mask": "id long, wkt string",
}

# These tables only make repairs more reliable. A missing one is read as empty.
_OPTIONAL_TABLES = ("zone_systems", "land_mask")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with the table's declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if name in _OPTIONAL_TABLES and not StoragePath(spark, path).exists():
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, oldest file first."""
    # The file source treats a plain path as a folder; a glob pattern also supports single-file tables.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )
