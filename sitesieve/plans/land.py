"""Jobs that add land use and terrain criteria to site screening."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import metres_per_degree
from sitesieve.functions.geometry import mapped
from sitesieve.functions.values import (
    with_pushdown_barrier,
    normalize_text,
    round_half_away,
    fill_null_counts,
)
from sitesieve.operators import rasters
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.interpolation import predict_missing_heights
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.patches import with_patch_id
from sitesieve.operators.probing import Probe
from sitesieve.operators.rasters import (
    CELLS_PER_DEGREE,
    TILE_KEY,
    TILE_SIDE,
    NODATA,
    TerrainIndex,
)
from sitesieve.plans.grid_access import build_line_index
from sitesieve.plans.screen import (
    PASS,
    REJECT,
    SiteScreener,
    build_municipality_index,
    verdict,
)
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table

EXCLUDED_LAND_USES = ("urban", "water", "wetland")
REJECT_LAND_USE = "REJECT - land use"
REVIEW_STEEP = "REVIEW - steep ground"

# Valid range of a height stored as smallint, excluding the NODATA sentinel.
_MIN_HEIGHT_M = NODATA + 1
_MAX_HEIGHT_M = 2**15 - 1


def build_parcel_index(layers: Layers) -> PolygonIndex:
    """Build a point-in-polygon index of land parcels with their ``parcel_id`` and ``land_use``."""
    return PolygonIndex(
        layers.parcels.select(
            "parcel_id", normalize_text("land_use").alias("land_use"), "geom"
        )
    )


def _build_parcel_struct_index(layers: Layers) -> PolygonIndex:
    """Like ``build_parcel_index``, but with one ``parcel`` struct so the joins in ``Probe.best`` share a shuffle."""
    parcel = F.struct("parcel_id", normalize_text("land_use").alias("land_use"))
    return PolygonIndex(layers.parcels.select(parcel.alias("parcel"), "geom"))


def build_terrain_index(layers: Layers) -> TerrainIndex:
    """Build a terrain index for looking up ``elevation_m`` and ``slope_pct`` at points."""
    return TerrainIndex(layers.table("terrain_tiles"))


def site_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with the land use of the latest parcel (highest ``parcel_id``) that contains it."""
    layers = Layers(spark, data_dir)
    site_parcels = build_parcel_index(layers).containing(
        layers.sites, "site_id", "left"
    )
    return site_parcels.groupBy("site_id").agg(
        F.count("parcel_id").alias("parcels"),
        F.max("parcel_id").alias("parcel_id"),
        F.max_by("land_use", "parcel_id").alias("land_use"),
    )


def site_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with its elevation and slope, or nulls where terrain data is missing."""
    layers = Layers(spark, data_dir)
    probe = Probe(layers.sites, "site_id").join(build_terrain_index(layers), "left")
    return probe.rows.select("site_id", "elevation_m", "slope_pct")


def municipality_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean elevation of each municipality."""
    layers = Layers(spark, data_dir)
    cells = rasters.get_valid_cell_centres(layers.table("terrain_tiles"))
    height_stats = (
        build_municipality_index(layers.municipalities)
        .containing(cells, "cell_x")
        .groupBy("gid")
        .agg(
            F.count("*").alias("cells"),
            F.min("height").alias("min_m"),
            F.max("height").alias("max_m"),
            F.avg("height").alias("mean_m"),
        )
    )
    all_municipalities = layers.table("municipalities").join(
        height_stats, "gid", "left"
    )
    return all_municipalities.select(
        "gid", *fill_null_counts("cells"), "min_m", "max_m", "mean_m"
    )


def _screen_on_all_criteria(
    layers: Layers, points: DataFrame, key: str, max_slope_pct: float
) -> DataFrame:
    """Screen points on all criteria, adding ``slope_pct``, ``verdict`` and a ``data_gap`` flag."""
    screener, parcel_index, terrain_index, line_index = run_in_parallel(
        points.sparkSession,
        lambda: SiteScreener(layers.substations, layers.zones),
        lambda: _build_parcel_struct_index(layers),
        lambda: build_terrain_index(layers),
        lambda: build_line_index(layers),
    )
    # Join indexes that use the same grid consecutively so they share one shuffle of the points.
    enriched = (
        screener.judged(points, key)
        .best(parcel_index, ["parcel"], highest=True)
        .with_column("land_use", F.col("parcel.land_use"))
        .flag("near_line", line_index)
        .join(terrain_index.beside(line_index), "left")
    )
    in_zone = F.col("in_zone")
    land_use = F.col("land_use")
    slope = F.col("slope_pct")
    verdict_col = (
        F.when(in_zone, REJECT)
        .when(land_use.isin(*EXCLUDED_LAND_USES), REJECT_LAND_USE)
        .when(slope > max_slope_pct, REVIEW_STEEP)
        .otherwise(verdict(F.lit(False), F.col("near_grid") | F.col("near_line")))
    )
    has_data_gap = land_use.isNull() | slope.isNull()
    return enriched.rows.select(
        *points.columns,
        slope,
        verdict_col.alias("verdict"),
        has_data_gap.alias("data_gap"),
    )


def extended_screening(
    spark: SparkSession, data_dir: str, max_slope_pct: float = 10.0
) -> DataFrame:
    """Screen every site against protected zones, land use, slope, substations and power lines together."""
    layers = Layers(spark, data_dir)
    return _screen_on_all_criteria(
        layers, layers.sites, "site_id", max_slope_pct
    ).select("site_id", "verdict", "data_gap")


def buildable_patches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_slope_pct: float = 10.0,
) -> DataFrame:
    """Find all contiguous patches of land that pass screening and count the candidate sites on each.

    A terrain cell is buildable if its centre passes ``extended_screening`` with no missing data. A patch is a
    4-connected component of buildable cells, identified by its westernmost, then southernmost cell. Every buildable
    cell is stored with its patch ID.
    """
    layers = Layers(spark, data_dir)
    screened_cells = _screen_on_all_criteria(
        layers,
        rasters.get_all_cell_centres(layers.table("terrain_tiles")),
        "cell_no",
        max_slope_pct,
    )
    is_buildable = (F.col("verdict") == PASS) & ~F.col("data_gap")
    buildable = with_pushdown_barrier(
        screened_cells, "is_buildable", is_buildable
    ).where("is_buildable")
    cells = checkpoint(buildable.select("cell_no", "slope_pct"))
    labelled_cells = with_patch_id(cells).select(
        *rasters.decode_cell_number("cell_no", "cell"),
        *rasters.decode_cell_number("patch", "patch"),
        "slope_pct",
    )
    stored_cells = (
        Store(spark, out_dir).layer("buildable_cells").replace(labelled_cells).read()
    )

    site_cell_cols = (
        F.floor(F.col(f"geom.{axis}") * CELLS_PER_DEGREE)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in "xy"
    )
    site_counts = mapped(layers.sites).groupBy(*site_cell_cols).count()
    east_m, north_m = metres_per_degree((F.col("cell_y") + 0.5) / CELLS_PER_DEGREE)
    patches = (
        stored_cells.join(site_counts, ["cell_x", "cell_y"], "left")
        .groupBy("patch_x", "patch_y")
        .agg(
            F.count("*").alias("cells"),
            F.sum(east_m * north_m / (1000 * CELLS_PER_DEGREE) ** 2).alias("area_km2"),
            F.avg("slope_pct").alias("mean_slope_pct"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("sites"),
        )
    )
    return patches.withColumnsRenamed({"patch_x": "cell_x", "patch_y": "cell_y"})


def site_tradeoff_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's Pareto front of passing sites, minimizing grid distance and slope."""
    layers = Layers(spark, data_dir)
    screener, terrain_index = run_in_parallel(
        spark,
        lambda: SiteScreener(layers.substations, layers.zones, layers.municipalities),
        lambda: build_terrain_index(layers),
    )
    links = (
        screener.links(layers.sites)
        .join(screener.municipalities)
        .join(terrain_index)
        .rows
    )
    criteria = ["distance_m", "slope_pct"]
    rounded = links.select(
        "gid",
        "site_id",
        *(round_half_away(F.col(name), 1).alias(name) for name in criteria),
    )
    candidates = checkpoint(rounded).dropna(subset="slope_pct")
    # Pre-aggregate so the window processes one row per distinct slope instead of one per site.
    min_distances = candidates.groupBy("gid", "slope_pct").agg(
        F.min("distance_m").alias("distance_m")
    )
    lower_slope_window = (
        Window.partitionBy("gid")
        .orderBy("slope_pct")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = F.coalesce(
        F.min("distance_m").over(lower_slope_window) <= F.col("distance_m"),
        F.lit(False),
    )
    pareto_front = min_distances.withColumn("is_beaten", is_dominated).where(
        ~F.col("is_beaten")
    )
    return (
        LookupTable(pareto_front, ["gid", *criteria])
        .join(candidates, ["site_id"])
        .select(*candidates.columns)
    )


def _is_held_out(entry: Column) -> Column:
    """Return whether a cell is in the holdout set: one cell in fifty, with no two adjacent."""
    cell_x, cell_y = rasters.entry_to_cell_coords(entry)
    return (cell_x + 7 * cell_y) % 50 == 0


def _height_at(entry: Column) -> Column:
    return F.nullif(F.get("heights", entry.cast("int")), F.lit(NODATA).cast("smallint"))


def _build_heights_array(height_fn: Callable[[Column], Column]) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(TILE_SIDE**2 - 1)), height_fn
    ).alias("heights")


def _fill_nodata_cells(tiles: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill the tiles' NODATA cells with predicted heights, leaving measured heights unchanged."""
    clamped_height = F.greatest(
        F.least(F.rint("predicted_m"), F.lit(_MAX_HEIGHT_M)), F.lit(_MIN_HEIGHT_M)
    )
    by_tile = predictions.dropna(subset="predicted_m").groupBy(*TILE_KEY)
    fill_values = by_tile.agg(
        F.map_from_entries(F.collect_list(F.struct("entry", clamped_height))).alias(
            "fills"
        )
    )
    filled_heights = _build_heights_array(
        lambda i: F.coalesce(_height_at(i), F.col("fills")[i], F.lit(NODATA)).cast(
            "smallint"
        )
    )
    return tiles.join(fill_values, TILE_KEY, "left").select(
        "id", *TILE_KEY, filled_heights
    )


def terrain_void_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interpolate heights in terrain voids and write the filled tiles.

    A holdout set of measured cells is also masked and predicted, so that accuracy can be evaluated.
    """
    tiles = checkpoint(
        rasters.get_latest_tiles(read_table(spark, data_dir, "terrain_tiles"))
    )
    nan = F.lit(float("nan")).cast("float")
    masked_heights = _build_heights_array(
        lambda i: F.coalesce(F.when(~_is_held_out(i), _height_at(i)).cast("float"), nan)
    )
    predictions = predict_missing_heights(
        spread(tiles, *TILE_KEY).select(*TILE_KEY, masked_heights)
    )
    Store(spark, out_dir).layer("filled_terrain_tiles").replace(
        _fill_nodata_cells(tiles, predictions)
    )

    entry = F.col("entry")
    cell_cols = [
        coord.cast("int").alias(f"cell_{axis}")
        for coord, axis in zip(rasters.entry_to_cell_coords(entry), "xy")
    ]
    return predictions.join(tiles, TILE_KEY).select(
        *cell_cols, _height_at(entry).isNotNull().alias("held_out"), "predicted_m"
    )
