"""Point-in-polygon join.

Uses ray casting: a point is inside a polygon if it lies on no ring and a ray from it crosses the rings an odd
number of times. Each polygon is split into grid cells that can be tested independently: the ray runs east to the
cell boundary and then north, so all edges outside the cell reduce to one precomputed value. A point is therefore
compared with only a few edges however detailed the polygon is, and with none in the polygon's interior. Splitting
the polygons requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import attributes, mapped, vertices
from sitesieve.functions.grids import SHARED_GRID, SquareGrid, choose_grid_within_budget
from sitesieve.functions.planar import segments
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.outlines import deduplicate_shapes
from sitesieve.operators.probing import CellIndex, Probe
from sitesieve.runtime import checkpoint_with_metrics

# A cell with more edges than this is split into horizontal bands.
_EDGES_PER_BAND = 8
_MAX_BANDS = 64

# The shared grid is refined until a cell is about this many times as wide as the average polygon.
_POLYGONS_PER_CELL_SIDE = 3

# The number of ring crossings of the ray from (_x, _y), or null if the point lies on a ring.
_CROSSINGS_SQL = """
    aggregate(
        filter(_edges, e -> if(e.y1 < _y, e.y2 >= _y, e.y2 <= _y OR e.y1 = _y)),
        _beyond + size(filter(_exits, y -> y > _y)),
        (total, e) -> total + CASE
            WHEN _x > e.x1 AND _x > e.x2 THEN 0
            WHEN _x < e.x1 AND _x < e.x2 THEN int(e.y1 > _y OR e.y2 > _y)
            WHEN (e.x2 - e.x1) * (_y - e.y1) > (e.y2 - e.y1) * (_x - e.x1) THEN int(e.y2 > _y)
            WHEN (e.x2 - e.x1) * (_y - e.y1) < (e.y2 - e.y1) * (_x - e.x1) THEN int(e.y1 > _y)
        END
    )
"""
_IS_ON_RING_SQL = f"if(_x BETWEEN _xmin AND _xmax, {_CROSSINGS_SQL} IS NULL, false)"


def _band_contains_point(crossings_sql: str) -> Column:
    """Test whether a band contains the point. Crossings are only counted within the x-range of the band's edges."""
    return F.expr(f"""
        _south <= _y AND _y < _north AND CASE
            WHEN _x < _xmin THEN _is_west_inside
            WHEN _x <= _xmax THEN {crossings_sql} % 2 = 1
            ELSE _is_east_inside
        END
    """)


def _clip_to_band(rows: DataFrame) -> DataFrame:
    """Filter ``_edges`` to the band from ``_south`` to ``_north``; add their x-range and those crossing ``_south``."""
    band_edges_sql = "filter(_edges, e -> if(e.y1 < _south, e.y2 >= _south, e.y1 <= _north OR e.y2 <= _north))"
    return rows.withColumn("_edges", F.expr(band_edges_sql)).withColumns(
        {
            "_xmin": F.expr("least(array_min(_edges.x1), array_min(_edges.x2))"),
            "_xmax": F.expr("greatest(array_max(_edges.x1), array_max(_edges.x2))"),
            "_southern": F.expr(
                "filter(_edges, e -> (e.y1 > _south) != (e.y2 > _south))"
            ),
        }
    )


def _split_into_strips(polygons: DataFrame, cells_per_degree: float) -> DataFrame:
    """Return one row per polygon and grid ``_row``, with the edges that intersect that grid row."""
    edges = F.flatten(F.transform(F.flatten("geom.parts"), segments))
    return (
        polygons.withColumn("_edges", edges)
        .selectExpr(
            "* EXCEPT (geom)",
            "geom.ymin AS _ymin",
            "geom.ymax AS _ymax",
            f"{cells_per_degree!r}D AS _scale",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(_ymin * _scale), floor(_ymax * _scale))) AS _row",
        )
        .selectExpr("*", "greatest(_row / _scale, _ymin) AS _south")
        # A band's northern bound is exclusive, so add a margin to include the polygon's topmost vertex.
        .selectExpr("*", "least((_row + 1) / _scale, _ymax) + 1e-9 AS _north")
        .transform(_clip_to_band)
    )


def _cells(strips: DataFrame) -> DataFrame:
    """Return one row per polygon and cell, with the cell's ``_edges`` and a summary of all other edges.

    The edges east of a cell form chains that begin and end where an edge leaves the cell's column, so their
    crossing parity changes only at the latitudes of those ``_exits``. ``_beyond`` is the remaining constant parity.
    """
    return (
        strips.selectExpr(
            "*",
            "explode(sequence(floor(_xmin * _scale), floor(_xmax * _scale))) AS _column",
        )
        .selectExpr("*", "_column / _scale AS _west", "(_column + 1) / _scale AS _east")
        .selectExpr(
            "* EXCEPT (_edges)",
            "filter(_edges, e -> if(e.x1 < _west, e.x2 >= _west, e.x1 <= _east OR e.x2 <= _east)) AS _edges",
            "size(filter(_southern, e -> e.x1 > _east AND e.x2 > _east)) AS _far",
        )
        .selectExpr(
            "*",
            "filter(_edges, e -> e.x1 > _east).y1 || filter(_edges, e -> e.x2 > _east).y2 AS _exits",
        )
        .selectExpr(
            "*", "(_far + size(filter(_exits, y -> y > _south))) % 2 AS _beyond"
        )
    )


def _build_band_index(
    cells: DataFrame, attribute_cols: Sequence[str], grid: SquareGrid
) -> DataFrame:
    """Build the index rows: one per band of each boundary cell, and one without edges for each interior cell."""
    num_bands_sql = f"if(size(_edges) = 0, _beyond, least(ceil(size(_edges) / {_EDGES_PER_BAND}), {_MAX_BANDS}))"
    return (
        cells.selectExpr("*", f"{num_bands_sql} AS _bands")
        .selectExpr("*", "explode(if(_bands > 0, sequence(1, _bands), NULL)) AS _band")
        .selectExpr(
            "* EXCEPT (_south, _north)",
            "_south + (_north - _south) * (_band - 1) / _bands AS _south",
            "_south + (_north - _south) * _band / _bands AS _north",
        )
        .transform(_clip_to_band)
        .selectExpr(
            "*", "_beyond + size(filter(_exits, y -> y > _south)) AS _from_east"
        )
        .select(
            grid.key(F.col("_column"), F.col("_row")).alias("cell"),
            *attribute_cols,
            *("_south", "_north", "_xmin", "_xmax", "_beyond", "_exits", "_edges"),
            F.expr("_from_east % 2 = 1 AS _is_east_inside"),
            F.expr("(_from_east + size(_southern)) % 2 = 1 AS _is_west_inside"),
        )
    )


class PolygonIndex(CellIndex):
    """A spatial index for joining a polygon layer to the points strictly inside its polygons.

    The layer's attributes are added to every match, so select only those needed. ``by`` names additional equi-join
    keys that a point and a polygon must share. A layer without attributes can only report whether a point is inside
    any polygon, so its geometries are deduplicated before indexing.
    """

    def __init__(self, polygons: DataFrame, by: Sequence[str] = ()) -> None:
        attribute_cols = attributes(polygons)
        width = F.expr("geom.xmax - geom.xmin")
        height = F.expr("geom.ymax - geom.ymin")
        shapes, metrics = checkpoint_with_metrics(
            (
                mapped(polygons)
                if attribute_cols
                else deduplicate_shapes(polygons).drop("copies")
            ),
            vertices=F.sum(F.size(vertices(F.col("geom.parts")))),
            mean_extent=F.avg(F.greatest(width, height, F.lit(1e-6))),
            box_area=F.sum(width * height),
        )
        target_scale = max(
            SHARED_GRID.cells_per_degree,
            1 / (_POLYGONS_PER_CELL_SIDE * (metrics["mean_extent"] or 1)),
        )
        grid = choose_grid_within_budget(
            target_scale, metrics["vertices"], metrics["box_area"]
        )
        # ``Probe.best`` is fastest when the polygons in a cell are in random order.
        randomised = (
            shapes.sortWithinPartitions(F.rand(0)) if attribute_cols else shapes
        )
        cells = _cells(_split_into_strips(randomised, grid.cells_per_degree))
        keys = {name: f"_same_{name}" for name in by}
        super().__init__(
            grid,
            LookupTable(
                _build_band_index(cells, attribute_cols, grid).withColumnsRenamed(keys),
                ["cell", *keys.values()],
            ),
            matches=_band_contains_point(_CROSSINGS_SQL),
            found={name: F.col(name) for name in attribute_cols if name not in by},
            prepared={"_x": F.col("geom.x"), "_y": F.col("geom.y")},
            also_equal={key: F.col(name) for name, key in keys.items()},
        )

    def containing(self, points: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Return one row per point and polygon that strictly contains it; see ``Probe.join``."""
        return Probe(points, key).join(self, how).rows

    def outside(self, points: DataFrame, key: str) -> DataFrame:
        """Return the points that have a geometry and are not inside any polygon."""
        return Probe(mapped(points), key).unmatched(self).rows

    def with_outlines(self) -> CellIndex:
        """Return an index of the same polygons that also matches boundary points, flagged by ``on_ring``."""
        output_cols = self.found | {"on_ring": F.expr(_IS_ON_RING_SQL)}
        matches = _band_contains_point(f"coalesce({_CROSSINGS_SQL}, 1)")
        return CellIndex(
            self.grid, self.table, matches, output_cols, self.prepared, self.also_equal
        )

    def covering(self, points: DataFrame, key: str) -> DataFrame:
        """Return one row per point and polygon that covers it. ``on_ring`` flags points on the boundary."""
        return Probe(points, key).join(self.with_outlines()).rows
