"""Connected-component labelling of raster cells into 4-connected patches.

A *strip* is 64 cells of one raster column, with a bit set in its ``mask`` for each cell present. The graph nodes are
*runs* of consecutive set bits, which are far fewer than the cells. The cells themselves are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.lookup import LookupTable, with_group_aggregates
from sitesieve.operators.rasters import CELL_COLUMN_STRIDE
from sitesieve.runtime import checkpoint

_STRIP_WIDTH = 64


def _run_starts_sql(mask: str) -> str:
    return f"({mask} & ~shiftleft({mask}, 1))"


def _explode_run_starts(strips: DataFrame, mask: str) -> DataFrame:
    """Return one row for each ``bit`` at which a run starts in the mask."""
    bits = strips.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_STRIP_WIDTH - 1)))
    )
    return bits.where(f"getbit({_run_starts_sql(mask)}, bit) = 1")


def _run_id(strip: str = "strip", mask: str = "mask", bit: str | int = "bit") -> Column:
    """Return the ID of the run that contains the given bit of a strip."""
    return F.expr(
        f"{strip} * {_STRIP_WIDTH} + bit_count(shiftleft({_run_starts_sql(mask)}, {_STRIP_WIDTH - 1} - {bit}))"
    )


def _link_adjacent_runs(strips: DataFrame) -> DataFrame:
    """Return each pair of adjacent runs once, as columns ``a`` and ``b``."""
    with_neighbour_ids = strips.selectExpr(
        "*",
        f"explode(array(strip + 1, strip + {CELL_COLUMN_STRIDE // _STRIP_WIDTH})) AS beside",
    )
    pairs = with_neighbour_ids.join(strips.toDF("beside", "its_mask"), "beside")
    is_north = "beside = strip + 1"
    adjacency_masks = pairs.selectExpr(
        "*",
        f"its_mask & if({is_north}, shiftrightunsigned(mask, {_STRIP_WIDTH - 1}), mask) AS met",
    )
    source_run_id = _run_id(bit=f"if({is_north}, {_STRIP_WIDTH - 1}, bit)")
    return _explode_run_starts(adjacency_masks, "met").select(
        source_run_id.alias("a"), _run_id("beside", "its_mask").alias("b")
    )


def with_patch_id(cells: DataFrame) -> DataFrame:
    """Add a ``patch`` column holding the lowest ``cell_no`` in each cell's 4-connected component."""
    bit = F.pmod("cell_no", F.lit(_STRIP_WIDTH)).cast("int")
    keyed_cells = cells.withColumns(
        {"strip": F.floor(F.col("cell_no") / _STRIP_WIDTH), "bit": bit}
    )
    strips = checkpoint(
        keyed_cells.groupBy("strip").agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    runs = _explode_run_starts(strips, "mask").withColumn("run", _run_id())
    labelled_runs = with_component(
        runs, "run", connected_components(_link_adjacent_runs(strips))
    )
    runs_with_patch = with_group_aggregates(
        labelled_runs,
        ["component"],
        "run",
        patch=F.min(F.col("strip") * _STRIP_WIDTH + F.col("bit")),
    )
    patch_lookup = LookupTable(
        runs_with_patch.select("strip", "mask", "run", "patch"), ["strip"]
    )
    return (
        patch_lookup.join(keyed_cells, [])
        .where(F.col("run") == _run_id())
        .select(*cells.columns, "patch")
    )
