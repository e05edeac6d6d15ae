"""Jobs that analyze the power grid as a graph of substations (nodes) and power lines (edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import with_geodesic_distance
from sitesieve.functions.geometry import vertices
from sitesieve.functions.grids import z_order
from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.lookup import LookupTable, with_group_aggregates
from sitesieve.operators.outlines import edges, with_edge_length
from sitesieve.operators.shortest_paths import compute_shortest_paths
from sitesieve.runtime import checkpoint
from sitesieve.sources.layers import Layers


def with_line_endpoints(
    lines: DataFrame, substations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each line's substation locations as ``from_geom`` and ``to_geom``; a "left" join keeps unmatched lines."""
    substation_lookup = LookupTable(
        substations.select("substation_id", "geom"), ["substation_id"]
    )
    for endpoint in ("from", "to"):
        joined = substation_lookup.join(
            lines.withColumn("substation_id", F.col(f"{endpoint}_id")), ["line_id"], how
        )
        lines = joined.withColumnRenamed("geom", f"{endpoint}_geom").drop(
            "substation_id"
        )
    return lines


def get_lines_between_substations(layers: Layers) -> DataFrame:
    """Return the line records whose endpoints both match a substation, with ``from_geom`` and ``to_geom`` added."""
    return with_line_endpoints(
        layers.table("grid_lines").drop("wkt").withColumnRenamed("id", "line_id"),
        layers.substations,
    )


def _build_network_links(layers: Layers) -> DataFrame:
    """Build the edge list between substations ``a`` and ``b``, with the Z-order key of ``b`` as ``locality``."""
    links = get_lines_between_substations(layers).withColumnsRenamed(
        {"from_id": "a", "to_id": "b"}
    )
    locality = z_order(F.col("to_geom.x"), F.col("to_geom.y"))
    return checkpoint(
        links.select("a", "b", "voltage_kv", "length_m", locality.alias("locality"))
    )


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each substation with its connected component, so that an isolated one is not mistaken for grid access."""
    layers = Layers(spark, data_dir)
    links = _build_network_links(layers)
    max_voltages = links.groupBy(F.col("a").alias("substation_id")).agg(
        F.max("voltage_kv").alias("kv")
    )
    substations = layers.substations.select("substation_id").join(
        max_voltages, "substation_id", "left"
    )
    islands = with_group_aggregates(
        with_component(substations, "substation_id", connected_components(links)),
        ["component"],
        "substation_id",
        island_id=F.min("substation_id"),
        island_size=F.count("*"),
        island_max_kv=F.max("kv"),
    )
    return islands.select("substation_id", "island_id", "island_size", "island_max_kv")


def grid_backbone_distance(
    spark: SparkSession, data_dir: str, backbone_kv: int = 400
) -> DataFrame:
    """Compute each substation's shortest path along power lines to the high-voltage backbone; null if unreachable."""
    layers = Layers(spark, data_dir)
    valid_links = _build_network_links(layers).where(
        (F.col("a") != F.col("b")) & (F.col("length_m") > 0)
    )
    backbone_nodes = valid_links.where(F.col("voltage_kv") >= backbone_kv).select(
        F.explode(F.array("a", "b")).alias("node")
    )
    routes = compute_shortest_paths(
        valid_links.withColumnRenamed("length_m", "length"), backbone_nodes
    ).select(
        F.col("node").alias("substation_id"),
        F.col("source").alias("backbone_id"),
        F.col("length").alias("route_m"),
        F.col("hops").cast("int"),
    )
    return layers.substations.select("substation_id").join(
        routes, "substation_id", "left"
    )


def _compute_endpoint_gaps(lines: DataFrame) -> DataFrame:
    """Compute the maximum distance from each line's ``first`` and ``last`` vertex to their substations.

    Both line directions are evaluated and the smaller result is returned.
    """
    stack_args = "true, first, from_geom, true, last, to_geom, false, last, from_geom, false, first, to_geom"
    gaps = with_geodesic_distance(
        lines.selectExpr(
            "line_id", f"stack(4, {stack_args}) AS (is_forward, tip, end)"
        ),
        "tip",
        "end",
    )
    max_gaps = (
        F.max(F.when(F.col("is_forward") == is_forward, F.col("distance_m")))
        for is_forward in (True, False)
    )
    return gaps.groupBy("line_id").agg(F.least(*max_gaps).alias("end_gap_m"))


def grid_line_audit(
    spark: SparkSession, data_dir: str, max_gap_m: float = 100.0
) -> DataFrame:
    """Validate each power line's attributes against its geometry before either is used for distances or routing.

    ``drawn_m`` is the length of the geometry. ``end_gap_m`` is the maximum distance from its endpoints to the two
    referenced substations, in whichever direction fits better. ``finding`` is the first failed check, or 'ok'.
    """
    layers = Layers(spark, data_dir)
    lines = checkpoint(layers.lines)
    segments = with_edge_length(edges(lines.select("line_id", "geom")))
    geometry_lengths = segments.groupBy("line_id").agg(
        F.sum("length_m").alias("drawn_m")
    )
    line_vertices = vertices(F.col("geom.parts"))
    endpoints = lines.withColumns(
        {
            "first": F.get(line_vertices, 0),
            "last": F.try_element_at(line_vertices, F.lit(-1)),
        }
    ).drop("geom")
    enriched_lines = with_line_endpoints(endpoints, layers.substations, "left")
    line_metrics = enriched_lines.join(geometry_lengths, "line_id", "left").join(
        _compute_endpoint_gaps(enriched_lines), "line_id"
    )
    has_both_endpoints = F.col("from_geom").isNotNull() & F.col("to_geom").isNotNull()
    finding = (
        F.when(F.col("drawn_m").isNull(), "not_drawn")
        .when(~has_both_endpoints, "end_not_located")
        .when(F.col("from_id") == F.col("to_id"), "loop")
        .when(F.col("end_gap_m") > max_gap_m, "drawn_elsewhere")
        .when(F.coalesce("length_m", F.lit(0)) <= 0, "no_length")
        .when(
            F.col("length_m") < F.col("drawn_m") - 2 * max_gap_m, "shorter_than_drawn"
        )
        .otherwise("ok")
    )
    audited = line_metrics.withColumn(
        "end_gap_m", F.when(has_both_endpoints, F.col("end_gap_m"))
    )
    return audited.select(
        "line_id", finding.alias("finding"), "length_m", "drawn_m", "end_gap_m"
    )
