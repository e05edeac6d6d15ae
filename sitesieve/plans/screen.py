"""The screening rule shared by most jobs: reject sites on protected land and flag those far from the grid for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import mapped
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.probing import Probe
from sitesieve.operators.proximity import NearestNeighbourIndex, RadiusIndex
from sitesieve.runtime import run_in_parallel

GRID_RADIUS_M = 30_000.0

# Labels for the three verdicts.
PASS = "PASS - screenable"
REJECT = "REJECT - protected land"
REVIEW = "REVIEW - no grid within {km:g} km"

VERDICT_COUNT_COLUMNS = ("pass_sites", "review_sites", "reject_sites")


def verdict(
    in_zone: Column, near_grid: Column, radius_m: float = GRID_RADIUS_M
) -> Column:
    """Derive a site's verdict from its two flags. ``in_zone`` takes precedence over ``near_grid``."""
    return (
        F.when(in_zone, REJECT)
        .when(near_grid, PASS)
        .otherwise(REVIEW.format(km=radius_m / 1000))
    )


def verdict_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count rows per ``verdict``, aliased as ``VERDICT_COUNT_COLUMNS``."""
    verdict_col = F.col("verdict")
    conditions = (
        verdict_col == PASS,
        ~verdict_col.isin(PASS, REJECT),
        verdict_col == REJECT,
    )
    return [
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, VERDICT_COUNT_COLUMNS)
    ]


def build_grid_index(
    substations: DataFrame, radius_m: float = GRID_RADIUS_M, choices: int = 1
) -> NearestNeighbourIndex:
    """Index substations for k-nearest-neighbour queries within ``radius_m``, where k is ``choices``."""
    return NearestNeighbourIndex(
        substations.select("substation_id", "geom"), "substation_id", radius_m, choices
    )


def build_range_index(
    substations: DataFrame, radius_m: float = GRID_RADIUS_M
) -> RadiusIndex:
    """Index substations for range queries that return all matches within ``radius_m`` of a point."""
    return RadiusIndex(substations.select("substation_id", "geom"), radius_m)


def build_zone_index(zones: DataFrame) -> PolygonIndex:
    """Index protected zones for point-in-polygon joins that return each matching ``zone_id``."""
    return PolygonIndex(zones.select("zone_id", "geom"))


def build_protected_land_index(zones: DataFrame) -> PolygonIndex:
    """Index protected zone geometries for testing whether a point is inside any zone."""
    return PolygonIndex(zones.select("geom"))


def build_municipality_index(municipalities: DataFrame, *carried: str) -> PolygonIndex:
    """Index municipalities for point-in-polygon joins that return ``gid`` and the ``carried`` columns."""
    return PolygonIndex(municipalities.select("gid", *carried, "geom"))


def with_primary_municipality(
    points: DataFrame, key: str, municipalities: PolygonIndex
) -> DataFrame:
    """Add the municipality containing each point: the lowest ``gid`` if several match, or null if none do."""
    return Probe(points, key).best(municipalities, ["gid"]).rows


class SiteScreener:
    """Screens any number of point layers against substations, zones and optional municipalities, indexed once.

    ``carried`` lists the municipality columns to include in matches, in addition to ``gid``.
    """

    def __init__(
        self,
        substations: DataFrame,
        zones: DataFrame,
        municipalities: DataFrame | None = None,
        radius_m: float = GRID_RADIUS_M,
        carried: tuple[str, ...] = (),
        choices: int = 1,
    ) -> None:
        self.grid, self.zones, self.municipalities = run_in_parallel(
            zones.sparkSession,
            lambda: build_grid_index(substations, radius_m, choices),
            lambda: build_protected_land_index(zones),
            lambda: (
                None
                if municipalities is None
                else build_municipality_index(municipalities, *carried)
            ),
        )

    def judged(self, points: DataFrame, key: str = "site_id") -> Probe:
        """Add ``near_grid``, ``in_zone`` and ``verdict``, one row per point. A null geometry gets ``REVIEW``."""
        flagged = (
            Probe(points, key).flag("near_grid", self.grid).flag("in_zone", self.zones)
        )
        return flagged.with_column(
            "verdict", verdict(F.col("in_zone"), F.col("near_grid"), self.grid.radius_m)
        )

    def verdicts(self, points: DataFrame, key: str = "site_id") -> DataFrame:
        """Return the result of ``judged`` as a DataFrame."""
        return self.judged(points, key).rows

    def placed_verdicts(self, points: DataFrame, key: str = "site_id") -> DataFrame:
        """Return ``verdicts`` with the ``gid`` of each point's primary municipality, or null if none contains it."""
        return self.judged(points, key).best(self.municipalities, ["gid"]).rows

    def clear(self, sites: DataFrame) -> Probe:
        """Filter to the sites that have a geometry and are outside all zones."""
        return Probe(mapped(sites), "site_id").unmatched(self.zones)

    def passing(self, sites: DataFrame) -> DataFrame:
        """Return the sites outside all zones that have a substation in range."""
        return self.clear(sites).matched(self.grid).rows

    def unserved(self, sites: DataFrame) -> DataFrame:
        """Return the sites that have a geometry, are outside all zones and have no substation in range."""
        return self.clear(sites).unmatched(self.grid).rows

    def links(self, sites: DataFrame) -> Probe:
        """Join each passing site to its nearest substation, with the ``distance_m`` between them."""
        return self.clear(sites).best(self.grid, self.grid.order, "inner")
