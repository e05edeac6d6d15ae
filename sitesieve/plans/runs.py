"""End-to-end pipelines that load raw input into stored layers and write reports from them.

A run stops at its first failure. Every table is replaced atomically, so rerunning is always safe.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.operators.ordering import sort_globally
from sitesieve.plans import reports
from sitesieve.plans.editions import load_edition
from sitesieve.plans.loading import load_tables
from sitesieve.plans.screen import GRID_RADIUS_M
from sitesieve.plans.screening import DEFAULT_SITE, DEFAULT_SUBSTATION
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import (
    SITE_COLUMN_ALIASES,
    SUBSTATION_COLUMN_ALIASES,
    ZONE_COLUMN_ALIASES,
    Layers,
)
from sitesieve.sources.register import LAYER_NAMES, LayerCatalog
from sitesieve.sources.shapefile import Delivery
from sitesieve.sources.store import Store
from sitesieve.sources.tables import read_table


def _load_site_layers(store: Store, data_dir: str) -> list[DataFrame]:
    """Rebuild and read back the site, substation and zone layers."""
    aliases_by_table = {
        "candidate_sites": SITE_COLUMN_ALIASES,
        "substations": SUBSTATION_COLUMN_ALIASES,
        "exclusion_zones": ZONE_COLUMN_ALIASES,
    }
    loaded = load_tables(store, data_dir, *aliases_by_table)
    return [
        spread(loaded[table].rows, "id").withColumnsRenamed(aliases)
        for table, aliases in aliases_by_table.items()
    ]


def _load_boundaries(store: Store, data_dir: str) -> DataFrame:
    return spread(
        load_edition(
            store, Delivery(read_table(store.spark, data_dir, "boundary_files"))
        ),
        "gid",
    )


def screening_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_m: float = GRID_RADIUS_M,
) -> DataFrame:
    """Rebuild all four layers from raw input, then write a report of each loaded site's municipality and verdict."""
    store = Store(spark, out_dir)
    site_layers, municipalities = run_in_parallel(
        spark,
        partial(_load_site_layers, store, data_dir),
        partial(_load_boundaries, store, data_dir),
    )
    screened = reports.build_screening_report(
        *site_layers, municipalities, radius_m, shown=("cat_b", "municipality")
    )
    return (
        store.report("screening_report")
        .replace(reports.in_report_order(screened))
        .read()
    )


def stored_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_m: float = GRID_RADIUS_M,
) -> DataFrame:
    """Screen the current state of the layers in ``out_dir``, including earlier loads, appends, repairs and merges.

    An input table is read only if its layer has never been stored. Each site also has a ``first_verdict``, taken
    from the first report on this store; it is null for sites appended later.
    """
    catalog = LayerCatalog(Store(spark, out_dir)).load_missing(data_dir, *LAYER_NAMES)
    screened = checkpoint(
        reports.build_screening_report(
            catalog.read("candidate_sites").withColumnsRenamed(
                SITE_COLUMN_ALIASES | {"source_id": "upload_id"}
            ),
            catalog.read("substations").withColumnsRenamed(SUBSTATION_COLUMN_ALIASES),
            catalog.read("exclusion_zones"),
            catalog.read("municipalities"),
            radius_m,
        )
    )
    baseline_table = catalog.store.state("first_verdicts")
    if baseline_table.exists():
        report = screened.join(baseline_table.read(), "site_id", "left")
    else:
        report = screened.withColumn("first_verdict", F.col("verdict"))
        baseline_table.replace(report.select("site_id", "first_verdict").distinct())
    report = report.select(*screened.columns[:-1], "first_verdict", "verdict")
    return (
        catalog.store.report("stored_report")
        .replace(reports.in_report_order(report))
        .read()
    )


def _write_report(store: Store, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write a report and return a manifest row with its name, row count and distinct site count."""
    report = store.report(name).replace(build()).read()
    site_count = (
        F.count_distinct("site_id")
        if "site_id" in report.columns
        else F.lit(None).cast("long")
    )
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        site_count.alias("site_count"),
    )


def site_reports_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = DEFAULT_SITE,
    substation: str = DEFAULT_SUBSTATION,
) -> DataFrame:
    """Load sites, substations and zones once, write the five site reports, and return their manifest."""
    store = Store(spark, out_dir)
    sites, substations, zones = _load_site_layers(store, data_dir)
    builders = {
        "grid_pairs": partial(reports.grid_pairs, sites, substations),
        "nearest_substation": partial(reports.nearest_substation, sites, substations),
        "zone_conflicts": partial(reports.zone_conflicts, sites, zones),
        "named_pair_distance": partial(
            reports.named_pair_distance, sites, substations, site, substation
        ),
        "site_verdicts": partial(reports.site_verdicts, sites, substations, zones),
    }
    manifest_rows = run_in_parallel(
        spark,
        *(
            partial(_write_report, store, name, build)
            for name, build in builders.items()
        ),
    )
    return (
        store.report("manifest").replace(reduce(DataFrame.union, manifest_rows)).read()
    )


def boundary_reports_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the boundary files and write the feature count, each site's municipality, and the site count per name."""
    store = Store(spark, out_dir)
    sites = Layers(spark, data_dir).sites
    municipalities = _load_boundaries(store, data_dir)
    feature_count, site_municipalities = run_in_parallel(
        spark,
        lambda: store.report("boundary_count")
        .replace(reports.boundary_count(municipalities))
        .read(),
        lambda: store.report("site_municipality")
        .replace(reports.site_municipality(sites, municipalities))
        .read(),
    )
    site_counts = sort_globally(
        reports.count_sites_per_name(
            municipalities, site_municipalities.dropna(subset="gid")
        ),
        *reports.site_count_sort_order(),
    )
    report = store.report("sites_per_municipality").replace(site_counts).read()
    return report.withColumn("municipalities_loaded", feature_count.scalar())
