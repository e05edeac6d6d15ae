"""Screening verdicts and aggregate counts, updated incrementally from the site change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.values import MICROS_PER_HOUR, utc_date
from sitesieve.operators import merging
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.merging import DELETE, VERSION_COLUMNS
from sitesieve.operators.probing import Probe
from sitesieve.plans.changes import to_site_versions
from sitesieve.plans.screen import (
    SiteScreener,
    build_municipality_index,
    build_protected_land_index,
)
from sitesieve.runtime import checkpoint, run_in_parallel, spread
from sitesieve.sources.layers import Layers, point_layer
from sitesieve.sources.store import Store
from sitesieve.sources.tables import stream_table
from sitesieve.streaming.feeds import (
    FILES_PER_BATCH,
    add_to_totals,
    stream_deduplicated_site_changes,
    process_available_batches,
)


def stream_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Screen each incoming site edit against the stored layers, and return all verdicts so far."""
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    screener = SiteScreener(layers.substations, layers.zones, layers.municipalities)
    verdicts_table = store.report("edit_verdicts")

    def screen_batch(edits: DataFrame, batch: int) -> None:
        verdicts = screener.placed_verdicts(point_layer(edits), "change_id")
        verdicts_table.append(
            verdicts.select("change_id", "site_id", "changed_at", "gid", "verdict"),
            batch,
        )

    edits = stream_deduplicated_site_changes(store, data_dir, files_per_batch).where(
        F.col("op") != DELETE
    )
    process_available_batches(
        edits.drop("name", "tech"), store, "edit_verdicts", screen_batch
    )
    return verdicts_table.read()


def stream_municipality_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily site edit counts per municipality: total, on protected land, and received over an hour late."""
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    totals_table = store.report("daily_edits")
    zone_index, municipality_index = run_in_parallel(
        spark,
        lambda: build_protected_land_index(layers.zones),
        lambda: build_municipality_index(layers.municipalities),
    )

    def count_batch(changes: DataFrame, batch: int) -> None:
        enriched_df = (
            Probe(point_layer(changes), "change_id")
            .flag("in_zone", zone_index)
            .best(municipality_index, ["gid"])
            .rows
        )
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        counts = enriched_df.groupBy(
            utc_date("changed_at").alias("change_date"), "gid"
        ).agg(
            F.count("*").alias("changes"),
            F.count_if("in_zone").alias("protected_changes"),
            F.count_if(delay_micros > MICROS_PER_HOUR).alias("late_changes"),
        )
        add_to_totals(totals_table, counts, ["change_date", "gid"], batch)

    edits = stream_deduplicated_site_changes(store, data_dir, files_per_batch).where(
        F.col("op") != DELETE
    )
    process_available_batches(
        edits.drop("name", "tech"), store, "daily_edits", count_batch
    )
    return totals_table.read()


def stream_verdict_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the count of current sites per municipality and verdict as sites are inserted, updated and deleted.

    Each batch reads the buckets of the changed sites and screens only those sites. It appends their new state, adds
    it to the totals, and subtracts the superseded state.
    """
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    screener = SiteScreener(layers.substations, layers.zones, layers.municipalities)
    state_table = store.state("site_states").bucketed("site_id")
    totals_table = store.report("verdict_totals")

    def screen_versions(versions: DataFrame) -> DataFrame:
        return screener.placed_verdicts(versions).select(
            "site_id", *VERSION_COLUMNS, "is_deleted", "gid", "verdict"
        )

    def count_sites(sites: DataFrame, sign: int) -> DataFrame:
        return (
            merging.drop_tombstones(sites)
            .groupBy("gid", "verdict")
            .agg((sign * F.count("*")).alias("sites"))
        )

    def apply_changes(changes: DataFrame, batch: int) -> None:
        changed_sites = LookupTable(changes.select("site_id").distinct(), ["site_id"])
        state_history = changed_sites.join(
            state_table.read(
                state_table.parts_of(changed_sites.rows), before_batch=batch
            ),
            ["change_id"],
            "left_semi",
        )
        previous_states = checkpoint(
            merging.get_latest_versions(state_history, "site_id")
        )
        newer_versions = checkpoint(
            merging.get_newer_versions(
                previous_states, to_site_versions(changes), "site_id"
            )
        )
        new_states = checkpoint(screen_versions(spread(newer_versions, "site_id")))
        state_table.append(new_states, batch)
        superseded_states = previous_states.join(
            new_states.select("site_id"), "site_id", "left_semi"
        )
        add_to_totals(
            totals_table,
            count_sites(new_states, 1).union(count_sites(superseded_states, -1)),
            ["gid", "verdict"],
            batch,
        )

    if not state_table.exists():
        state_table.replace(screen_versions(merging.to_initial_versions(layers.sites)))
    if not totals_table.exists():
        totals_table.replace(count_sites(state_table.read(), 1))
    change_stream = stream_table(spark, data_dir, "site_changes", files_per_batch)
    process_available_batches(
        change_stream.drop("name", "tech"), store, "verdict_totals", apply_changes
    )
    return totals_table.read()
