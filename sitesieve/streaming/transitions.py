"""A log of sites entering and exiting protected zones that stays correct when edits arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.operators import merging
from sitesieve.operators.containment import PolygonIndex
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.merging import VERSION_COLUMNS
from sitesieve.operators.ordering import get_latest_rows, with_next_value
from sitesieve.plans.changes import to_site_versions
from sitesieve.plans.screen import build_zone_index
from sitesieve.runtime import checkpoint
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store
from sitesieve.streaming.feeds import (
    FILES_PER_BATCH,
    stream_deduplicated_site_changes,
    process_available_batches,
)

_LOG_ENTRY_KEYS = ["change_id", "zone_id", "site_id", "changed_at"]
_LOG_SCHEMA = "change_id long, zone_id long, site_id long, changed_at timestamp, movement string, batch int"


def _join_zone_memberships(
    versions: DataFrame, key: str, zone_index: PolygonIndex
) -> DataFrame:
    """Left join site versions to their containing zones. A deleted or unmatched version gets a null ``zone_id``."""
    points_df = versions.withColumn("geom", F.when(~F.col("is_deleted"), F.col("geom")))
    return zone_index.containing(points_df, key, "left").select(
        "site_id", *VERSION_COLUMNS, "zone_id"
    )


def _compute_transitions(memberships: DataFrame) -> DataFrame:
    """Derive enter and exit events from each site's complete history, as returned by ``_join_zone_memberships``.

    A zone membership counts +1 at its own change and -1 at the site's next change; a nonzero sum is a transition.
    """
    versioned_df = memberships.select(
        "site_id", F.struct(*VERSION_COLUMNS).alias("version"), "zone_id"
    )
    next_versions = with_next_value(
        versioned_df.drop("zone_id").distinct(), "site_id", "version", "next"
    )
    intervals = versioned_df.dropna(subset="zone_id").join(
        next_versions, ["site_id", "version"]
    )
    endpoints = intervals.selectExpr(
        "site_id", "zone_id", "stack(2, version, 1, next, -1) AS (moment, step)"
    )
    deltas = endpoints.select("*", "moment.*").dropna(subset="change_id")
    net_deltas = (
        deltas.groupBy(*_LOG_ENTRY_KEYS)
        .agg(F.sum("step").alias("net"))
        .where(F.col("net") != 0)
    )
    return net_deltas.select(
        *_LOG_ENTRY_KEYS,
        F.when(F.col("net") > 0, "enter").otherwise("exit").alias("movement"),
    )


def get_current_entries(log_df: DataFrame) -> DataFrame:
    """Return the log with its corrections applied. A correction with a null ``movement`` retracts an entry."""
    return (
        get_latest_rows(log_df, ["change_id", "zone_id"], ["batch"])
        .dropna(subset="movement")
        .select(*_LOG_ENTRY_KEYS, "movement")
    )


def stream_zone_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Log each time an edited site enters or exits a protected zone, and return the current log.

    Each batch reads the buckets of the changed sites, recomputes their transitions, and appends the differences.
    """
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    zone_index = build_zone_index(layers.zones)
    history_table = store.state("site_whereabouts").bucketed("site_id")
    log_table = store.report("zone_transitions").bucketed("site_id")

    def reconcile_log(changes: DataFrame, batch: int) -> None:
        history_table.append(
            _join_zone_memberships(to_site_versions(changes), "change_id", zone_index),
            batch,
        )
        changed_sites = LookupTable(changes.select("site_id").distinct(), ["site_id"])
        recomputed_df = _compute_transitions(
            checkpoint(
                changed_sites.join(
                    history_table.read(history_table.parts_of(changed_sites.rows)),
                    ["change_id"],
                )
            )
        )
        logged_df = get_current_entries(
            changed_sites.join(
                log_table.read(
                    log_table.parts_of(changed_sites.rows), before_batch=batch
                ),
                ["change_id"],
            )
        )
        joined_df = recomputed_df.join(
            logged_df.withColumnRenamed("movement", "logged"), _LOG_ENTRY_KEYS, "full"
        )
        corrections = joined_df.where(~F.col("movement").eqNullSafe(F.col("logged")))
        log_table.append(
            corrections.select(
                *_LOG_ENTRY_KEYS, "movement", F.lit(batch).alias("batch")
            ),
            batch,
        )

    if not history_table.exists():
        initial_memberships = zone_index.containing(
            merging.to_initial_versions(layers.sites), "site_id"
        )
        history_table.replace(
            initial_memberships.select("site_id", *VERSION_COLUMNS, "zone_id")
        )
    if not log_table.exists():
        log_table.replace(spark.createDataFrame([], _LOG_SCHEMA).limit(0))
    change_stream = stream_deduplicated_site_changes(store, data_dir, files_per_batch)
    process_available_batches(
        change_stream.drop("name", "tech"), store, "zone_transitions", reconcile_log
    )
    return get_current_entries(log_table.read())
