"""Detection of competing claims: different sites placed at about the same location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.functions.geodesy import is_within, position_columns, short_geodesic
from sitesieve.functions.geometry import attributes, mapped
from sitesieve.functions.grids import SurfaceGrid
from sitesieve.functions.values import MICROS_PER_HOUR
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.merging import DELETE
from sitesieve.runtime import checkpoint_with_count
from sitesieve.sources.layers import point_layer
from sitesieve.sources.store import Store
from sitesieve.streaming.feeds import (
    FILES_PER_BATCH,
    stream_deduplicated_site_changes,
    process_available_batches,
)

_BUCKET_KEYS = ["cell", "period"]
_HOT_SITE_CLAIM_THRESHOLD = 64
_PARTITION_PERIOD_MICROS = 72 * MICROS_PER_HOUR


def _join_candidate_pairs(probe_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Join each probe claim to the candidate claims from other sites in the same bucket.

    To handle skew, a site with many claims in one bucket gets its own salt (``lane``) there, which only other sites
    probe. A hot site's claims are therefore never paired with each other.
    """
    claim_counts = candidates_df.groupBy(
        *_BUCKET_KEYS, F.col("rival_site_id").alias("busy_site")
    ).count()
    hot_sites = claim_counts.where(F.col("count") > _HOT_SITE_CLAIM_THRESHOLD).select(
        *_BUCKET_KEYS, "busy_site"
    )
    hot_sites, hot_site_count = checkpoint_with_count(
        hot_sites.withColumn("lane", F.monotonically_increasing_id() + 1)
    )

    salt_lookup = LookupTable(
        hot_sites.withColumnRenamed("busy_site", "rival_site_id"),
        [*_BUCKET_KEYS, "rival_site_id"],
        hot_site_count,
    )
    salted_candidates = salt_lookup.join(
        candidates_df, ["rival_change_id"], "left"
    ).fillna({"lane": 0})
    hot_site_probes = (
        LookupTable(hot_sites, _BUCKET_KEYS, hot_site_count)
        .join(probe_df, ["change_id"])
        .where("busy_site != site_id")
    )
    salted_probes = probe_df.withColumn("lane", F.lit(0)).unionByName(
        hot_site_probes.drop("busy_site")
    )
    return (
        LookupTable(salted_candidates, [*_BUCKET_KEYS, "lane"])
        .join(salted_probes, ["change_id"])
        .where("site_id != rival_site_id")
    )


def find_competing_pairs(
    new_claims: DataFrame,
    existing_claims: DataFrame,
    radius_m: float,
    window_micros: int,
) -> DataFrame:
    """Return pairs of claims by different sites that are close in space and time and include at least one new claim.

    A claim has ``change_id``, ``site_id``, ``micros`` and a point. Claims are joined on grid cell and time bucket.
    """
    grid = SurfaceGrid(max(4 * radius_m, 1.0))
    period_micros = max(4 * window_micros, 1)
    micros = F.col("micros")
    periods = F.sequence(
        *(
            F.floor((micros + offset) / period_micros)
            for offset in (-window_micros, window_micros)
        )
    )
    probe_df = grid.cover(
        new_claims.withColumns(position_columns("geom", "own")), radius_m
    )
    all_claims = new_claims.withColumn("is_fresh", F.lit(True)).unionByName(
        existing_claims.withColumn("is_fresh", F.lit(False))
    )
    candidates_df = all_claims.select(
        grid.cell("geom").alias("cell"),
        F.floor(micros / period_micros).alias("period"),
        *(F.col(name).alias(f"rival_{name}") for name in attributes(all_claims)),
        *(
            column.alias(name)
            for name, column in position_columns("geom", "rival").items()
        ),
    )
    has_lower_id = F.col("change_id") < F.col("rival_change_id")
    return (
        _join_candidate_pairs(
            probe_df.withColumn("period", F.explode(periods)), candidates_df
        )
        .where(has_lower_id | ~F.col("rival_is_fresh"))
        .where(
            (F.abs(micros - F.col("rival_micros")) <= window_micros)
            & is_within("own", "rival", radius_m)
        )
        .select(
            F.least("change_id", "rival_change_id").alias("change_a"),
            F.greatest("change_id", "rival_change_id").alias("change_b"),
            F.when(has_lower_id, F.col("site_id"))
            .otherwise(F.col("rival_site_id"))
            .alias("site_a"),
            F.when(has_lower_id, F.col("rival_site_id"))
            .otherwise(F.col("site_id"))
            .alias("site_b"),
            short_geodesic("own", "rival").alias("distance_m"),
        )
    )


def stream_competing_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    radius_m: float = 50.0,
    window_hours: int = 24,
) -> DataFrame:
    """Log each pair of edits to different sites within ``radius_m`` and ``window_hours``, and return the full log."""
    store = Store(spark, out_dir)
    window_micros = window_hours * MICROS_PER_HOUR
    claims_table = store.state("claims").partitioned(
        f"floor(micros / {_PARTITION_PERIOD_MICROS})"
    )
    log_table = store.report("competing_claims")

    def match_batch(edits: DataFrame, batch: int) -> None:
        new_claims = mapped(point_layer(edits))
        if not claims_table.exists():
            claims_table.replace(new_claims.limit(0))
        # Read only the partitions around each claim's timestamp, so a late claim does not pull in those in between.
        window_periods = F.sequence(
            *(
                F.floor((F.col("micros") + offset) / _PARTITION_PERIOD_MICROS)
                for offset in (-window_micros, window_micros)
            )
        )
        existing_claims = claims_table.read(
            {
                period
                for (period,) in new_claims.select(F.explode(window_periods))
                .distinct()
                .collect()
            },
            batch,
        )
        log_table.append(
            find_competing_pairs(new_claims, existing_claims, radius_m, window_micros),
            batch,
        )
        claims_table.append(new_claims, batch)

    edits = stream_deduplicated_site_changes(store, data_dir, files_per_batch).where(
        F.col("op") != DELETE
    )
    claims_stream = edits.select(
        "change_id",
        "site_id",
        F.unix_micros("changed_at").alias("micros"),
        "lon",
        "lat",
    )
    process_available_batches(claims_stream, store, "competing_claims", match_batch)
    return log_table.read()
