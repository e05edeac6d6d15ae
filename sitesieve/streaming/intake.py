"""Streaming validation of uploaded sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesieve.runtime import checkpoint
from sitesieve.sources.store import Store
from sitesieve.sources.tables import stream_table
from sitesieve.sources.uploads import (
    filter_accepted_uploads,
    validate_uploads,
    filter_rejected_uploads,
)
from sitesieve.streaming.feeds import (
    FILES_PER_BATCH,
    add_to_totals,
    process_available_batches,
)


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route incoming uploads to the point layer or the quarantine table, and return counts per upload ``batch_id``."""
    store = Store(spark, out_dir)
    layer_table = store.layer("upload_intake")
    quarantine_table = store.quarantine("upload_intake")
    totals_table = store.report("upload_tally")

    def route_batch(uploads: DataFrame, batch: int) -> None:
        validated_df = checkpoint(validate_uploads(uploads))
        layer_table.append(filter_accepted_uploads(validated_df), batch)
        quarantine_table.append(filter_rejected_uploads(validated_df), batch)
        counts = validated_df.groupBy("batch_id").agg(
            F.count("*").alias("uploads"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("refused"),
            F.count_if(F.col("wkt").isNull()).alias("without_geometry"),
        )
        add_to_totals(totals_table, counts, ["batch_id"], batch)

    process_available_batches(
        stream_table(spark, data_dir, "site_uploads", files_per_batch),
        store,
        "upload_intake",
        route_batch,
    )
    return totals_table.read()
