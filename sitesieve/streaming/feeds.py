"""Shared helpers for the streaming jobs.

A job processes the files currently available in its feed and then stops; rerun it with the same ``out_dir`` to
pick up new ones. Spark replays an interrupted batch, and every stored table skips a batch that it has already
committed, so no row is lost or duplicated. There are no watermarks, because late rows must be processed however
late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.runtime import checkpoint, spread
from sitesieve.sources.store import Store, StoredTable
from sitesieve.sources.tables import stream_table

FILES_PER_BATCH = 1000


def stream_deduplicated_site_changes(
    store: Store, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream site edits, deduplicated by ``change_id``. Spark's state store retains one key per change."""
    return stream_table(
        store.spark, data_dir, "site_changes", files_per_batch
    ).dropDuplicates(["change_id"])


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` with each currently available micro-batch and its batch number.

    If the feed has never had a file, it is called once with an empty DataFrame so that the job's tables are created.
    """

    def checkpoint_and_process(batch_df: DataFrame, epoch_id: int) -> None:
        batch_fn(spread(checkpoint(batch_df), batch_df.columns[0]), epoch_id + 1)

    writer = stream.writeStream.foreachBatch(checkpoint_and_process).trigger(
        availableNow=True
    )
    query = writer.option("checkpointLocation", f"{store.path}/streams/{name}").start()
    query.awaitTermination()
    offsets = [
        source.endOffset
        for progress in query.recentProgress
        for source in progress.sources
    ]
    if all(offset in (None, "None") for offset in offsets):
        batch_fn(store.spark.createDataFrame([], stream.schema), 0)


def add_to_totals(
    table: StoredTable, increments: DataFrame, keys: Sequence[str], batch: int
) -> None:
    """Add a batch's counts to a table of running totals, dropping rows whose first count column sums to 0."""
    count_columns = [name for name in increments.columns if name not in keys]
    combined_df = table.read_or_empty(increments, before_batch=batch).unionByName(
        increments
    )
    totals = combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    table.replace(totals.where(F.col(count_columns[0]) != 0), batch)
