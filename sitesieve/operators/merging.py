"""Apply a change data capture (CDC) feed to keyed tables.

Every stored row records the ``changed_at`` and ``change_id`` that produced it (null for rows from the initial load),
and deletes are kept as tombstones marked ``is_deleted``. The latest version of a key wins, so changes can arrive out
of order, in any batches and more than once, and a stale change can never restore a deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_latest_rows, with_next_value
from sitesieve.sources.store import PartitionedTable

VERSION_COLUMNS = ["changed_at", "change_id"]
DELETE = "delete"


def to_initial_versions(df: DataFrame) -> DataFrame:
    """Convert rows to initial versions, which any change supersedes."""
    return df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
    )


def to_change_versions(changes: DataFrame) -> DataFrame:
    """Convert change feed rows to versions. Every ``op`` other than 'delete' carries the full new row."""
    return changes.withColumn("is_deleted", F.col("op") == DELETE).drop(
        "op", "received_at"
    )


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key, including tombstones."""
    return get_latest_rows(versions, [key], VERSION_COLUMNS)


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out versions marked as deleted."""
    return versions.where(~F.col("is_deleted"))


def get_newer_versions(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming version of each key, if it supersedes the key's single stored version."""
    current = stored.where(F.col("change_id").isNotNull()).select(
        key, F.struct(*VERSION_COLUMNS).alias("_held")
    )
    joined = get_latest_versions(incoming, key).join(current, key, "left")
    return joined.where(
        F.col("_held").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("_held"))
    ).drop("_held")


def upsert(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``stored`` with the rows of ``updates`` added, replacing any rows that have the same key."""
    unchanged = LookupTable(updates.select(key), [key]).join(
        stored, spread_by=(), how="left_anti"
    )
    return unchanged.unionByName(updates)


def upsert_stored_table(table: PartitionedTable, updates: DataFrame, key: str) -> None:
    """Upsert into a stored table, reading and rewriting only the partitions that ``updates`` affects."""
    if partitions := table.parts_of(updates):
        table.replace(upsert(table.read(partitions), updates, key), partitions)


def with_validity_period(versions: DataFrame, key: str) -> DataFrame:
    """Return the non-deleted versions with their validity period, from ``valid_from`` up to ``valid_to`` (SCD Type 2).

    A null bound is open-ended. If a key has several changes with the same timestamp, only the last is kept.
    """
    deduplicated = get_latest_rows(versions, [key, "changed_at"], ["change_id"])
    with_valid_to = with_next_value(deduplicated, key, "changed_at", "valid_to")
    return (
        drop_tombstones(with_valid_to)
        .withColumnRenamed("changed_at", "valid_from")
        .drop("is_deleted")
    )
