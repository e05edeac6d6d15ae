"""Ranking, row numbering and ordering helpers that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesieve.runtime import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def top_rows(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    For a count of up to 1000, Spark also applies the limit before the shuffle, which mitigates skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= count)


def get_first_rows(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by ``version_columns``, treating a null version as the oldest."""
    return get_first_rows(
        df, keys, [F.col(name).desc_nulls_last() for name in version_columns]
    )


def range_partition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition the rows in ascending key order, with nulls last."""
    return df.repartitionByRange(*map(F.asc_nulls_last, keys))


def sort_within_partitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort each partition. Key expressions become columns first so Spark does not re-evaluate them per comparison."""
    computed_keys = {
        f"_key{i}": key for i, key in enumerate(keys) if not isinstance(key, str)
    }
    sort_columns = [
        key if isinstance(key, str) else f"_key{i}" for i, key in enumerate(keys)
    ]
    return (
        df.withColumns(computed_keys)
        .sortWithinPartitions(*map(F.asc_nulls_last, sort_columns))
        .drop(*computed_keys)
    )


def sort_globally(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort ascending with nulls last. Computed keys are not included in the shuffle."""
    return sort_within_partitions(range_partition(df, *keys), *keys)


def with_unique_id(df: DataFrame, output_column: str) -> DataFrame:
    """Add an arbitrary unique ID to each row, and checkpoint the result so the IDs stay stable."""
    return checkpoint(df.withColumn(output_column, F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Sort the rows with ``sort_globally`` and number them consecutively from ``start``. The result stays sorted.

    Each range partition numbers its own rows; only one count per partition is collected to the driver.
    """
    sorted_df = with_unique_id(sort_globally(df, *order_by), output_column)
    partition_id = F.shiftright(output_column, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<long>")
    return sorted_df.withColumn(
        output_column,
        offset_array[partition_id] + F.col(output_column) % 2**_POSITION_BITS,
    )


def with_next_value(
    df: DataFrame, key: str, order_column: str, output_column: str
) -> DataFrame:
    """Add the next value of ``order_column`` within each ``key``, like ``lead``. Nulls sort first.

    A window would process each group in a single task. A self-join on row numbers distributes groups of any size.
    """
    numbered = with_row_number(
        df, "_position", [key, F.isnotnull(order_column), order_column]
    )
    shifted = numbered.select(
        key,
        (F.col("_position") - 1).alias("_position"),
        F.col(order_column).alias(output_column),
    )
    return numbered.join(shifted, [key, "_position"], "left").drop("_position")


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` contains duplicates or nulls."""
    violation = (
        df.groupBy(key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation:
        raise ValueError(
            f"{key} must be unique and not null: {violation[key]} occurs {violation['count']} time(s)"
        )
