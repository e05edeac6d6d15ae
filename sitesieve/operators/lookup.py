"""The equi-join used by every spatial operator: broadcast if the table's measured size is small, salted otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sitesieve.functions.levels import COARSEST_LEVEL, FINEST_LEVEL, level_of_cell
from sitesieve.runtime import checkpoint_with_metrics

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = "spark.sitesieve.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.sitesieve.hotKeyRows"
_CONF_DEFAULTS = {BROADCAST_BYTES_CONF: 128 * 2**20, HOT_KEY_ROWS_CONF: 20_000}

# Approximate cap on the total number of salt buckets, which also bounds the number of hot keys.
_MAX_SALT_BUCKETS = 100_000
SALT_COLUMN = "_salt"
# Rows with above-typical join fan-out get a higher weight, capped so buckets stay large enough to justify replication.
_TYPICAL_MATCHES_PER_ROW = 64
_MAX_WEIGHT = 100


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))


def _estimate_value_bytes(value: str, dtype: DataType) -> int | str:
    """Estimate a value's in-memory size in bytes: an int for fixed-width types, otherwise a SQL expression."""
    if isinstance(dtype, StructType):
        sizes = [
            16,
            *(
                _estimate_value_bytes(
                    f"{value}.`{field.name}`".lstrip("."), field.dataType
                )
                for field in dtype
            ),
        ]
        return (
            sum(sizes)
            if all(isinstance(size, int) for size in sizes)
            else " + ".join(map(str, sizes))
        )
    if isinstance(dtype, ArrayType):
        element_bytes = _estimate_value_bytes("item", dtype.elementType)
        if isinstance(element_bytes, int):
            return f"24 + {element_bytes}L * coalesce(array_size({value}), 0)"
        return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_bytes}), 0)"
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    return 8


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.expr(f"coalesce(sum({_estimate_value_bytes('', df.schema)}), 0)")


class KeySalter:
    """Adds an extra join key, ``SALT_COLUMN``, to split keys with too many ``probe`` rows for one task into buckets.

    For joins with high fan-out, ``weight`` is the number of ordinary rows that each probe row counts as.
    If the other side of the join is passed as ``table``, each key is also weighted by its row count there.
    """

    def __init__(
        self,
        probe: DataFrame,
        keys: Sequence[str],
        weight: int = 1,
        table: DataFrame | None = None,
    ) -> None:
        self._keys = list(keys)
        threshold = max(_get_int_conf(probe, HOT_KEY_ROWS_CONF) // weight, weight)
        key_rows = probe.select(*keys, F.lit(True).alias("_is_probe"))
        if table is not None:
            key_rows = key_rows.union(table.select(*keys, F.lit(False)))
        weight_sql = f"least(greatest(count_if(NOT _is_probe) / {_TYPICAL_MATCHES_PER_ROW}, 1), {_MAX_WEIGHT}, {threshold})"
        key_loads = key_rows.groupBy(*keys).agg(
            F.expr(f"count_if(_is_probe) * {weight_sql} AS _load")
        )
        load = F.col("_load")
        candidates, metrics = checkpoint_with_metrics(
            key_loads.where(load > threshold), total=F.sum(load)
        )
        bucket_size = max(threshold, (metrics["total"] or 0) / _MAX_SALT_BUCKETS)
        hot_keys = candidates.where(load > bucket_size).select(
            *keys, F.ceil(load / bucket_size).alias("_slices")
        )
        self._hot = F.broadcast(hot_keys)

    def deal(self, probe: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a salt bucket by hashing ``spread_by``. Null keys never match, so they can take any salt."""
        row_hash = F.xxhash64(*spread_by)
        salt = F.when(F.isnull(self._keys[0]), row_hash).otherwise(
            F.pmod(row_hash, F.col("_slices"))
        )
        return self._with_slices(probe).withColumn(SALT_COLUMN, salt).drop("_slices")

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row of the other side of the join once per salt bucket of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return (
            self._with_slices(table)
            .withColumn(SALT_COLUMN, salts)
            .drop("_slices")
            .hint("merge")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(self._hot, self._keys, "left").withColumn(
            "_slices", F.coalesce("_slices", F.lit(1))
        )


def _salted_join(
    probe: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salter = KeySalter(probe, keys, table=table)
    return (
        salter.deal(probe, spread_by)
        .join(salter.copy(table), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


class LookupTable:
    """A table that is checkpointed and sized in one pass, then joined to any number of large tables on ``keys``.

    Both steps are skipped if the rows are fixed-width and ``max_rows`` shows that the table is small enough to
    broadcast. Extra aggregates can be passed as keyword arguments; their values are stored in ``measures``.
    """

    _LIMIT_DIVISOR = 1

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        **measures: Column,
    ) -> None:
        self.rows = df
        self.keys = list(keys)
        self.measures = {}
        broadcast_limit = _get_int_conf(df, BROADCAST_BYTES_CONF) // self._LIMIT_DIVISOR
        row_bytes = _estimate_value_bytes("", df.schema)
        self.is_small = (
            max_rows is not None
            and isinstance(row_bytes, int)
            and max_rows * row_bytes <= broadcast_limit
        )
        if measures or not self.is_small:
            self.rows, self.measures = checkpoint_with_metrics(
                df, bytes=_estimate_total_bytes(df), **measures
            )
            self.is_small = self.measures["bytes"] <= broadcast_limit

    def where(self, condition: Column | str) -> LookupTable:
        """Return a filtered copy. Its size is not re-estimated, so it keeps the full table's join strategy."""
        filtered = copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def renamed(self, mapping: dict[str, str]) -> LookupTable:
        """Return a copy with columns and join keys renamed according to ``mapping``."""
        result = copy(self)
        result.rows = self.rows.toDF(
            *(mapping.get(name, name) for name in self.rows.columns)
        )
        result.keys = [mapping.get(key, key) for key in self.keys]
        return result

    def join(
        self, probe: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``probe``, as the left side, to the table.

        A table within the broadcast limit is broadcast, so ``probe`` is not shuffled. A larger one uses a sort-merge
        join, with hot keys salted across several tasks by a hash of ``spread_by``. ``spread_by`` may be empty if
        the join keys are unique in ``probe``.
        """
        if self.is_small:
            return probe.join(F.broadcast(self.rows), self.keys, how)
        if not spread_by:
            return probe.join(self.rows.hint("merge"), self.keys, how)
        return _salted_join(probe, self.rows, self.keys, spread_by, how)


class LargeLookupTable(LookupTable):
    """A ``LookupTable`` with about as many rows as the tables it is joined to, such as one row per graph node.

    Broadcasting would collect on the driver much of the data it avoids shuffling, for every join of every
    iteration. The table is therefore only broadcast if it is far below the usual limit.
    """

    _LIMIT_DIVISOR = 16


class CellLookupTable:
    """A lookup table keyed on a square-grid ``cell`` at any ``_level``, and on the ``by`` columns.

    Probe rows are repeated once per level, but most levels hold little data. Each level is therefore sized
    separately: as many as fit within the limit are broadcast, and probe rows are shuffled only for the rest.
    """

    def __init__(self, df: DataFrame, by: Sequence[str] = ()) -> None:
        row_bytes = F.expr(str(_estimate_value_bytes("", df.schema)))
        levels = range(COARSEST_LEVEL, FINEST_LEVEL + 1)
        bytes_per_level = {
            str(level): F.sum(F.when(F.col("_level") == level, row_bytes))
            for level in levels
        }
        self._keys = ["cell", *by]
        self.rows, metrics = checkpoint_with_metrics(df, **bytes_per_level)
        sizes = {int(level): size for level, size in metrics.items() if size}
        self.levels = sorted(sizes)
        levels_by_size = sorted(sizes, key=sizes.get)
        broadcast_limit = _get_int_conf(df, BROADCAST_BYTES_CONF)
        running_totals = accumulate(map(sizes.get, levels_by_size))
        self._heavy_levels = [
            level
            for level, total in zip(levels_by_size, running_totals)
            if total > broadcast_limit
        ]

    def join(self, probe: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Inner join ``probe`` to the table; see ``LookupTable.join``."""
        if not self._heavy_levels:
            return probe.join(F.broadcast(self.rows), self._keys)
        is_heavy = level_of_cell("cell").isin(self._heavy_levels)
        shuffled = _salted_join(
            probe.where(is_heavy),
            self.rows.where(is_heavy),
            self._keys,
            spread_by,
            "inner",
        )
        if len(self._heavy_levels) == len(self.levels):
            return shuffled
        return shuffled.unionByName(
            probe.join(F.broadcast(self.rows.where(~is_heavy)), self._keys)
        )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], key: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. ``group_cols`` must be non-null. Unlike a window, this handles skew."""
    aggregated = df.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return LargeLookupTable(aggregated, group_cols).join(df, [key])
