"""Joins between a point layer and spatial indexes.

An index keys its features by grid cell and expresses the exact predicate as a join condition. Each point lies in one
cell, so an inner, outer, semi or anti join on that cell is the corresponding spatial join: points are never
replicated, regrouped or self-joined. Small indexes are broadcast, so the points are not shuffled. For large indexes
the points are salted and shuffled once, and all indexes on the same grid reuse that shuffle.
"""

from __future__ import annotations

import copy
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import validate_lonlat
from sitesieve.functions.grids import Grid
from sitesieve.functions.values import coalesce_for_join
from sitesieve.operators.lookup import SALT_COLUMN, LookupTable, KeySalter

_JOIN_KEY_PREFIX = "_join"


class CellIndex:
    """A spatial index of features keyed by grid ``cell``.

    ``matches`` is the join predicate between a point and a row in its cell, and ``found`` defines the output columns
    that a match adds. Both may reference the numeric columns in ``prepared``, which are computed once per point. If
    the table has join keys besides ``cell``, ``also_equal`` gives the point-side expression for each.
    """

    def __init__(
        self,
        grid: Grid,
        table: LookupTable,
        matches: Column,
        found: Mapping[str, Column],
        prepared: Mapping[str, Column],
        also_equal: Mapping[str, Column] | None = None,
    ) -> None:
        self.grid = grid
        self.table = table
        self.matches = matches
        self.found = dict(found)
        self.prepared = {
            name: coalesce_for_join(value) for name, value in prepared.items()
        }
        self.also_equal = dict(also_equal or {})

    def suited_to(self, points: DataFrame, any_match: bool) -> CellIndex:
        """Return the index to use for these points, by default this one. ``any_match`` indicates an existence check."""
        return self

    @property
    def layout(self) -> str:
        """An identifier shared by indexes for which ``keyed`` produces the same join keys."""
        return "_".join([self.grid.name, *self.also_equal])

    def keyed(self, points: DataFrame, key: str) -> DataFrame:
        """Add the table's join key columns to the points."""
        return points.withColumns({"cell": self.grid.cell("geom"), **self.also_equal})

    def renamed(self, **new_names: str) -> CellIndex:
        """Return a copy with renamed output columns, so that the same points can be joined to the index twice."""
        index = copy.copy(self)
        index.found = {
            new_names.get(name, name): value for name, value in self.found.items()
        }
        return index


class Probe:
    """The point side of a chain of spatial joins. Each step returns a new probe; ``rows`` is the result.

    The ``key`` column is used to salt skewed cells, distributing their points across tasks. The points' column names
    must not collide with those that an index adds.
    """

    def __init__(self, points: DataFrame, key: str) -> None:
        self._points = self._rows = validate_lonlat(points)
        self.key = key
        self._salts: dict[str, KeySalter] = {}

    @property
    def rows(self) -> DataFrame:
        """The points with all joined columns, excluding the internal join keys."""
        return self._rows.drop(
            *(name for name in self._rows.columns if name.startswith(_JOIN_KEY_PREFIX))
        )

    def where(self, condition: Column | str) -> Probe:
        """Filter the rows by a condition."""
        return self._with_rows(self._rows.where(condition))

    def with_column(self, name: str, value: Column) -> Probe:
        """Add a column other than ``geom``."""
        return self._with_rows(self._rows.withColumn(name, value))

    def dealt(self, index: CellIndex, num_partitions: int) -> Probe:
        """Repartition the points ahead of a ``join`` to the index whose matches will then be grouped by point.

        This replaces the shuffle for the join or, if the index is broadcast, the shuffle for the grouping.
        """
        df, _, join_keys = self._sides(index)
        return self._with_rows(
            df.repartition(
                num_partitions,
                *([self.key] if index.table.is_small else join_keys.values()),
            )
        )

    def join(self, index: CellIndex, how: str = "inner") -> Probe:
        """Return one row per point and match. A "left" join keeps each unmatched point once, with nulls."""
        index = index.suited_to(self._points, any_match=False)
        df, table, join_keys = self._sides(index)
        joined = df.withColumns(index.prepared).join(
            table, _build_join_condition(join_keys) & index.matches, how
        )
        return self._with_rows(
            joined.select(*df.columns, *_alias_with_prefix(index.found))
        )

    def matched(self, index: CellIndex) -> Probe:
        """Keep the points that have a match."""
        return self._filtered(index, "left_semi")

    def unmatched(self, index: CellIndex) -> Probe:
        """Keep the points that have no match, including those without a location."""
        return self._filtered(index, "left_anti")

    def flag(self, name: str, index: CellIndex) -> Probe:
        """Add a non-null boolean column indicating whether each point has a match."""
        index = index.suited_to(self._points, any_match=True)
        df, table, join_keys = self._sides(index)
        has_match = table.where(
            _build_join_condition(join_keys, correlated=True) & index.matches
        ).exists()
        return self._with_rows(
            df.withColumns(index.prepared).select(*df.columns, has_match.alias(name))
        )

    def best(
        self,
        index: CellIndex,
        order_by: Sequence[str],
        how: str = "left",
        highest: bool = False,
    ) -> Probe:
        """Like ``join``, but keep only the lowest (or ``highest``) match by ``order_by``.

        ``order_by`` lists output columns of the index and must end with the feature key. An anti join within the cell
        drops the outranked matches, avoiding the shuffle that ranking would need. It short-circuits on the first
        better match, so an index with many matches per point should store them in random order.
        """
        index = index.suited_to(self._points, any_match=False)
        df, table, join_keys = self._sides(index)
        prepared = df.withColumns(index.prepared)
        joined = prepared.join(
            table, _build_join_condition(join_keys) & index.matches, how
        )
        candidates = joined.select(
            *prepared.columns, *_alias_with_prefix(index.found, "_own_")
        )
        sort_key = F.struct(*(F.col(f"_own_{name}").alias(name) for name in order_by))
        other_sort_key = F.struct(*(index.found[name].alias(name) for name in order_by))
        is_outranked = (other_sort_key[order_by[-1]] != sort_key[order_by[-1]]) & (
            other_sort_key > sort_key if highest else other_sort_key < sort_key
        )
        best_matches = candidates.join(
            table,
            _build_join_condition(join_keys) & is_outranked & index.matches,
            "left_anti",
        )
        found = {name: F.col(f"_own_{name}") for name in index.found}
        return self._with_rows(
            best_matches.select(*df.columns, *_alias_with_prefix(found))
        )

    def _filtered(self, index: CellIndex, how: str) -> Probe:
        index = index.suited_to(self._points, any_match=True)
        df, table, join_keys = self._sides(index)
        filtered = df.withColumns(index.prepared).join(
            table, _build_join_condition(join_keys) & index.matches, how
        )
        return self._with_rows(filtered.select(*df.columns))

    def _sides(self, index: CellIndex) -> tuple[DataFrame, DataFrame, dict[str, str]]:
        """Return the point and index sides of the join, and a mapping from index join keys to point columns.

        The points retain those columns so that Spark can reuse their partitioning for the next index on the same grid.
        """
        layout = f"{_JOIN_KEY_PREFIX}_{index.layout}"
        keyed_points = index.keyed(self._rows, self.key)
        table = index.table.rows
        index_keys = ["cell", *index.also_equal]
        if index.table.is_small:
            table = F.broadcast(table)
        else:
            layout += "_salted"
            if layout not in self._salts:
                self._salts[layout] = KeySalter(
                    index.keyed(self._points, self.key), index_keys
                )
            salter = self._salts[layout]
            keyed_points, table, index_keys = (
                salter.deal(keyed_points, [self.key]),
                salter.copy(table),
                [*index_keys, SALT_COLUMN],
            )
        join_keys = {key: f"{layout}_{key}" for key in index_keys}
        if join_keys["cell"] in self._rows.columns:
            return self._rows, table, join_keys
        return (
            keyed_points.select(
                *self._rows.columns,
                *(F.col(key).alias(join_keys[key]) for key in index_keys),
            ),
            table,
            join_keys,
        )

    def _with_rows(self, df: DataFrame) -> Probe:
        probe = copy.copy(self)
        probe._rows = df
        return probe


def _build_join_condition(
    join_keys: Mapping[str, str], correlated: bool = False
) -> Column:
    """Build the equi-join condition. With ``correlated``, the point columns are outer references for a subquery."""
    pairs = (
        (F.col(key), F.col(name).outer() if correlated else F.col(name))
        for key, name in join_keys.items()
    )
    return reduce(
        operator.and_, (index_key == point_key for index_key, point_key in pairs)
    )


def _alias_with_prefix(columns: Mapping[str, Column], prefix: str = "") -> list[Column]:
    return [value.alias(prefix + name) for name, value in columns.items()]
