"""Interpolated Kneser-Ney bigram models (Kneser and Ney 1995) for two text classes, stored as lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.lookup import LookupTable

LABELS = (0, 1)
DISCOUNT = 0.75


def _per_class(*expressions: str) -> list[Column]:
    return [
        F.expr(expression.format(label=label))
        for expression in expressions
        for label in LABELS
    ]


def _interpolated_probability(
    count: Column, total: Column, distinct_count: Column, lower_order: Column
) -> Column:
    """Apply absolute discounting to ``count / total`` and interpolate with the lower-order probability."""
    mass = (
        F.greatest(count - DISCOUNT, F.lit(0.0))
        + DISCOUNT * distinct_count * lower_order
    )
    return F.coalesce(F.try_divide(mass, total), lower_order)


class KneserNey:
    """A bigram model per class that backs off to the class's continuation counts, then to those of both classes.

    Counts are stored as rows, and symbols may have any type. ``bigram_shards`` stores corpus-scale counts far more
    compactly.
    """

    def __init__(self, counts: DataFrame, symbol_count: int | None = None) -> None:
        """Build the model from ``counts`` (``label``, ``context``, ``symbol``, ``uses``), summing duplicate keys.

        ``symbol_count`` is the vocabulary size. It defaults to the number of observed symbols plus one for all
        out-of-vocabulary symbols.
        """
        bigram_aggs = _per_class("sum(if(label = {label}, uses, 0)) AS uses_{label}")
        self._pairs = LookupTable(
            counts.groupBy("context", "symbol").agg(*bigram_aggs), ["context", "symbol"]
        )
        context_aggs = _per_class(
            "sum(uses_{label}) AS total_{label}",
            "count_if(uses_{label} > 0) AS followers_{label}",
        )
        self._contexts = LookupTable(
            self._pairs.rows.groupBy("context").agg(*context_aggs), ["context"]
        )

        continuation_aggs = _per_class("count_if(uses_{label} > 0) AS contexts_{label}")
        symbols = self._pairs.rows.groupBy("symbol").agg(*continuation_aggs)
        levels = (*LABELS, "both")
        self.symbols = LookupTable(
            symbols.withColumn(
                "contexts_both", F.col("contexts_0") + F.col("contexts_1")
            ),
            ["symbol"],
            **{f"total_{level}": F.sum(f"contexts_{level}") for level in levels},
            **{
                f"kinds_{level}": F.count_if(F.col(f"contexts_{level}") > 0)
                for level in levels
            },
        )
        self._uniform = 1 / (symbol_count or self.measure("kinds_both") + 1)

    def measure(self, name: str) -> int:
        """Return the distinct count of bigrams (``total_``) or symbols (``kinds_``) for ``0``, ``1`` or ``both``."""
        return self.symbols.measures[name] or 0

    def with_probabilities(
        self, bigrams: DataFrame, salt_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``probability_0`` and ``probability_1``, the per-label probability of ``symbol`` given ``context``.

        If the join keys are skewed, pass ``salt_columns`` that distinguish rows sharing a symbol or context.
        """
        joined = bigrams
        for table in (self._pairs, self._contexts, self.symbols):
            joined = table.join(joined, salt_columns, "left")
        return joined.select(*bigrams.columns, *map(self._probability, LABELS))

    def _unigram(self, label: int) -> Column:
        return self._continuation(
            label, self._continuation("both", F.lit(self._uniform))
        )

    def _probability(self, label: int) -> Column:
        counts = (F.col(f"{name}_{label}") for name in ("uses", "total", "followers"))
        return _interpolated_probability(*counts, self._unigram(label)).alias(
            f"probability_{label}"
        )

    def _continuation(self, level: int | str, lower_order: Column) -> Column:
        total, distinct_count = (
            F.lit(self.measure(f"{name}_{level}")) for name in ("total", "kinds")
        )
        return _interpolated_probability(
            F.col(f"contexts_{level}"), total, distinct_count, lower_order
        )
