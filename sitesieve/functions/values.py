"""Numeric, string and timestamp column helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# A double has about 15 significant digits, so a value within this relative tolerance of a half is treated as a tie.
_ROUNDING_TOLERANCE = 2e-15


def round_half_away(value: Column, places: int) -> Column:
    """Round a finite double half away from zero with decimal semantics, e.g. 1.005 to two places is 1.01."""
    scale = 10.0**places
    return (
        F.signum(value)
        * F.floor(F.abs(value) * (scale * (1 + _ROUNDING_TOLERANCE)) + 0.5)
        / scale
    )


def to_kilometres(metres: Column) -> Column:
    """Convert metres to kilometres, rounded to the one decimal place used in reports."""
    return round_half_away(metres / 1000.0, 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_technology(tech: Column | str) -> Column:
    """Normalize a site's technology for reporting, defaulting to ``unknown``."""
    return F.coalesce(normalize_text(tech), F.lit("unknown"))


def case_insensitive_sort_keys(col_name: str) -> list[Column | str]:
    """Return keys that sort a column case-insensitively, breaking ties on the original value."""
    return [F.lower(col_name), col_name]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def fill_null_counts(*count_cols: str) -> list[Column]:
    """Replace nulls with 0 in count columns from the nullable side of an outer join."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in count_cols]


def coalesce_for_join(value: Column, default: int = 0) -> Column:
    """Make a numeric expression non-nullable for use in a join condition, replacing null with ``default``.

    Catalyst copies a nullable value's entire expression into a filter before the join. That can make the generated
    code too large for the JVM to compile, and the join ten times slower.
    """
    return F.coalesce(value, F.lit(default))


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
