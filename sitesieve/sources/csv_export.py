"""Lossless CSV round trips: nulls are written as empty fields and empty strings as a pair of quotes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV to a new directory. Reading the part files in name order preserves the row order."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by ``write_csv``, failing on any record that does not match the schema."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that won't occur in the data.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(folder)
