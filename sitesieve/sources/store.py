"""Versioned storage for job output.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates rows when a
job is rerun. Here every write goes to a new numbered folder under the table's path and is committed only once
Spark has written its ``_SUCCESS`` marker there. Writes are atomic: an interruption leaves the table in either its
old or its new state. Nothing is ever deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitesieve.runtime import new_output_dir, get_shuffle_partitions
from sitesieve.sources.files import StoragePath

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(full|more)(?:-batch(\d+))?")
_PARTITION_COLUMN = "stored_part"
# A partition that spans this many folders is compacted into one on the next append.
_MAX_FOLDERS_PER_PARTITION = 16


class _Commit(NamedTuple):
    number: int
    is_full: bool
    batch: int
    name: str


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class _VersionedTable:
    """Base class for tables stored as one numbered folder per commit.

    A streaming job passes its ``batch`` number with each write. A batch that is already committed is
    skipped, which makes replays after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return next(self._completed(), None) is not None

    def _write(
        self, write_mode: str, batch: int | None, write_fn: Callable[[str], None]
    ) -> None:
        latest_commit = next(self._completed(), None)
        if batch is None or latest_commit is None or latest_commit.batch < batch:
            version = max((commit.number for commit in self._started()), default=0) + 1
            write_fn(
                f"{self.path}/{version:08d}-{write_mode}"
                + ("" if batch is None else f"-batch{batch}")
            )

    def _completed(self, before_batch: int | None = None) -> Iterator[_Commit]:
        """Yield the commits that have a ``_SUCCESS`` marker, newest first."""
        for commit in sorted(self._started(), reverse=True):
            if (before_batch is None or commit.batch < before_batch) and self._at(
                f"{commit.name}/_SUCCESS"
            ).exists():
                yield commit

    def _started(self) -> list[_Commit]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._at("").names())
        )
        return [
            _Commit(int(match[1]), match[2] == "full", int(match[3] or -1), match[0])
            for match in matches
        ]

    def _at(self, relative_path: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{relative_path}")


class StoredTable(_VersionedTable):
    """A table with atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        super().__init__(spark, path)
        self._schema = schema

    def folders(self, before_batch: int | None = None) -> list[str]:
        """Return the folders that make up the table, oldest first. Earlier folders can be archived or removed."""
        paths = []
        for commit in self._completed(before_batch):
            paths.append(f"{self.path}/{commit.name}")
            if commit.is_full:
                break
        return paths[::-1]

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the table. With ``before_batch``, read the snapshot from before that batch wrote anything."""
        folders = self.folders(before_batch)
        if not folders:
            raise FileNotFoundError(f"no completed write under {self.path}")
        return self._spark.read.load(folders, "parquet", self._schema)

    def read_or_empty(
        self, template_df: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if there are no commits."""
        return (
            self.read(before_batch)
            if self.folders(before_batch)
            else template_df.limit(0)
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> StoredTable:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        self._schema = df.schema
        self._write("full", batch, _writer_with_success_marker(df).parquet)
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> StoredTable:
        """Append ``df`` without modifying the files of earlier commits."""
        self._schema = df.schema
        self._write("more", batch, _writer_with_success_marker(df).parquet)
        return self

    def partitioned(self, part: str) -> PartitionedTable:
        """Return the table at this path, partitioned by ``part``, a low-cardinality integer SQL expression."""
        return PartitionedTable(self._spark, self.path, part)

    def bucketed(self, key: str) -> PartitionedTable:
        """Return the table hash-partitioned by ``key``, with one bucket per shuffle partition of its first writer."""
        return self.partitioned(
            f"pmod(xxhash64({key}), {get_shuffle_partitions(self._spark)})"
        )


class PartitionedTable(_VersionedTable):
    """A table whose partitions are read and rewritten independently, so small batches stay cheap at any table size.

    Each commit has a manifest listing the earlier folders that are still in use. The latest commit alone therefore
    locates every partition, and multi-partition updates are atomic. The partitioning is fixed at table creation.
    """

    def __init__(self, spark: SparkSession, path: str, part: str) -> None:
        super().__init__(spark, path)
        self._part = self._contents()["part"] or part

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` map to. It must have the partition expression's columns."""
        return {
            partition for (partition,) in df.selectExpr(self._part).distinct().collect()
        }

    def read(
        self, parts: Collection[int] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all. With ``before_batch``, read the snapshot from before that batch."""
        manifest = self._contents(before_batch)
        if manifest["schema"] is None:
            raise FileNotFoundError(f"no completed write under {self.path}")
        selected_folders = [
            (part, name)
            for part, name in manifest["folders"]
            if parts is None or part in parts
        ]
        schema = StructType.fromJson(manifest["schema"])
        if not selected_folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.load(
            [
                f"{self.path}/{name}/{_PARTITION_COLUMN}={part}"
                for part, name in selected_folders
            ],
            "parquet",
            schema,
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        batch: int | None = None,
    ) -> None:
        """Drop the given partitions, or all, and add ``df``, which may be derived from the current contents."""
        retained_folders = [
            (part, name)
            for part, name in self._contents()["folders"]
            if parts is not None and part not in parts
        ]

        def write_commit(folder: str) -> None:
            manifest = {
                "part": self._part,
                "schema": df.schema.toNullable().jsonValue(),
                "folders": retained_folders,
            }
            StoragePath(self._spark, f"{folder}.json").write_text(json.dumps(manifest))
            # Rebalancing keeps the file count per partition low while still splitting a large partition across tasks.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, F.expr(self._part)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            _writer_with_success_marker(rebalanced_df).parquet(
                folder, partitionBy=_PARTITION_COLUMN
            )

        self._write("full" if parts is None else "more", batch, write_commit)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` and compact any partitions that are fragmented across too many folders."""
        folder_counts = Counter(part for part, _ in self._contents()["folders"])
        fragmented_parts = {
            part
            for part, count in folder_counts.items()
            if count >= _MAX_FOLDERS_PER_PARTITION
        }
        self.replace(
            self.read(fragmented_parts).unionByName(df) if fragmented_parts else df,
            fragmented_parts,
            batch,
        )

    def _contents(self, before_batch: int | None = None) -> dict:
        """Load the manifest: the ``part`` expression, ``schema``, and active ``folders`` as (partition, commit) pairs."""
        latest_commit = next(self._completed(before_batch), None)
        if latest_commit is None:
            return {"part": None, "schema": None, "folders": []}
        manifest = json.loads(self._at(f"{latest_commit.name}.json").read_text())
        written_parts = [
            name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in self._at(latest_commit.name).names()
            if name.startswith(_PARTITION_COLUMN)
        ]
        return manifest | {
            "folders": manifest["folders"]
            + [(int(part), latest_commit.name) for part in written_parts]
        }


class Store:
    """The output folder of a job. Without a path it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_output_dir(spark)

    def layer(self, name: str, schema: str | None = None) -> StoredTable:
        """Return a geometry table that downstream jobs use for screening."""
        return StoredTable(self.spark, f"{self.path}/layers/{name}", schema)

    def quarantine(self, name: str) -> StoredTable:
        """Return a table for raw rejected input and its rejection reason."""
        return StoredTable(self.spark, f"{self.path}/quarantine/{name}")

    def report(self, name: str) -> StoredTable:
        """Return a result table for users or downstream systems."""
        return StoredTable(self.spark, f"{self.path}/reports/{name}")

    def state(self, name: str) -> StoredTable:
        """Return a table for the state that an incremental job persists between runs."""
        return StoredTable(self.spark, f"{self.path}/state/{name}")

    def new_model_path(self, name: str) -> str:
        """Return a unique folder path for one fitted model."""
        return f"{self.path}/models/{name}/{uuid.uuid4().hex}"

    def export(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Publish files for external tools to the dedicated folder ``exports/<name>`` and return its path.

        ``write_fn`` writes to a staging folder, which replaces the export once it is complete. The previous export
        is archived under ``export_history``.
        """
        export_path = f"{self.path}/exports/{name}"
        run_dir = f"{self.path}/export_history/{name}/{uuid.uuid4().hex}"
        write_fn(f"{run_dir}/new")
        destination = StoragePath(self.spark, export_path)
        if destination.exists():
            destination.move_to(StoragePath(self.spark, f"{run_dir}/superseded"))
        StoragePath(self.spark, f"{run_dir}/new").move_to(destination)
        return export_path
