"""Test harness that runs Spark jobs and DuckDB reference queries on the same input tables."""

from __future__ import annotations

import math
import os
import uuid
from collections import namedtuple
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesieve import statements
from sitesieve.cli import get_screening_jobs
from sitesieve.sources.store import Store
from sitesieve.sources.tables import SCHEMAS

JOBS = get_screening_jobs()

# Query plans of each running job's checkpoints and writes, keyed by run ID.
# The ID is stored in a Spark local property, which the job's threads inherit.
_RUN_PROPERTY = "sitesieve.test.run"
_RECORDED_PLANS: dict[str, list[str]] = {}


class Result(NamedTuple):
    columns: list[tuple[str, pa.DataType]]
    rows: list[tuple]
    plan: str = ""

    @classmethod
    def of(cls, table: pa.Table, plan: str = "") -> Result:
        utc = pa.timestamp("us", "UTC")
        columns = [
            (field.name, utc if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        ]
        row_type = namedtuple("Row", table.column_names, rename=True)
        return cls(
            columns,
            list(map(row_type, *(column.to_pylist() for column in table.columns))),
            plan,
        )


def collect_rows(df: DataFrame) -> list[tuple]:
    return Result.of(df.toArrow()).rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_plan_recording(action: Callable) -> Callable:
    """Wrap a DataFrame method so that it also records the executed plan for the calling job."""

    def wrapper(df: DataFrame) -> object:
        plans = _RECORDED_PLANS.get(
            df.sparkSession.sparkContext.getLocalProperty(_RUN_PROPERTY)
        )
        if plans is not None:
            plans.append(get_executed_plan(df))
        return action(df)

    return wrapper


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session that inherits the ``spark.sitesieve`` join settings from ``spark``, then apply ``overrides``."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("spark.sitesieve")
    }
    for name, value in (inherited_conf | overrides).items():
        session.conf.set(name, value)
    return session


def get_sample_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables, such as {name}",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write each input table as a directory with one Parquet file. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet" / "0.parquet", name, tables.get(name, [])
        )
    return folder


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order.

    Floats are compared with a relative tolerance of ``tolerance`` and an absolute tolerance of ``100 * tolerance``.
    """

    def sort_key(row: Sequence) -> list:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(non_floats),
            [round(value, 4) for value in row if isinstance(value, float)],
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, (float, int)):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=100 * tolerance)
        return a == b

    actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    diffs = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (len(actual), diffs[:3]) == (
        len(expected),
        [],
    ), f"{len(diffs)} rows differ, such as {diffs[:3]}"


class JobEnvironment:
    def __init__(self, spark: SparkSession, folder: Path, scratch_dir: Path) -> None:
        self.spark = spark
        self.folder = folder
        self._scratch = scratch_dir
        self._started: dict[str, Future] = {}
        self._duck = duckdb.connect(
            config={"threads": 4, "temp_directory": str(scratch_dir / "spill")}
        )
        self._duck.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            self._duck.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def with_view(self, name: str, query: str) -> JobEnvironment:
        """Return a new environment on the same inputs, with the DuckDB view ``name`` replaced by ``query``."""
        env = JobEnvironment(self.spark, self.folder, self._scratch)
        env._duck.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return env

    def run(self, job: str, **options: object) -> Result:
        """Run a job synchronously. A job that writes tables reuses the same output directory on every run."""
        if "out_dir" in signature(JOBS[job]).parameters:
            options["out_dir"] = self.store(job).path
        run_id = uuid.uuid4().hex
        self.spark.sparkContext.setLocalProperty(_RUN_PROPERTY, run_id)
        plans = _RECORDED_PLANS[run_id] = []
        try:
            df = JOBS[job](self.spark, str(self.folder), **options)
        finally:
            del _RECORDED_PLANS[run_id]
        return Result.of(df.toArrow(), "\n".join([*plans, get_executed_plan(df)]))

    def store(self, job: str) -> Store:
        return Store(self.spark, str(self._scratch / job))

    def start(self, job_names: Sequence[str], pool: ThreadPoolExecutor) -> None:
        """Run jobs in the background."""
        self._started = {
            name: pool.submit(self._run_in_thread, name)
            for name in dict.fromkeys(job_names)
        }

    def _run_in_thread(self, job: str) -> Result:
        self.spark._jvm.SparkSession.setActiveSession(self.spark._jsparkSession)
        return self.run(job)

    def result(self, job: str) -> Result:
        return self._started[job].result()

    def stated(self, job: str) -> Result:
        """Return a job's expected result by running its reference SQL statement in DuckDB."""
        return Result.of(
            self._duck.sql(statements.load_statement(job)).to_arrow_table()
        )

    def sql(self, query: str, **tables: pa.Table) -> list[tuple]:
        """Run a DuckDB query and return its rows. It may reference the shared SQL definitions and ``tables``."""
        for name, table in tables.items():
            self._duck.register(name, table)
        return Result.of(
            self._duck.sql(statements.with_shared_tables(query)).to_arrow_table()
        ).rows
