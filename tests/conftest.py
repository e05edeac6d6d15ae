"""Shared fixtures: the Spark session and the job environments ("worlds") of input tables that every job is tested on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from sitesieve.operators.lookup import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from sitesieve.runtime import create_session_builder
from tests.support import awkward
from tests.support.world import (
    JobEnvironment,
    with_plan_recording,
    get_sample_folder,
    clone_session,
    write_tables,
)

# On small inputs, the JVM's optimising JIT compiler costs more time than it saves.
SMALL_TABLE_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}

# Disables broadcast joins, treats most keys as hot, and uses a time zone far from UTC.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_KEY_ROWS_CONF: "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

TEST_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--worlds",
        default="awkward,sf0.01",
        help="comma-separated worlds for the whole-job tests: awkward, empty, or folders under TEST_DATA_DIR",
    )


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "job(name): the job whose result the `rows` fixture holds"
    )
    # Jobs run in the background, so Hypothesis example timings are unreliable.
    settings.register_profile(
        "busy",
        deadline=None,
        suppress_health_check=[HealthCheck.too_slow],
        database=None,
    )
    settings.load_profile("busy")


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "world" in metafunc.fixturenames:
        metafunc.parametrize(
            "world",
            metafunc.config.getoption("worlds").split(","),
            indirect=True,
            scope="session",
        )


def _get_session_fixtures(item: pytest.Function) -> dict[str, str]:
    """Map each Spark session argument to its fixture name, if the test needs only sessions and its parameters."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    fixture_args = [
        name
        for name in signature(item.function).parameters
        if name not in params or name == "either_way"
    ]
    sessions = {name: params.get(name, name) for name in fixture_args}
    is_session_only = set(sessions.values()) <= {"spark", "shuffling"} and not hasattr(
        item.function, "hypothesis"
    )
    return sessions if is_session_only and "world" not in item.fixturenames else {}


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Move tests that depend on background work to the end of the run."""
    items.sort(
        key=lambda item: (
            bool(_get_session_fixtures(item)),
            "world" in item.fixturenames,
        )
    )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of a test that was started in the background instead of running it again."""
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def earlier_plans() -> Iterator[None]:
    """Record the query plans of checkpoints and writes, so a job's result exposes more than its final plan."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", with_plan_recording(DataFrame.checkpoint)
        )
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        create_session_builder("sitesieve tests")
        .master("local[*]")
        .config(map=SMALL_TABLE_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session that forces the operators onto the code path for very large tables."""
    return clone_session(spark, LARGE_TABLE_CONF)


@pytest.fixture(params=["spark", "shuffling"], ids=["broadcast", "shuffled"])
def either_way(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _build_environment(
    name: str, request: pytest.FixtureRequest, tmp_dir: Path
) -> JobEnvironment:
    session = request.getfixturevalue("shuffling" if name == "awkward" else "spark")
    if name == "awkward":
        return JobEnvironment(
            session, write_tables(tmp_dir / "tables", **awkward.tables()), tmp_dir
        )
    return JobEnvironment(
        session,
        (
            write_tables(tmp_dir / "tables")
            if name == "empty"
            else get_sample_folder(name)
        ),
        tmp_dir,
    )


@pytest.fixture(scope="session")
def pool(earlier_plans) -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool for background work. Small jobs spend most of their time in single-threaded planning."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def worlds(request, pool, tmp_path_factory) -> dict[str, JobEnvironment]:
    """Build the environments for the selected tests and start the jobs they need in the background."""
    items = request.session.items
    names = dict.fromkeys(
        item.callspec.params["world"] for item in items if "world" in item.fixturenames
    )
    environments = {
        name: _build_environment(name, request, tmp_path_factory.mktemp("world"))
        for name in names
    }
    for environment in environments.values():
        environment.start(
            [mark.args[0] for item in items for mark in item.iter_markers("job")], pool
        )
    return environments


def _run_test(item: pytest.Function, sessions: dict[str, SparkSession]) -> None:
    session = next(iter(sessions.values()))
    session._jvm.SparkSession.setActiveSession(session._jsparkSession)
    item.function(
        **(item.callspec.params if hasattr(item, "callspec") else {}) | sessions
    )


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, worlds, pool) -> None:
    """Submit the tests that need only Spark sessions to the thread pool, after the environments' jobs."""
    for item in request.session.items:
        if sessions := {
            name: request.getfixturevalue(fixture)
            for name, fixture in _get_session_fixtures(item).items()
        }:
            item.stash[TEST_FUTURE_KEY] = pool.submit(_run_test, item, sessions)


@pytest.fixture(scope="session")
def world(
    request: pytest.FixtureRequest, worlds: dict[str, JobEnvironment]
) -> JobEnvironment:
    return worlds[request.param]


@pytest.fixture
def rows(request: pytest.FixtureRequest, world: JobEnvironment) -> list:
    """Return the output rows, in the current environment, of the job named by the test's ``job`` marker."""
    return world.result(request.node.get_closest_marker("job").args[0]).rows


@pytest.fixture
def made_up(spark: SparkSession, tmp_path: Path) -> Callable[..., JobEnvironment]:
    """Return a factory that builds an environment from the given rows, leaving the other tables empty."""
    return lambda **tables: JobEnvironment(
        spark, write_tables(tmp_path / "tables", **tables), tmp_path
    )
